-- uses: events_since_signup
WITH early AS (
    FROM events_since_signup
    WHERE event_ts >= created_at AND event_ts < created_at + INTERVAL 14 DAY
),
logins AS (FROM early WHERE event_type = 'login'),
views AS (
    FROM early e SEMI JOIN logins p ON p.user_id = e.user_id AND p.event_ts <= e.event_ts
    WHERE event_type = 'view_dashboard'
),
actions AS (
    FROM early e SEMI JOIN views p ON p.user_id = e.user_id AND p.event_ts <= e.event_ts
    WHERE event_type IN ('create_alert', 'export_report')
)
SELECT date_trunc('month', created_at)::DATE AS cohort_month, signup_channel, count(*) AS signups,
    count(*) FILTER (user_id IN (SELECT user_id FROM logins)) AS logged_in,
    count(*) FILTER (user_id IN (SELECT user_id FROM views)) AS viewed_dashboard,
    count(*) FILTER (user_id IN (SELECT user_id FROM actions)) AS took_key_action
FROM dim_user
WHERE created_at IS NOT NULL
GROUP BY cohort_month, signup_channel
