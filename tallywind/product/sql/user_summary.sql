-- uses: valid_events, paid_periods
SELECT user_id, count(event_id) AS event_count, count(DISTINCT event_ts::DATE) AS active_days,
    max(event_ts::DATE) AS last_active_day, coalesce(twelfths, 0) / 12 AS mrr_gbp,
    CASE WHEN twelfths > 0 THEN 'paying' WHEN twelfths = 0 THEN 'churned' ELSE 'never_paid' END
        AS customer_state
FROM raw_users
LEFT JOIN valid_events USING (user_id)
LEFT JOIN (
    SELECT user_id, sum(if(until > DATE '2026-01-31', twelfths, 0)) AS twelfths
    FROM paid_periods
    WHERE start_date <= DATE '2026-01-31'
    GROUP BY ALL
) USING (user_id)
GROUP BY user_id, twelfths
