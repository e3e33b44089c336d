-- uses: attributable_events
SELECT date_day, count(DISTINCT user_id) FILTER (day = date_day) AS dau,
    count(DISTINCT user_id) FILTER (day > date_day - 7) AS wau, count(DISTINCT user_id) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date_day
    FROM attributable_events
)
LEFT JOIN (SELECT DISTINCT user_id, day FROM attributable_events)
    ON day BETWEEN date_day - 29 AND date_day
GROUP BY date_day
