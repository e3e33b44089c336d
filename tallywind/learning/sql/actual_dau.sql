-- uses: attributable_events
SELECT day AS date_day, count(DISTINCT user_id) AS actual_dau
FROM (SELECT DATE '2026-01-04' + unnest(range(28))::INT AS day)
LEFT JOIN attributable_events USING (day)
GROUP BY day
