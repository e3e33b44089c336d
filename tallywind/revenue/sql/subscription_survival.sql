-- uses: priced_periods
WITH periods AS (
    SELECT plan_id, (least(until, DATE '2026-02-01') - start_date)::INT AS length_days,
        until <= DATE '2026-02-01' AS has_ended
    FROM priced_periods
    WHERE start_date < least(until, DATE '2026-02-01')
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan_id ORDER BY length_days) AS survival
FROM (
    SELECT s.plan_id, s.length_days, count(*) AS at_risk,
        count(*) FILTER (has_ended AND p.length_days = s.length_days) AS ended
    FROM (SELECT DISTINCT plan_id, length_days FROM periods WHERE has_ended) s
    JOIN periods p ON p.plan_id IS NOT DISTINCT FROM s.plan_id AND p.length_days >= s.length_days
    GROUP BY ALL
)
