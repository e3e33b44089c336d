-- uses: metric_dau
SELECT metric_time AS date_day, dau FROM metric_dau WHERE metric_time >= DATE '2026-02-01' - 60
