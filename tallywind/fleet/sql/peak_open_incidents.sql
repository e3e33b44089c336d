-- uses: ticket_days, dim_asset
WITH located AS (FROM ticket_days JOIN dim_asset USING (asset_id))
SELECT i.region, i.date_day, count(*) AS peak_open, instant AS peak_ts
FROM (SELECT DISTINCT region, date_day, opens AS instant FROM located) i
JOIN located t ON t.region IS NOT DISTINCT FROM i.region AND t.date_day = i.date_day
    AND opens <= instant AND instant < closes
GROUP BY i.region, i.date_day, instant
QUALIFY row_number() OVER (PARTITION BY i.region, i.date_day ORDER BY peak_open DESC, instant) = 1
