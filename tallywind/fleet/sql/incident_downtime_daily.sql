-- uses: ticket_days
WITH stretches AS (
    SELECT *,
        lead(instant) OVER (PARTITION BY asset_id, date_day ORDER BY instant) - instant AS span
    FROM (SELECT DISTINCT asset_id, date_day, unnest([opens, closes]) AS instant FROM ticket_days)
)
FROM (
    SELECT asset_id, date_day, sum(epoch(span)) / 3600 AS downtime_hours
    FROM stretches s
    SEMI JOIN ticket_days t ON s.asset_id = t.asset_id AND s.date_day = t.date_day
        AND opens <= instant AND instant < closes
    GROUP BY ALL
)
JOIN (SELECT asset_id, date_day, count(*) AS incident_count FROM ticket_days GROUP BY ALL)
    USING (asset_id, date_day)
