-- uses: detect_outages, current_incidents
SELECT coalesce(o.asset_id, t.asset_id) AS asset_id, o.start_ts AS outage_start,
    o.end_ts AS outage_end, incident_id,
    CASE
        WHEN incident_id IS NULL THEN 'unreported' WHEN o.asset_id IS NULL THEN 'unconfirmed'
        ELSE 'matched'
    END AS finding,
    if(finding = 'matched', epoch(least(o.end_ts, t.end_ts) - greatest(o.start_ts, t.start_ts)), 0)
        / 3600 AS overlap_hours
FROM detect_outages o
FULL JOIN (FROM current_incidents WHERE end_ts > start_ts) t
    ON o.asset_id = t.asset_id AND o.start_ts < t.end_ts AND t.start_ts < o.end_ts
