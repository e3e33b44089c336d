-- uses: closed_ticket_versions
FROM closed_ticket_versions
QUALIFY row_number() OVER (
    PARTITION BY incident_id
    ORDER BY loaded_at DESC, end_ts DESC, start_ts DESC, asset_id DESC,
        duration_hours DESC NULLS LAST, severity DESC NULLS LAST, cause DESC NULLS LAST
) = 1
