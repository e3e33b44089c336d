-- uses: valid_events, dim_user
SELECT *, date_trunc('month', created_at)::DATE AS cohort_month,
    event_ts::DATE - created_at::DATE AS age
FROM dim_user LEFT JOIN valid_events USING (user_id)
