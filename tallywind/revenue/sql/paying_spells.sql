-- uses: paid_periods
SELECT p.user_id, spell_start, if(count(end_date) = count(*), max(end_date), NULL) AS spell_end,
    count(*) AS period_count
FROM paid_periods p
ASOF JOIN (
    SELECT DISTINCT a.user_id, a.start_date AS spell_start
    FROM paid_periods a
    ANTI JOIN paid_periods b
        ON a.user_id = b.user_id AND b.start_date < a.start_date AND a.start_date <= b.until
) s ON p.user_id = s.user_id AND p.start_date >= s.spell_start
GROUP BY ALL
