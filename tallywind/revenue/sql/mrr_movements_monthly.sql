-- uses: user_months
SELECT month AS month_start, coalesce(sum(previous), 0) / 12 AS opening_gbp,
    sum(if(previous IS NULL, mrr, 0)) / 12 AS new_gbp,
    sum(if(previous = 0, mrr, 0)) / 12 AS reactivated_gbp,
    sum(if(previous > 0 AND mrr > previous, mrr - previous, 0)) / 12 AS expansion_gbp,
    sum(if(mrr > 0 AND mrr < previous, previous - mrr, 0)) / 12 AS contraction_gbp,
    sum(if(mrr = 0, previous, 0)) / 12 AS churned_gbp,
    sum(mrr) / 12 AS closing_gbp
FROM (SELECT *, lag(mrr) OVER (PARTITION BY user_id ORDER BY month) AS previous FROM user_months)
GROUP BY ALL
