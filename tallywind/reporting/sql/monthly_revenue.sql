-- uses: mart_revenue_summary_monthly
FROM mart_revenue_summary_monthly
