-- uses: dim_asset
SELECT region FROM dim_asset GROUP BY ALL
