-- uses: district_offsets, log_trend
SELECT
    outcode, sale_count, premium AS mean_residual, 100 * (exp(premium) - 1) AS premium_pct,
    log_slope AS trend_per_day
FROM district_offsets, log_trend
