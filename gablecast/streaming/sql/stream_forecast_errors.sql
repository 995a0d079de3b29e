-- uses: current_notices, district_offsets, log_trend
WITH scored AS (
    SELECT
        make_date(sale_year, sale_month, 1) AS month_start,
        price,
        log_start + log_slope * (month_start - DATE '1970-01-01')
            + coalesce(premium, 0) AS log_price,
        exp(log_price) - 1 - price AS e
    FROM current_notices LEFT JOIN district_offsets USING (outcode), log_trend
    WHERE isfinite(price) AND price > 0 AND sale_id NOT IN (SELECT sale_id FROM sold_homes)
)
SELECT
    month_start, count(*) AS sale_count, avg(e) AS mean_error, avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse, avg(100 * abs(e) / price) AS mean_error_pct
FROM scored GROUP BY month_start
