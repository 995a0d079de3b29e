-- uses: district_offsets, log_trend, training
WITH line AS (
    SELECT
        if(min(days) = max(days), 0, regr_slope(price, days)) AS slope,
        avg(price) - slope * avg(days) AS intercept
    FROM training
), scored AS (
    SELECT
        price,
        unnest(['district', 'log_trend', 'line']) AS model,
        unnest([
            exp(log_start + log_slope * days + coalesce(premium, 0)) - 1,
            exp(log_start + log_slope * days) - 1,
            intercept + slope * days
        ]) - price AS e
    FROM training LEFT JOIN district_offsets USING (outcode), log_trend, line
)
SELECT
    model, count(*) AS sale_count, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    CASE WHEN min(price) < max(price) THEN 1 - avg(e * e) / var_pop(price) END AS r2
FROM scored GROUP BY model
