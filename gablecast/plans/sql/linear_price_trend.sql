-- uses: priced
WITH timed AS (
    SELECT month_start, (month_start - min(month_start) OVER ())::INT AS time_numeric, price
    FROM priced
), line AS (
    SELECT
        if(max(time_numeric) = 0, 0, regr_slope(price, time_numeric)) AS slope,
        avg(price) - slope * avg(time_numeric) AS intercept
    FROM timed
)
SELECT
    month_start, time_numeric, count(*) AS sale_count, avg(price) AS mean_price, slope, intercept,
    intercept + slope * time_numeric AS trend_price, mean_price - trend_price AS mean_residual
FROM timed, line GROUP BY month_start, time_numeric, slope, intercept
