-- uses: priced
WITH line AS (
    SELECT
        if(min(days) = max(days), 0, regr_slope(price, days)) AS slope,
        avg(price) - slope * avg(days) AS intercept
    FROM priced
), measured AS (
    SELECT
        sale_id, property_type, latitude, longitude, price, intercept + slope * days AS prediction,
        100 * abs(price - prediction) / price AS error_pct, sqrt(price) AS elevation_val,
        least(error_pct, 40) / 40 AS s
    FROM priced, line WHERE price > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT
    * EXCLUDE (s),
    if(s <= 0.5, floor(255 * (2 * s)), 255)::INT AS red,
    if(s <= 0.5, 255, floor(255 * (2 - 2 * s)))::INT AS green,
    0 AS blue,
    160 AS alpha
FROM measured
