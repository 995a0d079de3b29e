-- uses: price_scales
-- Location, spread and skewness on each price scale.
SELECT
    price_scale, count(*) AS sale_count, min(v) AS min_value, max(v) AS max_value,
    avg(v) AS mean_value, median(v) AS median_value, stddev_pop(v) AS sd_value,
    CASE WHEN min_value < max_value THEN avg(centred ** 3) / sd_value ** 3 END AS skew_value
FROM price_scales GROUP BY price_scale
