-- uses: price_shapes, training
SELECT
    count(*) AS sale_count,
    (SELECT skew_value FROM price_shapes WHERE price_scale = 'raw') AS price_skew,
    (SELECT skew_value FROM price_shapes WHERE price_scale = 'log') AS log_price_skew,
    avg((floor_area_sqm IS NULL)::INT) FILTER (price > threshold) AS top_area_missing,
    avg((floor_area_sqm IS NULL)::INT) FILTER (price <= threshold) AS rest_area_missing,
    nullif(corr(price, floor_area_sqm), 'NaN') AS area_corr,
    nullif(corr(price, 12 * sale_year + sale_month), 'NaN') AS time_corr,
    nullif(corr(price, dist_to_city_center), 'NaN') AS distance_corr,
    (SELECT property_type FROM training WHERE property_type IS NOT NULL
     GROUP BY property_type ORDER BY median(price) DESC, property_type LIMIT 1) AS dearest_type
FROM training, (SELECT quantile_cont(price, 0.95) AS threshold FROM training)
