-- uses: priced
SELECT
    grouping(property_type) = 1 AS all_types, property_type, count(*) AS sale_count,
    if(min(area) = max(area) OR min(price) = max(price), 0, corr(price, area)) AS correlation,
    CASE WHEN min(area) < max(area) THEN regr_slope(price, area) END AS price_per_extra_sqm
FROM (SELECT property_type, price, floor_area_sqm AS area FROM priced WHERE area IS NOT NULL)
GROUP BY ROLLUP (property_type)
