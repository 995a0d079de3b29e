-- uses: priced
WITH compared AS (
    SELECT
        outcode, property_type, price,
        median(price) OVER (PARTITION BY outcode) AS district_median,
        median(price) OVER (PARTITION BY property_type) AS type_median
    FROM priced
)
SELECT
    outcode, property_type, count(*) AS sale_count, avg(price) AS mean_price,
    median(price) AS median_price,
    median_price / nullif(district_median, 0) AS district_ratio,
    median_price / nullif(type_median, 0) AS type_ratio
FROM compared GROUP BY outcode, property_type, district_median, type_median
