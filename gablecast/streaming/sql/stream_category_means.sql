-- uses: merged_sales
SELECT
    feature, category, count(*) AS sale_count, avg(price) AS mean_price,
    avg(avg(price)) OVER (PARTITION BY feature) AS fallback_price
FROM merged_sales UNPIVOT (category FOR feature IN (outcode, postcode, tenure, property_type))
WHERE isfinite(price) GROUP BY feature, category
