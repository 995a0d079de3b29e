-- uses: priced
WITH located AS (
    SELECT floor(dist_to_city_center)::INT AS ring_km, price FROM priced WHERE ring_km IS NOT NULL
)
SELECT
    ring_km, count(*) AS sale_count, avg(price) AS mean_price, median(price) AS median_price,
    median_price / nullif((SELECT median(price) FROM located), 0) AS median_ratio
FROM located GROUP BY ring_km
