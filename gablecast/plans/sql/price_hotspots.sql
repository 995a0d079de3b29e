-- uses: priced
WITH located AS (
    SELECT
        latitude, longitude, price,
        min(latitude) OVER () AS south, (max(latitude) OVER () - south) / 10 AS north_step,
        min(longitude) OVER () AS west, (max(longitude) OVER () - west) / 10 AS east_step
    FROM priced WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), gridded AS (
    SELECT
        *,
        len([i FOR i IN range(1, 10) IF south + i * north_step < latitude])::INT AS latitude_bin,
        len([i FOR i IN range(1, 10) IF west + i * east_step < longitude])::INT AS longitude_bin
    FROM located
)
SELECT
    latitude_bin, longitude_bin, count(*) AS sale_count, avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude, avg(price) AS mean_price, median(price) AS median_price,
    rank() OVER (ORDER BY median(price) DESC)::INT AS price_rank
FROM gridded GROUP BY latitude_bin, longitude_bin
