-- uses: sales
WITH cells AS (
    SELECT
        sale_id,
        unnest(range(9)) AS place,
        unnest(['latitude', 'longitude', 'bathrooms', 'bedrooms', 'floor_area_sqm',
                'living_rooms', 'sale_month', 'sale_year', 'price']) AS name,
        unnest([latitude, longitude, bathrooms, bedrooms, floor_area_sqm,
                living_rooms, sale_month, sale_year, price]) AS x
    FROM sales
), pairs AS (
    SELECT a.name AS left_col, b.name AS right_col, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM cells AS a JOIN cells AS b ON a.sale_id = b.sale_id AND a.place < b.place
)
SELECT
    left_col, right_col, count(x) AS row_count, avg(x) AS left_mean, avg(y) AS right_mean,
    stddev_pop(x) AS left_sd, stddev_pop(y) AS right_sd,
    if(min(x) = max(x) OR min(y) = max(y), 0, corr(x, y)) AS correlation
FROM pairs GROUP BY left_col, right_col
