-- uses: search_cells
WITH base AS (
    SELECT *, list_position([
        'latitude', 'longitude', 'bathrooms', 'bedrooms', 'floor_area_sqm', 'living_rooms',
        'sale_month', 'sale_year', 'address_length', 'rooms', 'lat_lon_product'
    ], name) AS place
    FROM search_cells WHERE dataset = 'train'
), candidates AS (
    SELECT
        a.place AS i, b.place AS j, a.name AS left_col, b.name AS right_col, a.price,
        unnest(range(4)) AS k,
        unnest(['*', '/', '-', '+']) AS op,
        unnest([a.x * b.x, a.x / nullif(b.x + 1e-9, 0), a.x - b.x, a.x + b.x]) AS v
    FROM base AS a JOIN base AS b ON a.sale_id = b.sale_id AND a.place <= b.place
), measured AS (
    SELECT
        i, j, k, left_col, right_col, op,
        count(v) < count(*) AS invalid,
        stddev_pop(v) < 1e-9 AS flat,
        if(min(price) = max(price), 0, corr(v, price)) AS r
    FROM candidates WHERE i < j OR op != '-' GROUP BY i, j, k, left_col, right_col, op
)
SELECT
    row_number() OVER (ORDER BY i, j, k)::INT AS candidate_no, left_col, right_col, op,
    CASE WHEN invalid THEN 'invalid' WHEN flat THEN 'flat' WHEN abs(r) < 0.05 THEN 'weak'
        ELSE 'kept' END AS verdict,
    if(invalid OR flat, NULL, r) AS price_corr
FROM measured
