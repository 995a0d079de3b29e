-- uses: homes
WITH cells AS (
    SELECT dataset, column_name, text, column_name IN (
        'latitude', 'longitude', 'bathrooms', 'bedrooms', 'floor_area_sqm', 'living_rooms', 'price'
    ) AS is_double
    FROM (SELECT COLUMNS(*)::VARCHAR FROM homes)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (dataset, sale_id))))
    WHERE (dataset, column_name) != ('test', 'price')
)
SELECT
    dataset, column_name, count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (is_double AND text IN ('nan', '-nan')) AS nan_count,
    count(*) FILTER (is_double AND text IN ('inf', '-inf')) AS infinite_count,
    null_count + nan_count + infinite_count > 0 AS has_invalid
FROM cells GROUP BY dataset, column_name
