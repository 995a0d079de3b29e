-- uses: finite_homes
-- Each home's equal-width coordinate bins.
WITH cells AS (
    SELECT dataset, sale_id, axis, x
    FROM finite_homes UNPIVOT INCLUDE NULLS (x FOR axis IN (latitude, longitude))
), ranges AS (
    SELECT
        axis,
        if(min(x) < max(x), 0, 0.001 * if(min(x) = 0, 1, abs(min(x)))) AS widening,
        min(x) - widening AS lo,
        max(x) + widening AS hi,
        0.001 * (max(x) - min(x)) AS margin
    FROM cells WHERE dataset = 'train' GROUP BY axis
), bins AS (
    SELECT dataset, sale_id, axis, CASE WHEN x BETWEEN lo - margin AND hi THEN
        len(list_filter(range(1, 10), lambda i: lo + i * ((hi - lo) / 10) < x))::INT END AS bin
    FROM cells LEFT JOIN ranges USING (axis)
)
SELECT
    dataset, sale_id,
    max(bin) FILTER (axis = 'latitude') AS latitude_bin,
    max(bin) FILTER (axis = 'longitude') AS longitude_bin
FROM bins GROUP BY dataset, sale_id
