-- uses: price_scales
WITH bins AS (
    SELECT
        price_scale, n::INT AS bin_no,
        lo + n * (hi - lo) / 50 AS lower_edge, lo + (n + 1) * (hi - lo) / 50 AS upper_edge
    FROM (SELECT price_scale, min(v) AS lo, max(v) AS hi FROM price_scales GROUP BY price_scale),
        range(50) AS numbers(n)
)
SELECT bins.*, count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin_no = 49)) AS sale_count
FROM bins JOIN price_scales USING (price_scale) GROUP BY ALL
