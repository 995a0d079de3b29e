-- uses: sales
-- The value of every calendar term in every month, one row each.
WITH clock AS (
    SELECT
        day::DATE AS month_start,
        date_diff('month', (SELECT min(month_start) FROM sales), day) + 1 AS t,
        date_trunc('quarter', day) AS opening,
        date_diff('day', opening, day) / date_diff('day', opening, opening + INTERVAL 3 MONTH) AS f
    FROM generate_series(DATE '1900-01-01', DATE '2100-12-01', INTERVAL 1 MONTH) AS months(day)
)
SELECT month_start, 'const' AS term, 1::DOUBLE AS value FROM clock
UNION ALL SELECT month_start, 'trend_' || k, t ** k FROM clock, range(1, 13) AS powers(k)
UNION ALL SELECT month_start, 'season_' || s, ((t - 1) % 12 = s - 1)::DOUBLE
FROM clock, range(2, 13) AS seasons(s)
UNION ALL SELECT month_start, 'sin_' || k, sin(2 * pi() * k * f) FROM clock, range(1, 5) AS waves(k)
UNION ALL SELECT month_start, 'cos_' || k, cos(2 * pi() * k * f) FROM clock, range(1, 5) AS waves(k)
