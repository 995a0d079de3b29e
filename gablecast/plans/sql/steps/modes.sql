-- uses: sales
-- One row with the most frequent value of each column, ties to the smallest.
SELECT
    (SELECT floor_area_sqm AS v FROM sales WHERE v IS NOT NULL
     GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS area_mode,
    (SELECT living_rooms AS v FROM sales WHERE v IS NOT NULL
     GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS living_rooms_mode,
    (SELECT tenure AS v FROM sales WHERE v IS NOT NULL
     GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS tenure_mode,
    (SELECT property_type AS v FROM sales WHERE v IS NOT NULL
     GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS type_mode,
    (SELECT energy_rating AS v FROM sales WHERE v IS NOT NULL
     GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS rating_mode,
    (SELECT outcode AS v FROM sales WHERE v IS NOT NULL
     GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS outcode_mode
