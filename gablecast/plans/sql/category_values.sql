-- uses: homes
SELECT
    feature, category,
    count(*) FILTER (dataset = 'train') AS train_count,
    count(*) FILTER (dataset = 'test') AS test_count
FROM (SELECT *, printf('%d-%02d', sale_year, sale_month) AS "month" FROM homes)
UNPIVOT INCLUDE NULLS (category FOR feature IN ("month", energy_rating, property_type))
GROUP BY feature, category
