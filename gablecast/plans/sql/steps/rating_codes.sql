-- uses: sales
-- The code of each known energy rating.
WITH listed AS (SELECT unnest(['G', 'F', 'E', 'D', 'C', 'B', 'A']) AS energy_rating,
                       unnest(range(7)) AS code)
SELECT * FROM listed
UNION ALL
SELECT energy_rating, 6 + row_number() OVER (ORDER BY energy_rating)
FROM sales WHERE energy_rating NOT IN (SELECT energy_rating FROM listed)
GROUP BY energy_rating
