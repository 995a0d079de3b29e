-- Sold and unpriced homes as one table.
SELECT 'train' AS dataset, * FROM sold_homes
UNION ALL BY NAME
SELECT 'test' AS dataset, * FROM unpriced_homes
