-- uses: described_homes
WITH cells AS (
    SELECT dataset, feature, category, category IS NOT NULL
        AND NOT bool_or(dataset = 'train') OVER (PARTITION BY feature, category) AS unseen
    FROM described_homes UNPIVOT INCLUDE NULLS (category FOR feature IN (
        outcode, tenure, property_type, energy_rating, inward_code, street
    ))
)
SELECT
    feature, count(*) AS test_count,
    count(*) FILTER (category IS NULL) AS null_count,
    count(*) FILTER (unseen) AS unseen_count,
    count(DISTINCT category) FILTER (unseen) AS unseen_values,
    (null_count + unseen_count) / test_count AS fallback_share
FROM cells WHERE dataset = 'test' GROUP BY feature
