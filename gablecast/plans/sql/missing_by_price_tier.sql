-- uses: priced
WITH gaps AS (
    SELECT
        if(price > threshold_price, 'top', 'rest') AS tier,
        threshold_price,
        COLUMNS(['floor_area_sqm', 'bathrooms', 'bedrooms', 'living_rooms',
                 'tenure', 'property_type', 'energy_rating']) IS NULL
    FROM priced, (SELECT quantile_cont(price, 0.95) AS threshold_price FROM priced)
)
SELECT
    tier, column_name, threshold_price, count(*) AS sale_count,
    count(*) FILTER (missing) AS missing_count, missing_count / sale_count AS missing_rate
FROM gaps UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (tier, threshold_price))))
GROUP BY tier, column_name, threshold_price
