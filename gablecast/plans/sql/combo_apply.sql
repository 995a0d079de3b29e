-- uses: finite_homes
WITH operands AS (
    SELECT sale_id, feature_recipe.*, numbers[left_col] AS a, numbers[right_col] AS b
    FROM feature_recipe, (
        SELECT sale_id, MAP {
            'latitude': latitude, 'longitude': longitude, 'bathrooms': bathrooms,
            'bedrooms': bedrooms, 'floor_area_sqm': floor_area_sqm, 'living_rooms': living_rooms,
            'sale_month': sale_month, 'sale_year': sale_year
        } AS numbers
        FROM finite_homes WHERE dataset = 'test'
    )
), worked_out AS (
    SELECT *, CASE op WHEN '*' THEN a * b WHEN '/' THEN a / (b + 1e-9)
        WHEN '-' THEN a - b WHEN '+' THEN a + b END AS v
    FROM operands
)
SELECT
    sale_id, entry_id, concat_ws('_', left_col, op, right_col) AS feature_name,
    CASE WHEN isfinite(v) THEN v END AS feature_value
FROM worked_out
