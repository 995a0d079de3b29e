-- uses: homes, rating_codes
SELECT dataset, sale_id, energy_rating, coalesce(code, -1)::INT AS rating_code
FROM homes LEFT JOIN rating_codes USING (energy_rating)
