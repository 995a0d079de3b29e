-- uses: finite_homes, mean_encodings, rating_codes, binned_homes
SELECT
    dataset, sale_id, encoded['postcode'] AS postcode, encoded['outcode'] AS outcode,
    latitude, longitude, bathrooms, bedrooms, floor_area_sqm, living_rooms,
    encoded['tenure'] AS tenure, encoded['property_type'] AS property_type,
    coalesce(code, -1)::INT AS energy_rating, sale_month, sale_year, latitude_bin, longitude_bin
FROM finite_homes
JOIN mean_encodings USING (dataset, sale_id)
JOIN binned_homes USING (dataset, sale_id)
LEFT JOIN rating_codes USING (energy_rating)
