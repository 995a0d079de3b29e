-- uses: filled_homes
SELECT
    dataset, sale_id,
    floor_area_sqm, bathrooms, bedrooms, living_rooms, tenure, property_type, energy_rating
FROM filled_homes
