-- uses: priced
SELECT sale_id, latitude, longitude, bathrooms, bedrooms, floor_area_sqm, living_rooms, price
FROM priced WHERE latitude IS NOT NULL AND longitude IS NOT NULL
