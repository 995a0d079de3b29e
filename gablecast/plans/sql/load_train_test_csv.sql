-- uses: homes
SELECT * REPLACE (
    nullif(full_address, '') AS full_address,
    nullif(postcode, '') AS postcode,
    nullif(country, '') AS country,
    nullif(outcode, '') AS outcode,
    nullif(tenure, '') AS tenure,
    nullif(property_type, '') AS property_type,
    nullif(energy_rating, '') AS energy_rating,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
    if(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
    if(isnan(floor_area_sqm), NULL, floor_area_sqm) AS floor_area_sqm,
    if(isnan(living_rooms), NULL, living_rooms) AS living_rooms,
    if(isnan(price), NULL, price) AS price
)
FROM homes
