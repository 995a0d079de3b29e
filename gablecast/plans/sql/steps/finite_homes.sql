-- uses: homes
-- All homes, with NaN and infinities as null.
SELECT * REPLACE (
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    CASE WHEN isfinite(bathrooms) THEN bathrooms END AS bathrooms,
    CASE WHEN isfinite(bedrooms) THEN bedrooms END AS bedrooms,
    CASE WHEN isfinite(floor_area_sqm) THEN floor_area_sqm END AS floor_area_sqm,
    CASE WHEN isfinite(living_rooms) THEN living_rooms END AS living_rooms,
    CASE WHEN isfinite(price) THEN price END AS price
)
FROM homes
