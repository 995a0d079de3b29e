-- uses: described_homes, priced
-- The median-filled search columns of priced sales and unpriced homes, one row per value.
WITH filled AS (
    SELECT
        dataset, sale_id, price, sale_month, sale_year, address_length,
        coalesce(latitude, (SELECT median(latitude) FROM priced)) AS latitude,
        coalesce(longitude, (SELECT median(longitude) FROM priced)) AS longitude,
        coalesce(bathrooms, (SELECT median(bathrooms) FROM priced)) AS bathrooms,
        coalesce(bedrooms, (SELECT median(bedrooms) FROM priced)) AS bedrooms,
        coalesce(floor_area_sqm, (SELECT median(floor_area_sqm) FROM priced)) AS floor_area_sqm,
        coalesce(living_rooms, (SELECT median(living_rooms) FROM priced)) AS living_rooms
    FROM described_homes WHERE dataset = 'test' OR price IS NOT NULL
), derived AS (
    SELECT
        *,
        bedrooms + living_rooms AS rooms,
        latitude * longitude AS lat_lon_product,
        latitude / nullif(longitude + 1e-9, 0) AS lat_lon_ratio
    FROM filled
)
SELECT * FROM derived UNPIVOT INCLUDE NULLS (x FOR name IN (
    latitude, longitude, bathrooms, bedrooms, floor_area_sqm, living_rooms,
    sale_month, sale_year, address_length, rooms, lat_lon_product, lat_lon_ratio
))
