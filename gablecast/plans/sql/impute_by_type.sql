-- uses: modes, sales
SELECT
    sale_id,
    coalesce(bedrooms, median(bedrooms) OVER ()) AS bedrooms,
    coalesce(bathrooms, median(bathrooms) OVER ()) AS bathrooms,
    coalesce(latitude, median(latitude) OVER ()) AS latitude,
    coalesce(longitude, median(longitude) OVER ()) AS longitude,
    coalesce(property_type, type_mode) AS property_type,
    coalesce(outcode, outcode_mode) AS outcode
FROM sales, modes
