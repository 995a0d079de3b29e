-- uses: checked_lines
SELECT
    file_name, f[1]::BIGINT AS sale_id, f[2] AS full_address, f[3] AS postcode, f[4] AS country,
    f[5] AS outcode, f[6]::DOUBLE AS latitude, f[7]::DOUBLE AS longitude, f[8]::DOUBLE AS bathrooms,
    f[9]::DOUBLE AS bedrooms, f[10]::DOUBLE AS floor_area_sqm, f[11]::DOUBLE AS living_rooms,
    f[12] AS tenure, f[13] AS property_type, f[14] AS energy_rating, f[15]::INT AS sale_month,
    f[16]::INT AS sale_year, f[17]::DOUBLE AS price
FROM checked_lines WHERE outcome = 'accepted'
