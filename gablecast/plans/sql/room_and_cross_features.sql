-- uses: described_homes
SELECT
    dataset, sale_id,
    bedrooms + living_rooms AS rooms,
    rooms / greatest(bedrooms, 1) AS rooms_per_bedroom,
    CASE WHEN rooms IS NOT NULL THEN bathrooms / greatest(rooms, 1) END AS bath_per_room,
    outcode_proptype, outcode_tenure
FROM described_homes
