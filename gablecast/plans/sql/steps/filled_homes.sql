-- uses: described_homes, modes
-- All homes with their seven attributes filled.
WITH by_mode AS (
    SELECT described_homes.* REPLACE (
        coalesce(floor_area_sqm, area_mode) AS floor_area_sqm,
        coalesce(living_rooms, living_rooms_mode) AS living_rooms,
        coalesce(tenure, tenure_mode) AS tenure,
        coalesce(property_type, type_mode) AS property_type,
        coalesce(energy_rating, rating_mode) AS energy_rating
    )
    FROM described_homes, modes
), lines AS (
    SELECT
        regr_sxy(bathrooms, area) / (regr_sxx(bathrooms, area) + 1) AS bath_slope,
        regr_avgy(bathrooms, area) - bath_slope * regr_avgx(bathrooms, area) AS bath_start,
        regr_sxy(bedrooms, area) / (regr_sxx(bedrooms, area) + 1) AS bed_slope,
        regr_avgy(bedrooms, area) - bed_slope * regr_avgx(bedrooms, area) AS bed_start
    FROM (SELECT *, floor_area_sqm AS area FROM by_mode WHERE dataset = 'train')
)
SELECT by_mode.* REPLACE (
    coalesce(bathrooms, bath_start + bath_slope * floor_area_sqm) AS bathrooms,
    coalesce(bedrooms, bed_start + bed_slope * floor_area_sqm) AS bedrooms
)
FROM by_mode, lines
