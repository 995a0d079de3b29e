-- uses: finite_homes, sales
WITH lines AS (
    SELECT
        regr_sxy(bathrooms, area) / (regr_sxx(bathrooms, area) + 1) AS bath_slope,
        regr_avgy(bathrooms, area) - bath_slope * regr_avgx(bathrooms, area) AS bath_start,
        regr_sxy(bedrooms, area) / (regr_sxx(bedrooms, area) + 1) AS bed_slope,
        regr_avgy(bedrooms, area) - bed_slope * regr_avgx(bedrooms, area) AS bed_start
    FROM (SELECT *, floor_area_sqm AS area FROM sales)
), guessed AS (
    SELECT
        *,
        bath_start + bath_slope * floor_area_sqm AS bath_guess,
        bed_start + bed_slope * floor_area_sqm AS bed_guess
    FROM finite_homes, lines
)
SELECT
    dataset, sale_id,
    coalesce(g.bathrooms, bath_guess) AS bathrooms,
    coalesce(g.bedrooms, bed_guess) AS bedrooms,
    g.bathrooms IS NULL AND bath_guess IS NOT NULL AS bathrooms_filled,
    g.bedrooms IS NULL AND bed_guess IS NOT NULL AS bedrooms_filled
FROM guessed AS g
