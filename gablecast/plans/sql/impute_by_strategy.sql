-- uses: finite_homes, modes, sales
SELECT
    dataset, sale_id,
    coalesce(floor_area_sqm, area_mode) AS area_by_mode,
    coalesce(floor_area_sqm, (SELECT avg(floor_area_sqm) FROM sales)) AS area_by_mean,
    coalesce(floor_area_sqm, (SELECT median(floor_area_sqm) FROM sales)) AS area_by_median,
    coalesce(floor_area_sqm, 0) AS area_by_constant,
    coalesce(tenure, tenure_mode) AS tenure_by_mode
FROM finite_homes, modes
