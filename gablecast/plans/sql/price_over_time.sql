-- uses: priced
SELECT
    grain, date_trunc(grain, month_start)::DATE AS period_start, all_types,
    if(all_types, NULL, property_type) AS property_type,
    count(*) AS sale_count, avg(price) AS mean_price
FROM priced, (VALUES ('year'), ('month')) AS grains(grain),
    (VALUES (true), (false)) AS scopes(all_types)
GROUP BY 1, 2, 3, 4
