-- uses: training
SELECT
    month_start, property_type, count(*) AS sale_count, avg(price) AS mean_price,
    avg(log_price) AS mean_log_price
FROM training GROUP BY month_start, property_type
