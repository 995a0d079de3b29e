-- uses: described_homes, sales
SELECT
    dataset, sale_id, month_start,
    (month_start - min(month_start) OVER (PARTITION BY dataset))::INT AS time_numeric,
    (month_start - (SELECT min(month_start) FROM sales))::INT AS days_since_train_start
FROM described_homes
