-- uses: described_homes, sales
SELECT
    (SELECT min(month_start) FROM sales) AS first_train_month,
    any_value(origin) AS origin_month,
    min(month_start) AS first_test_month,
    max(month_start) AS last_test_month,
    date_diff('month', origin_month, first_test_month)::INT AS lead_months,
    date_diff('month', first_test_month, last_test_month)::INT AS horizon_months,
    count(*) FILTER (month_start <= origin) AS early_test_count
FROM described_homes, (SELECT max(month_start) AS origin FROM sales)
WHERE dataset = 'test'
