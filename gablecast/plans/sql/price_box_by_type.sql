-- uses: priced
WITH boxed AS (
    SELECT
        property_type, price,
        quantile_cont(price, 0.25) OVER same_type AS q1_price,
        median(price) OVER same_type AS median_price,
        quantile_cont(price, 0.75) OVER same_type AS q3_price,
        1.5 * (q3_price - q1_price) AS reach,
        price BETWEEN q1_price - reach AND q3_price + reach AS fenced
    FROM priced WINDOW same_type AS (PARTITION BY property_type)
)
SELECT
    property_type, count(*) AS sale_count, q1_price, median_price, q3_price,
    min(price) FILTER (fenced) AS low_whisker, max(price) FILTER (fenced) AS high_whisker,
    count(*) FILTER (NOT fenced) AS outlier_count
FROM boxed GROUP BY property_type, q1_price, median_price, q3_price
