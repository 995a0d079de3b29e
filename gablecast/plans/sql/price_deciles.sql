-- uses: priced
WITH sorted AS (
    SELECT list(price ORDER BY price) AS prices, count(*) - 1 AS span FROM priced
), edges AS (
    SELECT list_sort(list(DISTINCT below + share * (coalesce(above, below) - below)))[2:] AS edges
    FROM (
        SELECT
            prices[i * span // 10 + 1] AS below,
            prices[i * span // 10 + 2] AS above,
            i * span % 10 / 10 AS share
        FROM sorted, range(11) AS deciles(i)
    )
)
SELECT sale_id, price, len(list_filter(edges, lambda edge: edge < price))::INT AS price_bin
FROM priced, edges
