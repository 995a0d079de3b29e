-- uses: training, log_trend
-- Each district's mean distance from the log-price trend.
SELECT outcode, count(*) AS sale_count, avg(log_price - log_start - log_slope * days) AS premium
FROM training, log_trend GROUP BY outcode
