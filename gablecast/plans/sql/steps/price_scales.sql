-- uses: training
-- Each usable price on the raw and on the log scale, with its distance from that scale's mean.
SELECT *, v - avg(v) OVER (PARTITION BY price_scale) AS centred
FROM (SELECT unnest(['raw', 'log']) AS price_scale, unnest([price, log_price]) AS v FROM training)
