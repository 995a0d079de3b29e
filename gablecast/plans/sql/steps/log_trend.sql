-- uses: training
-- The ridge line of log price on days.
SELECT
    regr_sxy(log_price, days) / (regr_sxx(log_price, days) + 0.1) AS log_slope,
    avg(log_price) - log_slope * avg(days) AS log_start
FROM training
