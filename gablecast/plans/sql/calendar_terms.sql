-- uses: calendar, described_homes, sales
WITH wanted AS (
    SELECT month_start, month_start > (SELECT max(month_start) FROM sales) AS is_future, term, value
    FROM calendar
)
SELECT * FROM wanted PIVOT (max(value) FOR term IN (
    const, trend_1, trend_2, trend_3, trend_4, trend_5, trend_6, trend_7, trend_8, trend_9,
    trend_10, trend_11, trend_12, season_2, season_3, season_4, season_5, season_6, season_7,
    season_8, season_9, season_10, season_11, season_12,
    sin_1, cos_1, sin_2, cos_2, sin_3, cos_3, sin_4, cos_4
))
WHERE month_start IN (SELECT month_start FROM sales)
    OR (is_future AND month_start <= (SELECT max(month_start) FROM described_homes))
