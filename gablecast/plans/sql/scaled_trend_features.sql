-- uses: calendar, described_homes, sales
WITH scaling AS (
    SELECT term, avg(value) AS centre, if(stddev_pop(value) < 1e-12, 1, stddev_pop(value)) AS spread
    FROM sales JOIN calendar USING (month_start) GROUP BY term
), scaled AS (
    SELECT month_start AS term_month, term, (value - centre) / spread AS z
    FROM calendar JOIN scaling USING (term)
), terms AS (
    SELECT * FROM scaled PIVOT (max(z) FOR term IN (
        const, trend_1, trend_2, trend_3, trend_4, trend_5, trend_6, trend_7, trend_8, trend_9,
        trend_10, trend_11, trend_12, season_2, season_3, season_4, season_5, season_6, season_7,
        season_8, season_9, season_10, season_11, season_12,
        sin_1, cos_1, sin_2, cos_2, sin_3, cos_3, sin_4, cos_4
    ))
), placed AS (
    SELECT dataset, sale_id, CASE
        WHEN dataset = 'train' OR month_start > (SELECT max(month_start) FROM sales)
        THEN month_start
    END AS term_month
    FROM described_homes
)
SELECT * EXCLUDE (term_month) FROM placed LEFT JOIN terms USING (term_month)
