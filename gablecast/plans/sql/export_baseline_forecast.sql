-- uses: described_homes, district_offsets, log_trend
SELECT sale_id, exp(log_start + log_slope * days + coalesce(premium, 0)) - 1 AS price
FROM (SELECT sale_id FROM price_template)
LEFT JOIN (SELECT sale_id, outcode, days FROM described_homes WHERE dataset = 'test')
    USING (sale_id)
LEFT JOIN district_offsets USING (outcode), log_trend
