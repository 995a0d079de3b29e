-- uses: described_homes, category_means
-- Per home, a map from each text feature to its encoding.
SELECT dataset, sale_id, map(list(feature), list(coalesce(mean_price, fallback))) AS encoded
FROM described_homes UNPIVOT INCLUDE NULLS (category FOR feature IN (
    postcode, outcode, tenure, property_type, inward_code,
    street, street_type, outcode_proptype, outcode_tenure
)) AS cells
LEFT JOIN category_means USING (feature, category)
LEFT JOIN (SELECT feature, max(fallback_price) AS fallback FROM category_means GROUP BY feature)
    USING (feature)
GROUP BY dataset, sale_id
