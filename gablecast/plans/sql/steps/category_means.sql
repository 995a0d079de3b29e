-- uses: priced
-- The mean price of every category of every text feature, and each feature's fallback.
SELECT
    feature, category, count(*) AS sale_count, avg(price) AS mean_price,
    avg(avg(price)) OVER (PARTITION BY feature) AS fallback_price
FROM priced UNPIVOT (category FOR feature IN (
    postcode, outcode, tenure, property_type, inward_code,
    street, street_type, outcode_proptype, outcode_tenure
))
GROUP BY feature, category
