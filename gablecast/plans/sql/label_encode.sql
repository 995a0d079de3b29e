-- uses: modes, sales
SELECT
    sale_id,
    property_type,
    CASE WHEN type_mode IS NOT NULL THEN
        dense_rank() OVER (ORDER BY coalesce(property_type, type_mode))::INT - 1
    END AS property_type_code,
    outcode,
    CASE WHEN outcode_mode IS NOT NULL THEN
        dense_rank() OVER (ORDER BY coalesce(outcode, outcode_mode))::INT - 1
    END AS outcode_code
FROM sales, modes
