-- uses: price_shapes
SELECT * FROM price_shapes
