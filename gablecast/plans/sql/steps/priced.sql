-- uses: sales
-- The sales with a finite price.
SELECT * FROM sales WHERE price IS NOT NULL
