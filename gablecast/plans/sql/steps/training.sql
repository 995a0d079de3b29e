-- uses: priced
-- The sales with a finite price of 0 or more.
SELECT *, ln(1 + price) AS log_price FROM priced WHERE price >= 0
