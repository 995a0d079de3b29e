-- uses: binned_homes
SELECT * FROM binned_homes
