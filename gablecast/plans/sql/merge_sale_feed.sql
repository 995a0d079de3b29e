-- uses: merged_sales
SELECT * FROM merged_sales
