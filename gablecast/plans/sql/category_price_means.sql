-- uses: category_means
SELECT * FROM category_means WHERE feature != 'postcode'
