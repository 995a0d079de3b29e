-- uses: described_homes
SELECT dataset, sale_id, lat_lon_ratio, lat_lon_product, COLUMNS('^dist_to_') FROM described_homes
