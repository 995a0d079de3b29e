-- uses: described_homes
SELECT dataset, sale_id, street, inward_code FROM described_homes
