-- uses: described_homes
-- The sold homes, whatever their price.
SELECT * FROM described_homes WHERE dataset = 'train'
