-- uses: mean_encodings
SELECT
    dataset, sale_id,
    encoded['outcode'] AS outcode_enc,
    encoded['tenure'] AS tenure_enc,
    encoded['property_type'] AS property_type_enc,
    encoded['inward_code'] AS inward_code_enc,
    encoded['street'] AS street_enc,
    encoded['street_type'] AS street_type_enc,
    encoded['outcode_proptype'] AS outcode_proptype_enc,
    encoded['outcode_tenure'] AS outcode_tenure_enc
FROM mean_encodings
