-- uses: finite_homes
-- All homes, with the features that need nothing but the row.
SELECT
    * EXCLUDE (address, street_words, distances),
    make_date(sale_year, sale_month, 1) AS month_start,
    (month_start - DATE '1970-01-01')::DOUBLE AS days,
    if(len(street_words) > 1, street_words[-2] || ' ', '') || street_words[-1] AS street,
    string_split(postcode, ' ')[2] AS inward_code,
    coalesce(list_filter(
        regexp_extract_all(address, '[\pL\pN_]+'),
        lambda word: word IN ('road', 'street', 'avenue', 'lane', 'square',
                              'drive', 'court', 'place', 'gardens', 'mews')
    )[1], 'unknown') AS street_type,
    regexp_matches(address, 'flat|apartment|unit|floor|level')::INT AS is_flat_or_apt,
    coalesce(nullif(regexp_extract(address, '[0-9]+'), '')::DOUBLE, 0) AS address_number,
    length(full_address)::INT AS address_length,
    contains(address, 'mansion')::INT AS has_mansion,
    contains(address, 'penthouse')::INT AS has_penthouse,
    contains(address, 'cottage')::INT AS has_cottage,
    contains(address, 'studio')::INT AS has_studio,
    contains(address, 'garden')::INT AS has_garden,
    contains(address, 'park')::INT AS has_park,
    contains(address, 'view')::INT AS has_view,
    contains(address, 'river')::INT AS has_river,
    contains(address, 'new build')::INT AS has_new_build,
    coalesce(outcode, 'nan') || '_' || coalesce(property_type, 'nan') AS outcode_proptype,
    coalesce(outcode, 'nan') || '_' || coalesce(tenure, 'nan') AS outcode_tenure,
    latitude / nullif(longitude + 1e-9, 0) AS lat_lon_ratio,
    latitude * longitude AS lat_lon_product,
    distances[1] AS dist_to_city_center,
    distances[2] AS dist_to_canary_wharf,
    distances[3] AS dist_to_westminster,
    distances[4] AS dist_to_heathrow
FROM (
    SELECT
        *,
        lower(full_address) AS address,
        string_split(string_split(full_address, ',')[-3], ' ') AS street_words,
        list_transform(
            [[51.5074, -0.1278], [51.5055, -0.0195], [51.4994, -0.1244], [51.4700, -0.4543]],
            lambda place: 2 * 6371 * asin(sqrt(
                sin(radians(latitude - place[1]) / 2) ** 2
                + cos(radians(latitude)) * cos(radians(place[1]))
                * sin(radians(longitude - place[2]) / 2) ** 2
            ))
        ) AS distances
    FROM finite_homes
)
