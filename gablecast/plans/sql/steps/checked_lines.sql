-- Each delivered line with its unquoted fields and its outcome.
WITH split AS (
    SELECT *, list_transform(
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ),
        lambda field: if(field IN ('', 'NA', 'NaN'), NULL, field)
    ) AS f
    FROM sale_csv_lines
)
SELECT *, CASE
    WHEN raw_line = '' OR starts_with(raw_line, 'sale_id,') THEN 'skipped'
    WHEN NOT regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),){17}') THEN 'shape'
    WHEN list_bool_or([NOT regexp_full_match(v, '-?[0-9]+') FOR v IN [f[1], f[15], f[16]]])
        OR (f[1] IS NOT NULL AND try_cast(f[1] AS BIGINT) IS NULL)
        OR list_bool_or([v IS NOT NULL AND try_cast(v AS INT) IS NULL FOR v IN f[15:16]])
        OR list_bool_or([
            NOT regexp_full_match(v, '-?([0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|inf)')
            FOR v IN f[6:11] || [f[17]]
        ]) THEN 'number'
    WHEN f[1] IS NOT NULL AND f[15]::INT BETWEEN 1 AND 12 AND f[16]::INT BETWEEN 1900 AND 2100
        THEN 'accepted'
    ELSE 'required'
END AS outcome
FROM split
