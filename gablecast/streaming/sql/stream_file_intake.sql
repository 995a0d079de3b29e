-- uses: checked_lines
SELECT
    file_name, count(*) AS line_count,
    count(*) FILTER (outcome = 'accepted') AS accepted_count,
    count(*) FILTER (outcome = 'skipped') AS skipped_count,
    count(*) FILTER (outcome = 'shape') AS shape_count,
    count(*) FILTER (outcome = 'number') AS number_count,
    count(*) FILTER (outcome = 'required') AS required_count
FROM checked_lines GROUP BY file_name
