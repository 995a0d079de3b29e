-- uses: checked_lines
SELECT line_id, file_name, line_no, raw_line, outcome AS reason
FROM checked_lines WHERE outcome NOT IN ('accepted', 'skipped')
