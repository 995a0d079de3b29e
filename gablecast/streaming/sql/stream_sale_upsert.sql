-- uses: current_notices
SELECT * EXCLUDE (notice_id, recorded_at, notice_count), notice_id, notice_count
FROM current_notices
