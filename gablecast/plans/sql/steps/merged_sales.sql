-- uses: current_notices
-- The sold homes after the feed.
SELECT *, 'kept' AS merge_action FROM sold_homes ANTI JOIN current_notices USING (sale_id)
UNION ALL BY NAME
SELECT
    * EXCLUDE (notice_id, recorded_at, notice_count),
    if(sale_id IN (SELECT sale_id FROM sold_homes), 'updated', 'inserted') AS merge_action
FROM current_notices
