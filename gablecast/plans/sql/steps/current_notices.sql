-- The notice of each sale that was recorded last, ties to the highest number.
SELECT *, count(DISTINCT notice_id) OVER (PARTITION BY sale_id) AS notice_count
FROM sale_feed
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC, notice_id DESC) = 1
