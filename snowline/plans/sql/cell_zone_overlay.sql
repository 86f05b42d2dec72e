-- uses: overlay_rows
SELECT * EXCLUDE (row_id) FROM overlay_rows
