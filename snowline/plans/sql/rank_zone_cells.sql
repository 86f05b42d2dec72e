-- uses: ranked_rows
SELECT * EXCLUDE (row_id) FROM ranked_rows
