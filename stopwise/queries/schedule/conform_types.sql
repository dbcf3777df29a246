-- uses: delivered_cells
SELECT feed_seq, table_name, row_pos, column_name, reason, raw_value
FROM delivered_cells
WHERE reason IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY feed_seq, table_name, row_pos)
