-- uses: delivered_cells
SELECT feed_seq, table_name, row_pos, list(raw_value ORDER BY place) AS aligned
FROM delivered_cells
GROUP BY ALL
