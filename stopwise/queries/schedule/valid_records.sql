-- The records without a failing column, with their converted values `v` in table order.
-- uses: delivered_cells
SELECT feed_seq, table_name, row_pos, list(converted ORDER BY place) AS v
FROM delivered_cells
GROUP BY ALL
HAVING count(reason) = 0
