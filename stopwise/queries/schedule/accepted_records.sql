-- The valid records without a broken link, with the values of their table's key.
-- uses: valid_records, find_orphans
SELECT *,
       CASE WHEN table_name IN ('routes', 'calendar_dates') THEN [v[1], v[2]]
            WHEN table_name = 'stop_times' THEN [v[1], v[5]]
            WHEN table_name = 'shapes' THEN [v[1], v[2], v[5]]
            ELSE [v[1]]
       END AS key
FROM valid_records ANTI JOIN find_orphans USING (feed_seq, table_name, row_pos)
