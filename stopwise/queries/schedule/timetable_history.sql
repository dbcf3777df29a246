-- uses: timetable_columns, stored_records, accepted_records
WITH delivered AS (
    SELECT DISTINCT a.*, r.fetched_at
    FROM accepted_records a
    JOIN feed_records r ON r.feed_seq = a.feed_seq AND r.row_pos = a.row_pos
        AND r.file_name = a.table_name || '.txt'
    QUALIFY a.row_pos = max(a.row_pos) OVER (PARTITION BY table_name, key, a.feed_seq)
), compared AS (
    SELECT *, lag(v) OVER (PARTITION BY table_name, key ORDER BY feed_seq NULLS FIRST) AS earlier
    FROM (FROM delivered UNION ALL BY NAME FROM stored_records)
    JOIN (
        SELECT table_name, list(column_name ORDER BY place) AS names
        FROM timetable_columns GROUP BY ALL
    ) USING (table_name)
), changed AS (
    SELECT *, list_sort(list_filter(
        names, lambda name, i: earlier IS NOT NULL AND v[i] IS DISTINCT FROM earlier[i]
    )) AS changed_columns
    FROM compared
)
SELECT table_name, key[if(table_name = 'shapes', 2, 1)] AS record_id,
       CASE table_name WHEN 'routes' THEN key[2] WHEN 'shapes' THEN key[1] END AS key_agency_id,
       if(table_name IN ('stop_times', 'shapes'), key[-1], NULL)::INTEGER AS key_sequence,
       if(table_name = 'calendar_dates', key[2], NULL)::DATE AS key_date,
       (row_number() OVER in_order)::INTEGER AS version, feed_seq, fetched_at AS valid_from,
       lead(fetched_at) OVER in_order AS valid_to, changed_columns
FROM changed
WHERE earlier IS NULL OR len(changed_columns) > 0
WINDOW in_order AS (PARTITION BY table_name, key ORDER BY feed_seq NULLS FIRST)
