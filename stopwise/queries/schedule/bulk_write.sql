-- uses: timetable_columns, stored_records, accepted_records, merged_records
SELECT table_name, mode,
       (SELECT count(*) FROM stored_records r WHERE r.table_name = t.table_name) AS rows_before,
       (SELECT count(*) FROM accepted_records r WHERE r.table_name = t.table_name) AS rows_sent,
       (SELECT count(*) FROM (
            SELECT table_name, 'replace' AS mode FROM merged_records
            UNION ALL SELECT table_name, 'append' FROM stored_records
            UNION ALL SELECT table_name, 'append' FROM accepted_records
        ) r WHERE r.table_name = t.table_name AND r.mode = t.mode) AS rows_after
FROM (SELECT DISTINCT table_name, unnest(['replace', 'append']) AS mode FROM timetable_columns) t
