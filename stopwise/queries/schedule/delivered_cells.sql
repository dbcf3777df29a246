-- One row per delivered record and column of its table: the text, its value and any fault.
-- uses: timetable_columns
WITH cells AS (
    SELECT feed_seq, table_name, row_pos, place, column_name, kind, required,
           CASE WHEN column_name = 'agency_id' AND table_name IN ('stops', 'trips', 'shapes')
                THEN agency_id
                ELSE nullif(cells[list_max(
                    list_transform(header, lambda name, i: if(name = column_name, i, NULL))
                )], '')
           END AS raw_value
    FROM (SELECT DISTINCT * FROM feed_records)
    JOIN timetable_columns ON file_name = table_name || '.txt'
)
SELECT *,
       CASE
           WHEN kind = '' THEN raw_value
           WHEN kind = 'int' THEN if(
               regexp_full_match(raw_value, ' *[+-]?[0-9]+ *'),
               try_cast(raw_value AS INTEGER)::VARCHAR, NULL)
           WHEN kind = 'date' THEN if(
               regexp_full_match(raw_value, ' *[0-9]{8} *') AND trim(raw_value) >= '0001',
               try_strptime(trim(raw_value), '%Y%m%d')::DATE::VARCHAR, NULL)
           WHEN NOT regexp_full_match(
               raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN NULL
           WHEN kind = 'degrees' THEN try_cast(raw_value AS DECIMAL(10, 7))::VARCHAR
           ELSE try_cast(raw_value AS DECIMAL(10, 3))::VARCHAR
       END AS converted,
       CASE WHEN raw_value IS NULL AND required THEN 'missing'
            WHEN raw_value IS NOT NULL AND converted IS NULL THEN 'bad_value'
       END AS reason
FROM cells
