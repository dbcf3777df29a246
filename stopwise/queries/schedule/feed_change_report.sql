-- uses: align_columns, accepted_records, stored_records
WITH effects AS (
    SELECT feed_seq, table_name, row_pos,
           CASE WHEN row_pos < max(row_pos) OVER (PARTITION BY feed_seq, table_name, key)
                    THEN 'superseded'
                WHEN s.v IS NULL THEN 'added'
                WHEN s.v IS NOT DISTINCT FROM a.v THEN 'unchanged'
                ELSE 'changed'
           END AS effect
    FROM accepted_records a LEFT JOIN stored_records s USING (table_name, key)
)
SELECT feed_seq, table_name,
       count(*) FILTER (effect = 'added') AS added,
       count(*) FILTER (effect = 'changed') AS changed,
       count(*) FILTER (effect = 'unchanged') AS unchanged,
       count(*) FILTER (effect = 'superseded') AS superseded,
       count(*) FILTER (effect IS NULL) AS rejected
FROM align_columns LEFT JOIN effects USING (feed_seq, table_name, row_pos)
GROUP BY ALL
