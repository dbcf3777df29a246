-- The last record for each key of each table; a stored row comes before any delivery.
-- uses: accepted_records, stored_records
SELECT table_name, v, feed_seq
FROM (FROM accepted_records UNION ALL BY NAME FROM stored_records)
QUALIFY row_number() OVER (
    PARTITION BY table_name, key ORDER BY feed_seq DESC NULLS LAST, row_pos DESC) = 1
