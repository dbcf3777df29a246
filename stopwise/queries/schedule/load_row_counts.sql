SELECT feed_seq, file_name, count(DISTINCT row_pos) AS row_count
FROM feed_records
GROUP BY ALL
