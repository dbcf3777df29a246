-- uses: merged_records
SELECT v[1] AS service_id, v[2]::INTEGER AS monday, v[3]::INTEGER AS tuesday,
       v[4]::INTEGER AS wednesday, v[5]::INTEGER AS thursday, v[6]::INTEGER AS friday,
       v[7]::INTEGER AS saturday, v[8]::INTEGER AS sunday, v[9]::DATE AS start_date,
       v[10]::DATE AS end_date, feed_seq
FROM merged_records
WHERE table_name = 'calendar'
