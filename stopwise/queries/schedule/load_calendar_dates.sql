-- uses: merged_records
SELECT v[1] AS service_id, v[2]::DATE AS date, v[3]::INTEGER AS exception_type, feed_seq
FROM merged_records
WHERE table_name = 'calendar_dates'
