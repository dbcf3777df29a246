-- uses: merged_records
SELECT v[1] AS agency_id, v[2] AS agency_name, v[3] AS agency_url, v[4] AS agency_timezone,
       v[5] AS agency_lang, v[6] AS agency_phone, v[7] AS agency_fare_url, v[8] AS agency_email,
       feed_seq
FROM merged_records
WHERE table_name = 'agency'
