-- uses: merged_records
SELECT v[1] AS stop_id, v[2] AS agency_id, v[3] AS stop_code, v[4] AS stop_name, v[5] AS stop_desc,
       v[6]::DECIMAL(10, 7) AS stop_lat, v[7]::DECIMAL(10, 7) AS stop_lon, v[8] AS zone_id,
       v[9] AS stop_url, v[10]::INTEGER AS location_type, v[11] AS parent_station,
       v[12]::INTEGER AS wheelchair_boarding, v[13] AS platform_code, feed_seq
FROM merged_records
WHERE table_name = 'stops'
