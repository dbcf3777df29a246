-- uses: merged_records
SELECT v[1] AS route_id, v[2] AS agency_id, v[3] AS route_short_name, v[4] AS route_long_name,
       v[5] AS route_desc, v[6]::INTEGER AS route_type, v[7] AS route_url, v[8] AS route_color,
       v[9] AS route_text_color, feed_seq
FROM merged_records
WHERE table_name = 'routes'
