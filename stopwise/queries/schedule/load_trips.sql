-- uses: merged_records
SELECT v[1] AS trip_id, v[2] AS route_id, v[3] AS agency_id, v[4] AS service_id,
       v[5] AS trip_headsign, v[6] AS trip_short_name, v[7]::INTEGER AS direction_id,
       v[8] AS block_id, v[9] AS shape_id, v[10]::INTEGER AS wheelchair_accessible,
       v[11]::INTEGER AS bikes_allowed, feed_seq
FROM merged_records
WHERE table_name = 'trips'
