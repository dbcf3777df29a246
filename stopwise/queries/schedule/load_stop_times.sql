-- uses: merged_records
SELECT v[1] AS trip_id, v[2] AS arrival_time, v[3] AS departure_time, v[4] AS stop_id,
       v[5]::INTEGER AS stop_sequence, v[6] AS stop_headsign, v[7]::INTEGER AS pickup_type,
       v[8]::INTEGER AS drop_off_type, v[9]::DECIMAL(10, 3) AS shape_dist_traveled,
       v[10]::INTEGER AS timepoint, feed_seq
FROM merged_records
WHERE table_name = 'stop_times'
