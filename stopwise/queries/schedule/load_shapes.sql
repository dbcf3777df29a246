-- uses: merged_records
SELECT v[1] AS agency_id, v[2] AS shape_id, v[3]::DECIMAL(10, 7) AS shape_pt_lat,
       v[4]::DECIMAL(10, 7) AS shape_pt_lon, v[5]::INTEGER AS shape_pt_sequence,
       v[6]::DECIMAL(10, 3) AS shape_dist_traveled, feed_seq
FROM merged_records
WHERE table_name = 'shapes'
