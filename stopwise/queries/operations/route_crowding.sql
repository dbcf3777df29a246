-- uses: vehicle_position_history
SELECT agency_id, t.route_id, direction_id, hour(reported_at)::INTEGER AS utc_hour,
       count(*) AS reports, count(*) FILTER (occupancy_status >= 3) AS crowded,
       avg((occupancy_status >= 3)::INTEGER) AS crowded_share,
       avg(occupancy_percentage) FILTER (occupancy_percentage >= 0) AS mean_percentage
FROM vehicle_position_history JOIN trips t USING (trip_id)
WHERE occupancy_status BETWEEN 0 AND 6
GROUP BY ALL
