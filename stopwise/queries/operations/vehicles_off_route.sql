-- The nearest point of a segment is one of its ends, or the foot of the perpendicular between them.
-- uses: vehicle_position_history, path_segments
WITH planar AS (
    SELECT authority, vehicle_id, reported_at, trip_id, shape_id,
           radians(latitude::DOUBLE) AS own_lat, radians(longitude::DOUBLE) AS own_lon,
           6371000 * (last_lon - own_lon) * cos(own_lat) AS x1,
           6371000 * (last_lat - own_lat) AS y1,
           6371000 * (lon - own_lon) * cos(own_lat) AS x2,
           6371000 * (lat - own_lat) AS y2
    FROM vehicle_position_history
    JOIN trips USING (trip_id)
    JOIN path_segments USING (agency_id, shape_id)
    WHERE latitude IS NOT NULL
)
SELECT authority, vehicle_id, reported_at, trip_id, shape_id,
       min(CASE WHEN x1 * (x2 - x1) + y1 * (y2 - y1) >= 0 THEN sqrt(x1 ^ 2 + y1 ^ 2)
                WHEN x2 * (x2 - x1) + y2 * (y2 - y1) <= 0 THEN sqrt(x2 ^ 2 + y2 ^ 2)
                ELSE abs(x1 * (y2 - y1) - y1 * (x2 - x1)) / sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)
           END) AS offset_m,
       offset_m > 100 AS off_route
FROM planar
GROUP BY authority, vehicle_id, reported_at, trip_id, shape_id
