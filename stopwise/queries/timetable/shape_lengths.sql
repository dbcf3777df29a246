-- uses: path_segments
SELECT agency_id, shape_id, count(*) AS points,
       sum(2 * 6371000 * asin(sqrt(
           sin((lat - last_lat) / 2) ^ 2 + cos(lat) * cos(last_lat) * sin((lon - last_lon) / 2) ^ 2
       ))) AS length_m,
       min(shape_pt_lat) AS min_lat, max(shape_pt_lat) AS max_lat,
       min(shape_pt_lon) AS min_lon, max(shape_pt_lon) AS max_lon,
       (SELECT count(*) FROM trips t WHERE t.agency_id = p.agency_id AND t.shape_id = p.shape_id)
           AS trips
FROM path_segments p
GROUP BY agency_id, shape_id
