-- Each valid shape point with the one before it, or itself at the start, in radians.
SELECT *, radians(shape_pt_lat) AS lat, radians(shape_pt_lon) AS lon,
       radians(lag(shape_pt_lat, 1, shape_pt_lat) OVER path) AS last_lat,
       radians(lag(shape_pt_lon, 1, shape_pt_lon) OVER path) AS last_lon
FROM shapes
WHERE abs(shape_pt_lat) <= 90 AND abs(shape_pt_lon) <= 180
  AND NOT (shape_pt_lat = 0 AND shape_pt_lon = 0)
WINDOW path AS (PARTITION BY agency_id, shape_id ORDER BY shape_pt_sequence)
