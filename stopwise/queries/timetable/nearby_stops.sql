-- 400 metres are less than a ten-thousandth of a radian of latitude.
WITH boarding AS (
    SELECT stop_id, parent_station, radians(stop_lat) AS lat, radians(stop_lon) AS lon
    FROM stops
    WHERE coalesce(location_type, 0) = 0 AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
      AND NOT (stop_lat = 0 AND stop_lon = 0)
)
SELECT a.stop_id AS stop_a, b.stop_id AS stop_b,
       2 * 6371000 * asin(least(1, sqrt(
           sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
       ))) AS distance_m,
       (a.parent_station = b.parent_station) IS TRUE AS same_station
FROM boarding a JOIN boarding b ON b.lat BETWEEN a.lat - 0.0001 AND a.lat + 0.0001
WHERE a.stop_id < b.stop_id AND distance_m <= 400
