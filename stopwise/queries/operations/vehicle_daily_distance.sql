-- uses: vehicle_position_history
WITH reports AS (
    SELECT authority, vehicle_id, reported_at, reported_at::DATE AS report_date,
           radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
    FROM vehicle_position_history WHERE latitude IS NOT NULL
), hops AS (
    SELECT *, date_diff('second', lag(reported_at) OVER track, reported_at) AS took,
           2 * 6371000 * asin(sqrt(
               sin((lat - lag(lat) OVER track) / 2) ^ 2
               + cos(lat) * cos(lag(lat) OVER track) * sin((lon - lag(lon) OVER track) / 2) ^ 2
           )) AS metres
    FROM reports
    WINDOW track AS (PARTITION BY authority, vehicle_id, report_date ORDER BY reported_at)
)
SELECT authority, vehicle_id, report_date, count(*) AS reports,
       count(*) FILTER (took > 900) AS gaps,
       count(*) FILTER (took <= 900 AND metres > 50 * took) AS jumps,
       coalesce(sum(metres) FILTER (took <= 900 AND metres <= 50 * took), 0) AS distance_m,
       coalesce(sum(took) FILTER (took <= 900 AND metres <= 50 * took), 0)::BIGINT
           AS tracked_seconds
FROM hops
GROUP BY ALL
