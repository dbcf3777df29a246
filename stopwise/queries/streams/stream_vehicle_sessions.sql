-- uses: vehicle_position_history
WITH marked AS (
    SELECT authority, vehicle_id, reported_at,
           (reported_at <= lag(reported_at) OVER track + INTERVAL 900 SECOND) IS NOT TRUE AS opens
    FROM vehicle_position_history
    WINDOW track AS (PARTITION BY authority, vehicle_id ORDER BY reported_at)
), assigned AS (
    SELECT *, max(if(opens, reported_at, NULL)) OVER track AS started_at
    FROM marked
    WINDOW track AS (PARTITION BY authority, vehicle_id ORDER BY reported_at)
)
SELECT authority, vehicle_id, started_at, max(reported_at) AS ended_at, count(*) AS reports
FROM assigned
GROUP BY ALL
