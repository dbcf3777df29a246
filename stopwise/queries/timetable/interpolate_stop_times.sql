-- uses: timed_calls
WITH calls AS (
    SELECT trip_id, stop_sequence, coalesce(arrives, departs) AS known,
           shape_dist_traveled AS metres,
           row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS n
    FROM timed_calls
), anchors AS (
    FROM calls WHERE known IS NOT NULL
), estimated AS (
    SELECT c.trip_id, c.stop_sequence,
           CASE WHEN c.known IS NOT NULL THEN 'given'
                WHEN a.n IS NULL OR b.n IS NULL THEN 'none'
                WHEN a.metres < b.metres AND c.metres BETWEEN a.metres AND b.metres THEN 'distance'
                ELSE 'count'
           END AS method,
           CASE method
               WHEN 'given' THEN c.known
               WHEN 'distance'
                   THEN a.known + (b.known - a.known)
                                  * (c.metres - a.metres) / (b.metres - a.metres)
               WHEN 'count' THEN a.known + (b.known - a.known) * (c.n - a.n) / (b.n - a.n)
           END AS arrival_seconds
    FROM calls c
    ASOF LEFT JOIN anchors a ON a.trip_id = c.trip_id AND c.n > a.n
    ASOF LEFT JOIN anchors b ON b.trip_id = c.trip_id AND c.n < b.n
)
SELECT trip_id, stop_sequence, arrival_seconds, method FROM estimated
