-- uses: lookup_alerts, replace_alert_periods
WITH periods AS (
    SELECT authority, target_id AS route_id, entity_id,
           greatest(start_time, epoch(TIMESTAMP '2025-03-27')::BIGINT) AS starts,
           least(end_time, epoch(TIMESTAMP '2025-04-03')::BIGINT) AS ends
    FROM lookup_alerts LEFT JOIN replace_alert_periods USING (authority, entity_id)
    WHERE target_kind = 'route' AND starts < ends
), openings AS (
    SELECT DISTINCT authority, route_id, starts
    FROM periods p
    WHERE NOT EXISTS (
        FROM periods q
        WHERE (q.authority, q.route_id) = (p.authority, p.route_id)
          AND q.starts < p.starts AND q.ends >= p.starts)
)
SELECT p.authority, p.route_id, make_timestamp(o.starts * 1000000) AS spell_start,
       make_timestamp(max(p.ends) * 1000000) AS spell_end, count(DISTINCT p.entity_id) AS alerts
FROM periods p
ASOF JOIN openings o
    ON o.authority = p.authority AND o.route_id = p.route_id AND p.starts >= o.starts
GROUP BY ALL
