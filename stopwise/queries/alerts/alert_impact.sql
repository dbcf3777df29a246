-- uses: upsert_alerts, affected_calls
SELECT authority, entity_id, a.effect, count(trip_id) AS calls,
       count(DISTINCT (trip_id, service_date)) FILTER (trip_id IS NOT NULL) AS runs,
       count(DISTINCT stop_id) AS stops
FROM upsert_alerts a LEFT JOIN affected_calls USING (authority, entity_id)
GROUP BY ALL
