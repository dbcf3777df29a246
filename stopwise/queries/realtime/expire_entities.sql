-- uses: last_entity_rows, state_rows, live_eta
WITH owned AS (
    SELECT *, CASE WHEN table_name LIKE 'vehicle%' THEN 'vehicle'
                   WHEN table_name LIKE 'alert%' THEN 'alert'
                   ELSE 'trip_update' END AS kind
    FROM (FROM state_rows UNION ALL SELECT 'live_eta', authority, entity_id FROM live_eta)
)
SELECT authority, table_name, count(*) AS rows_before,
       count(*) FILTER (fetched_at < TIMESTAMP '2025-03-30') AS rows_deleted,
       count(*) FILTER (fetched_at >= TIMESTAMP '2025-03-30') AS rows_after
FROM owned JOIN last_entity_rows USING (kind, authority, entity_id)
GROUP BY ALL
