-- uses: entity_rows, state_rows, live_eta
WITH marks AS (
    SELECT authority, entity_id, arg_max(is_deleted IS TRUE, received) AS deleted
    FROM entity_rows GROUP BY ALL
)
SELECT authority, table_name, count(*) AS rows_before,
       count(*) FILTER (deleted) AS rows_deleted, count(*) FILTER (NOT deleted) AS rows_after
FROM (FROM state_rows UNION ALL SELECT 'live_eta', authority, entity_id FROM live_eta)
JOIN marks USING (authority, entity_id)
GROUP BY ALL
