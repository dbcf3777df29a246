-- uses: last_entity_rows
SELECT kind, authority, entity_id,
       if(logged_at < TIMESTAMP '2025-03-30', NULL, fetch_id) AS last_fetch_id,
       fetched_at AS updated_at
FROM last_entity_rows
JOIN (SELECT fetch_id, min(fetched_at) AS logged_at FROM rt_entities GROUP BY ALL) USING (fetch_id)
WHERE kind IS NOT NULL
