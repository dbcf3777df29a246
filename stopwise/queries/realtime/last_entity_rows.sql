-- The last row of each entity, within its kind.
-- uses: entity_rows
FROM entity_rows
QUALIFY received = max(received) OVER (PARTITION BY kind, authority, entity_id)
