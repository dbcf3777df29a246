-- uses: entity_rows
WITH lists AS (
    SELECT authority, entity_id, vehicle.multi_carriage_details AS carriages
    FROM entity_rows
    WHERE len(vehicle.multi_carriage_details) > 0
    QUALIFY received = max(received) OVER (PARTITION BY authority, entity_id)
)
SELECT authority, entity_id, (n - 1)::INTEGER AS carriage_sequence,
       nullif(c.id, '') AS carriage_id, nullif(c.label, '') AS label,
       coalesce(c.occupancy_status, 7) AS occupancy_status,
       if(c.occupancy_percentage > 0, c.occupancy_percentage, NULL) AS occupancy_percentage
FROM (SELECT *, unnest(carriages) AS c, generate_subscripts(carriages, 1) AS n FROM lists)
