-- uses: last_entity_rows
SELECT authority, entity_id, (n - 1)::INTEGER AS pos,
       nullif(p.start, 0) AS start_time, nullif(p.end, 0) AS end_time
FROM (
    SELECT *, unnest(alert.active_period) AS p, generate_subscripts(alert.active_period, 1) AS n
    FROM last_entity_rows WHERE kind = 'alert'
)
