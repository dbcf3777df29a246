-- uses: flat_alert_rows
SELECT * EXCLUDE (received)
FROM flat_alert_rows
QUALIFY received = max(received) OVER (PARTITION BY authority, entity_id)
