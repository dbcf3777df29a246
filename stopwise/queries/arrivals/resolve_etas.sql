-- uses: live_eta
SELECT authority, entity_id, trip_id, stop_sequence, stop_id, scheduled_arrival, eta, eta_source,
       delay_seconds
FROM live_eta
