-- uses: entity_rows
SELECT fetch_id, entity_pos, authority, endpoint, entity_id, kind,
       list_where(
           ['id', 'is_deleted', 'trip_update', 'vehicle', 'alert', 'shape', 'stop',
            'trip_modifications'],
           [has_id, is_deleted IS NOT NULL, trip_update IS NOT NULL, vehicle IS NOT NULL,
            alert IS NOT NULL, shape IS NOT NULL, stop IS NOT NULL, trip_modifications IS NOT NULL]
       ) AS populated
FROM entity_rows
