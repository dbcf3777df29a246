-- The columns of each timetable table in order, as name:type, with ! for a required one.
SELECT table_name, place, spec LIKE '%!' AS required,
       split_part(rtrim(spec, '!'), ':', 1) AS column_name,
       split_part(rtrim(spec, '!'), ':', 2) AS kind
FROM (
    SELECT table_name, unnest(specs) AS spec, generate_subscripts(specs, 1) AS place
    FROM (VALUES
        ('agency', ['agency_id!', 'agency_name!', 'agency_url!', 'agency_timezone!', 'agency_lang',
                    'agency_phone', 'agency_fare_url', 'agency_email']),
        ('stops', ['stop_id!', 'agency_id', 'stop_code', 'stop_name!', 'stop_desc',
                   'stop_lat:degrees!', 'stop_lon:degrees!', 'zone_id', 'stop_url',
                   'location_type:int', 'parent_station', 'wheelchair_boarding:int',
                   'platform_code']),
        ('routes', ['route_id!', 'agency_id!', 'route_short_name', 'route_long_name', 'route_desc',
                    'route_type:int!', 'route_url', 'route_color', 'route_text_color']),
        ('calendar', ['service_id!', 'monday:int!', 'tuesday:int!', 'wednesday:int!',
                      'thursday:int!', 'friday:int!', 'saturday:int!', 'sunday:int!',
                      'start_date:date!', 'end_date:date!']),
        ('calendar_dates', ['service_id!', 'date:date!', 'exception_type:int!']),
        ('trips', ['trip_id!', 'route_id!', 'agency_id!', 'service_id!', 'trip_headsign',
                   'trip_short_name', 'direction_id:int', 'block_id', 'shape_id',
                   'wheelchair_accessible:int', 'bikes_allowed:int']),
        ('stop_times', ['trip_id!', 'arrival_time', 'departure_time', 'stop_id!',
                        'stop_sequence:int!', 'stop_headsign', 'pickup_type:int',
                        'drop_off_type:int', 'shape_dist_traveled:metres', 'timepoint:int']),
        ('shapes', ['agency_id!', 'shape_id!', 'shape_pt_lat:degrees!', 'shape_pt_lon:degrees!',
                    'shape_pt_sequence:int!', 'shape_dist_traveled:metres'])
    ) AS declared (table_name, specs)
)
