"""GTFS and GTFS Realtime enum values used by the jobs."""

# TripDescriptor.schedule_relationship and StopTimeUpdate.schedule_relationship
SCHEDULED = 0
TRIP_CANCELED = 3
TRIP_DELETED = 7
TRIP_NOT_RUNNING = (TRIP_CANCELED, TRIP_DELETED)
STOP_SKIPPED = 1
STOP_NO_DATA = 2

# VehiclePosition.current_status, congestion_level and occupancy_status
IN_TRANSIT_TO = 2
UNKNOWN_CONGESTION = 0
OCCUPANCY_EMPTY = 0
STANDING_ROOM_ONLY = 3
NOT_ACCEPTING_PASSENGERS = 6
OCCUPANCY_NO_DATA = 7

# Alert.cause, effect and severity_level
UNKNOWN_CAUSE = 1
NO_SERVICE = 1
UNKNOWN_EFFECT = 8
UNKNOWN_SEVERITY = 1

# calendar_dates.exception_type
SERVICE_ADDED = 1
SERVICE_REMOVED = 2

# stops.location_type
BOARDING_STOP = 0
STATION = 1

# routes.route_type
RAIL = 2

# stop_times.pickup_type and drop_off_type
NOT_AVAILABLE = 1
