"""Explicit schemas for the tables that can be read as streams."""

SENSOR_FILES = "file_name string, arrived_at timestamp_ntz, content string"

SENSOR_READINGS = (
    "flight_id string, aircraft_id string, day date, ts timestamp_ntz, series string, "
    "value double, received_at timestamp_ntz"
)

UTILIZATION = (
    "aircraftid string, timeid date, flighthours decimal(7,3), flightcycles decimal(5,1), "
    "delayedminutes decimal(7,1), unscheduledoutofservice decimal(5,2), loaded_at timestamp_ntz"
)

MAINTENANCE_LOG = (
    "event_id bigint, aircraftregistration string, starttime timestamp_ntz, subsystem string, "
    "kind string, logged_at timestamp_ntz"
)
