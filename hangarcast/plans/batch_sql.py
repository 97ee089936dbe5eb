"""Reference SQL for the batch jobs."""

from hangarcast.plans import shared_sql as shared

INGEST_SENSOR_DATA = shared.FILE_MEANS

PARSE_SENSOR_FILES = shared.FILE_READINGS

VALIDATE_SENSOR_FILES = f"""
WITH lines AS ({shared.DATA_LINES})
SELECT file_name, line_no, if(third IS NULL, 'short_line', 'bad_value') AS reason, line
FROM lines WHERE value IS NULL
UNION ALL
SELECT file_name, 0, if(day IS NULL, 'bad_name', 'no_readings'), NULL
FROM ({shared.FILES_WITH_KEYS})
WHERE file_name NOT IN (SELECT file_name FROM lines WHERE value IS NOT NULL)
"""

EXTRACT_UTILIZATION = f"""
SELECT aircraft_id, day, {shared.FEATURE_COLUMNS},
       round_even(unscheduledoutofservice::DOUBLE, 0)::INT AS unscheduled_out_of_service
FROM ({shared.KEYED_UTILIZATION})
"""

EXTRACT_UNSCHEDULED_EVENTS = f"""
SELECT event_id, aircraft_id, start_time, event_day, kind FROM ({shared.EVENTS})
"""


def _join_means_sql(means_sql: str) -> str:
    return f"SELECT u.*, sensor_avg FROM ({shared.USAGE}) u JOIN ({means_sql}) USING (aircraft_id, day)"


def _predictions_sql(means_sql: str) -> str:
    return f"""
    SELECT aircraft_id, day, flight_hours, flight_cycles, delayed_minutes, sensor_avg, prediction
    FROM ({shared.scored(_join_means_sql(means_sql))}) WHERE day >= DATE '2016-09-07'
    """


BUILD_TRAINING_MATRIX = shared.with_label_sql(_join_means_sql(shared.FILE_MEANS))

BUILD_TRAINING_MATRIX_FROM_STORE = shared.with_label_sql(
    _join_means_sql(shared.VALID_STORED_MEANS)
)

SCORE_FLIGHTS = _predictions_sql(shared.FILE_MEANS)

SCORE_FLIGHTS_FROM_STORE = _predictions_sql(shared.VALID_STORED_MEANS)
