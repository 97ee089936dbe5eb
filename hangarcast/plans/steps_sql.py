"""SQL equivalents of the batch job steps, except those that involve sampling or model fitting."""

from hangarcast.plans import shared_sql as shared
from hangarcast.plans.batch_sql import BUILD_TRAINING_MATRIX, SCORE_FLIGHTS

_FEATURES = "flight_hours, flight_cycles, delayed_minutes"
_VECTOR = f"[{_FEATURES}]::DOUBLE[]"
_COMPLETE_MATRIX = f"""
SELECT * FROM ({BUILD_TRAINING_MATRIX})
WHERE flight_hours + flight_cycles + delayed_minutes IS NOT NULL
"""

DERIVE_FLIGHT_DATE = f"SELECT file_name, day FROM ({shared.FILES_WITH_KEYS})"

DERIVE_FILE_KEY = f"""
SELECT file_name, if(day IS NULL, NULL, aircraft_id) AS aircraft_id, day FROM ({shared.FILES_WITH_KEYS})
"""

EXPLODE_FILE_LINES = f"SELECT file_name, line_no, line FROM ({shared.FILE_LINES})"

FILTER_DATA_LINES = f"SELECT file_name, line_no, line FROM ({shared.DATA_LINES})"

EXTRACT_SENSOR_VALUES = f"SELECT file_name, line_no, value FROM ({shared.DATA_LINES})"

PREVIEW_ROWS = f"SELECT * FROM ({shared.FILE_MEANS}) ORDER BY aircraft_id, day LIMIT 5"

SINK_SENSOR_AVRO = shared.LIVE_MEANS

FLATTEN_SENSOR_KEY = shared.STORED_MEANS

LOAD_SENSOR_AVERAGES = f"""
SELECT *, 'files' AS sensor_mode FROM ({shared.FILE_MEANS})
UNION ALL
SELECT *, 'store' FROM ({shared.VALID_STORED_MEANS})
"""

PROJECT_UTILIZATION = """
SELECT aircraftid AS aircraft_id, timeid AS day, flighthours AS flight_hours,
       flightcycles AS flight_cycles, delayedminutes AS delayed_minutes,
       unscheduledoutofservice AS unscheduled_out_of_service
FROM aircraftutilization
"""

NORMALIZE_KPIS = f"""
SELECT aircraftid AS aircraft_id, timeid AS day, {shared.FEATURE_COLUMNS},
       round_even(unscheduledoutofservice::DOUBLE, 0)::INT AS unscheduled_out_of_service
FROM aircraftutilization
"""

FORMAT_DAY_KEY = f"""
SELECT aircraft_id, day, strftime(day, '%Y-%m-%d') AS day_text FROM ({shared.KEYED_UTILIZATION})
"""

DERIVE_EVENT_DAY = """
SELECT event_id, starttime AS start_time, starttime::DATE AS event_day FROM maintenanceevents
"""

FILTER_UNSCHEDULED_EVENTS = (
    f"SELECT aircraft_id, start_time, subsystem FROM ({shared.EVENTS})"
)

EXPAND_PRIOR_DAYS = f"""
SELECT event_id, aircraft_id, event_day - unnest(range(7))::INT AS day FROM ({shared.EVENTS})
"""

JOIN_LABELS_LEFT = f"""
SELECT *, nullif((SELECT count(*) FROM ({shared.EVENTS}) e WHERE e.aircraft_id = u.aircraft_id
                  AND e.event_day BETWEEN u.day AND u.day + 6), 0) AS events
FROM ({shared.USAGE}) u
"""

DERIVE_RESPONSE = f"""
SELECT aircraft_id, day, events, label FROM ({shared.with_label_sql(JOIN_LABELS_LEFT)})
"""

JOIN_SENSOR_TRAINING = f"""
SELECT aircraft_id, day, {_FEATURES}, label, sensor_avg FROM ({BUILD_TRAINING_MATRIX})
"""

PROJECT_MATRIX = f"SELECT {_FEATURES}, sensor_avg, label FROM ({BUILD_TRAINING_MATRIX})"

ASSEMBLE_TRAINING_VECTORS = f"""
SELECT aircraft_id, day, label::DOUBLE AS label, {_VECTOR} AS features FROM ({_COMPLETE_MATRIX})
"""

SINK_LIBSVM = f"""
SELECT concat(label, '.0 1:', flight_hours, ' 2:', flight_cycles, '.0 3:', delayed_minutes, '.0')
       AS line
FROM ({_COMPLETE_MATRIX})
"""

FILTER_FROM_DATE = f"SELECT * FROM ({shared.USAGE}) WHERE day >= DATE '2016-09-07'"

JOIN_SENSOR_SCORING = f"SELECT * EXCLUDE (prediction) FROM ({SCORE_FLIGHTS})"

ASSEMBLE_SCORING_VECTORS = f"""
SELECT aircraft_id, day, 99::DOUBLE AS label, {_VECTOR} AS features FROM ({SCORE_FLIGHTS})
"""

PREDICT_NEW_ROWS = SCORE_FLIGHTS

PROJECT_PREDICTIONS = f"SELECT prediction, {_FEATURES} FROM ({SCORE_FLIGHTS})"

COUNT_PREDICTIONS = f"""
SELECT count(*) AS scored_rows, count(*) FILTER (prediction = 1) AS flagged_rows
FROM ({SCORE_FLIGHTS})
"""

SINK_PREDICTIONS = f"""
SELECT concat('(', prediction, ', ', {_VECTOR}::VARCHAR, ')') AS line FROM ({SCORE_FLIGHTS})
"""
