"""Reference SQL for the streaming jobs, written as batch queries over the full input."""

from hangarcast.plans import shared_sql as shared
from hangarcast.plans.upkeep_sql import UPSERT_UTILIZATION

_VALID_READINGS = """
SELECT * FROM sensor_readings WHERE aircraft_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
"""

STREAM_INGEST_SENSOR_FILES = f"""
SELECT aircraft_id, day, count(DISTINCT file_name) AS files, count(*) AS readings,
       avg(value) AS sensor_avg
FROM ({shared.FILE_READINGS}) GROUP BY ALL
"""

STREAM_DEDUP_READINGS = f"""
SELECT flight_id, ts, aircraft_id, day, value, received_at
FROM ({_VALID_READINGS}) WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_id, ts
                           ORDER BY received_at, value, aircraft_id, day) = 1
"""

STREAM_SENSOR_WINDOWS = f"""
SELECT aircraft_id, date_trunc('hour', ts) AS window_start, count(*) AS readings,
       avg(value) AS sensor_avg, max(value) AS max_value,
       count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late_readings
FROM ({_VALID_READINGS}) GROUP BY ALL
"""

STREAM_OPERATING_SESSIONS = f"""
WITH timed AS ({_VALID_READINGS}), starts AS (
  SELECT aircraft_id, ts AS first_ts FROM timed
  QUALIFY coalesce(ts > lag(ts) OVER (PARTITION BY aircraft_id ORDER BY ts) + INTERVAL 30 MINUTE,
                   true)
)
SELECT t.aircraft_id, first_ts, max(ts) AS last_ts, count(*) AS readings, avg(value) AS sensor_avg
FROM timed t ASOF JOIN starts s ON s.aircraft_id = t.aircraft_id AND t.ts >= s.first_ts
GROUP BY ALL
"""

STREAM_SENSOR_ALERTS = """
WITH peaks AS (
  SELECT flight_id, ts, max(value) AS value,
         row_number() OVER (PARTITION BY flight_id ORDER BY ts) AS n
  FROM sensor_readings WHERE ts IS NOT NULL AND isfinite(value) GROUP BY flight_id, ts
), highs AS (
  SELECT *, n - row_number() OVER (PARTITION BY flight_id ORDER BY ts) AS run
  FROM peaks WHERE value > 60
)
SELECT flight_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings, max(value) AS peak
FROM highs GROUP BY flight_id, run HAVING count(*) >= 3
"""

_CURRENT_ROWS = f"""
SELECT aircraft_id, day, {shared.FEATURE_COLUMNS}, sensor_avg
FROM ({UPSERT_UTILIZATION}) JOIN ({shared.LIVE_MEANS}) ON aircraft_id = aircraftid AND day = timeid
WHERE day >= DATE '2016-09-07'
"""

STREAM_SCORE_FLIGHTS = f"""
SELECT aircraft_id, day, flight_hours, flight_cycles, delayed_minutes, sensor_avg, prediction
FROM ({shared.scored(_CURRENT_ROWS)})
"""

STREAM_LABEL_DAYS = f"""
SELECT d.aircraft_id, d.day, count(event_id) AS events, (count(event_id) > 0)::INT AS label
FROM ({shared.USAGE_DAYS}) d LEFT JOIN ({shared.EVENTS}) e
  ON e.aircraft_id = d.aircraft_id AND e.event_day BETWEEN d.day AND d.day + 6
GROUP BY d.aircraft_id, d.day
"""
