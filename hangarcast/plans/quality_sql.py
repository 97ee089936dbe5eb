"""SQL equivalents of the data quality checks for source tables and features."""

from hangarcast.plans import shared_sql as shared
from hangarcast.plans.batch_sql import BUILD_TRAINING_MATRIX

AUDIT_SOURCE_TABLES = """
WITH usage AS (
  SELECT 'aircraftutilization' AS source, count(*) AS total_rows,
         count(*) FILTER (aircraftid IS NULL OR timeid IS NULL) AS null_key,
         count(*) FILTER (flighthours + flightcycles + delayedminutes IS NULL) AS null_measure,
         count(*) FILTER (flighthours < 0 OR flightcycles < 0 OR delayedminutes < 0)
           AS negative_measure,
         count(*) FILTER (flighthours > 24) AS over_24_hours,
         count(*) FILTER (n > 1 AND aircraftid IS NOT NULL AND timeid IS NOT NULL) AS repeated_key
  FROM (SELECT *, row_number() OVER (PARTITION BY aircraftid, timeid) AS n
        FROM aircraftutilization)
), entries AS (
  SELECT 'maintenanceevents' AS source, count(*) AS total_rows,
         count(*) FILTER (aircraftregistration IS NULL OR starttime IS NULL
                          OR subsystem IS NULL OR kind IS NULL) AS null_field,
         count(*) FILTER (kind NOT IN ('Delay', 'AircraftOnGround', 'Safety', 'Maintenance',
                                       'Revision')) AS unknown_kind,
         count(*) FILTER (aircraftregistration IS NOT NULL AND NOT known) AS unknown_aircraft,
         count(*) FILTER (n > 1) AS double_entry
  FROM (SELECT *, row_number() OVER (
                    PARTITION BY aircraftregistration, starttime, subsystem, kind) AS n,
               EXISTS (SELECT 1 FROM aircraftutilization
                       WHERE aircraftid = aircraftregistration) AS known
        FROM maintenanceevents)
)
SELECT check_name, source, failing_rows, total_rows
FROM (UNPIVOT (FROM usage UNION ALL BY NAME FROM entries)
      ON COLUMNS(* EXCLUDE (source, total_rows)) INTO NAME check_name VALUE failing_rows)
"""

JOIN_COVERAGE = f"""
SELECT aircraft_id, date_trunc('month', day)::DATE AS month,
       count(*) FILTER (label IS NOT NULL AND sensor_avg IS NOT NULL) AS matched_days,
       count(*) FILTER (sensor_avg IS NULL) AS utilization_only_days,
       count(*) FILTER (label IS NULL) AS sensor_only_days,
       count(*) FILTER (label = 1 AND sensor_avg IS NULL) AS lost_positive_days
FROM ({shared.with_label_sql(shared.USAGE_DAYS)})
FULL JOIN ({shared.FILE_MEANS}) USING (aircraft_id, day)
GROUP BY ALL
"""

FIND_RESENT_FILES = f"""
SELECT file_name, aircraft_id, day,
       first_value(file_name) OVER (PARTITION BY aircraft_id, day, content
                                    ORDER BY arrived_at, file_name) AS original_name
FROM ({shared.FILES_WITH_KEYS})
WHERE file_name IN (SELECT file_name FROM ({shared.FILE_READINGS}))
QUALIFY file_name <> original_name
"""

SHARED_REGISTRATIONS = """
WITH spans AS (
  SELECT aircraft_id, min(ts) AS first_ts, max(ts) AS last_ts FROM sensor_readings
  WHERE aircraft_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
  GROUP BY aircraft_id, flight_id
)
SELECT aircraft_id, first_ts::DATE AS day, count(*) AS flights, max(reporting) AS most_at_once
FROM (SELECT *, (SELECT count(*) FROM spans o WHERE o.aircraft_id = s.aircraft_id
                 AND s.first_ts BETWEEN o.first_ts AND o.last_ts) AS reporting
      FROM spans s)
GROUP BY ALL HAVING most_at_once > 1
"""

STUCK_SENSOR_RUNS = """
WITH peaks AS (
  SELECT flight_id, ts, max(value) AS value FROM sensor_readings
  WHERE ts IS NOT NULL AND isfinite(value) GROUP BY flight_id, ts
), starts AS (
  SELECT flight_id, ts AS first_ts FROM peaks
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY flight_id ORDER BY ts)
)
SELECT p.flight_id, first_ts, max(ts) AS last_ts, count(*) AS readings, value
FROM peaks p ASOF JOIN starts s ON s.flight_id = p.flight_id AND p.ts >= s.first_ts
GROUP BY ALL HAVING readings >= 4
"""

DELIVERY_DELAYS = f"""
WITH delays(source, days) AS (
  SELECT 'sensor_files', arrived_at::DATE - day FROM ({shared.FILES_WITH_KEYS})
  UNION ALL SELECT 'sensor_readings', received_at::DATE - ts::DATE FROM sensor_readings
  UNION ALL SELECT 'aircraftutilization', loaded_at::DATE - timeid FROM aircraftutilization
  UNION ALL SELECT 'maintenanceevents', logged_at::DATE - starttime::DATE FROM maintenanceevents
)
SELECT source, within_days, count(*) FILTER (days <= within_days) AS delivered_rows,
       count(days) AS total_rows, delivered_rows / nullif(total_rows, 0) AS share
FROM (SELECT source, unnest([0, 1, 3, 7, 14, 30, 60]) AS within_days
      FROM (VALUES ('sensor_files'), ('sensor_readings'), ('aircraftutilization'),
                   ('maintenanceevents')) sources(source))
LEFT JOIN delays USING (source) GROUP BY source, within_days
"""


def _unpivot_features_sql(source_sql: str, *extra_features: str) -> str:
    features = ["flight_hours", "flight_cycles", "delayed_minutes", *extra_features]
    return f"""
    SELECT *, unnest({features}) AS feature, unnest([{", ".join(features)}]::DOUBLE[]) AS value
    FROM ({source_sql})
    """


FEATURE_LABEL_PROFILE = f"""
SELECT feature, count(label) FILTER (value IS NULL) AS null_rows,
       count(value) FILTER (label = 0) AS negatives, count(value) FILTER (label = 1) AS positives,
       avg(value) FILTER (label = 0) AS mean_negative,
       avg(value) FILTER (label = 1) AS mean_positive,
       nullif(corr(value, label), 'NaN') AS correlation
FROM (VALUES ('flight_hours'), ('flight_cycles'), ('delayed_minutes'), ('sensor_avg')) f(feature)
LEFT JOIN ({_unpivot_features_sql(BUILD_TRAINING_MATRIX, "sensor_avg")}) USING (feature)
GROUP BY feature
"""

APPROX_FEATURE_BINS = f"""
WITH observed AS MATERIALIZED ({_unpivot_features_sql(shared.VALID_LINES)}), edges AS (
  SELECT DISTINCT feature, unnest(cuts) AS upper_edge
  FROM (SELECT feature, quantile_disc(value, {[k / 32 for k in range(1, 33)]}) AS cuts
        FROM observed GROUP BY feature)
)
SELECT o.feature, (row_number() OVER (PARTITION BY o.feature ORDER BY upper_edge))::INT AS bin,
       upper_edge, count(*) AS row_count, count(*) FILTER (label = 1) AS positives
FROM observed o ASOF JOIN edges e ON e.feature = o.feature AND o.value <= e.upper_edge
GROUP BY o.feature, upper_edge
"""

FEATURE_DRIFT = f"""
WITH recent AS (
  SELECT date_trunc('month', day)::DATE AS month, feature, value
  FROM ({_unpivot_features_sql(shared.USAGE)}) WHERE value IS NOT NULL
), pooled AS (
  SELECT *, true AS is_current FROM recent
  UNION ALL
  SELECT month, feature, value, false FROM (SELECT DISTINCT month, feature FROM recent)
  JOIN ({_unpivot_features_sql(shared.VALID_LINES)}) USING (feature)
), shares AS (
  SELECT *, sum(is_current::INT) OVER up_to / sum(is_current::INT) OVER whole
            - sum(1 - is_current::INT) OVER up_to
              / nullif(sum(1 - is_current::INT) OVER whole, 0) AS gap
  FROM pooled
  WINDOW whole AS (PARTITION BY month, feature),
         up_to AS (PARTITION BY month, feature ORDER BY value)
)
SELECT month, feature, count(*) FILTER (is_current) AS current_rows,
       avg(value) FILTER (is_current) AS current_mean,
       avg(value) FILTER (NOT is_current) AS training_mean, max(abs(gap)) AS distance
FROM shares GROUP BY ALL
"""
