"""SQL equivalents of the sensor statistics plans."""

from hangarcast.plans import shared_sql as shared

SENSOR_DAILY_AVG = """
SELECT aircraft_id, day, count(*) AS readings, count(DISTINCT flight_id) AS flights,
       avg(value) AS sensor_avg
FROM sensor_readings WHERE aircraft_id IS NOT NULL AND day IS NOT NULL AND isfinite(value)
GROUP BY ALL
"""

CONSOLIDATE_SENSOR_HISTORY = f"""
WITH measured AS (
  SELECT aircraft_id, day, avg(value) AS mean, count(*) FILTER (in_file) AS file_readings,
         count(*) FILTER (NOT in_file) AS live_readings
  FROM (SELECT aircraft_id, day, value, true AS in_file FROM ({shared.FILE_READINGS}) UNION ALL
        SELECT aircraft_id, day, value, false FROM sensor_readings WHERE isfinite(value))
  WHERE aircraft_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
), own AS (
  SELECT *, 'measured' AS origin FROM measured UNION ALL
  SELECT aircraft_id, day, avg(sensor_avg), 0, 0, 'stored'
  FROM ({shared.VALID_STORED_MEANS}) ANTI JOIN measured USING (aircraft_id, day) GROUP BY 1, 2
)
SELECT d.aircraft_id, d.day, mean AS sensor_avg,
       CASE WHEN o.day = d.day THEN origin WHEN o.day < d.day THEN 'carried' ELSE 'none'
       END AS origin,
       (d.day - o.day)::INT AS age_days, if(o.day = d.day, file_readings, 0) AS file_readings,
       if(o.day = d.day, live_readings, 0) AS live_readings
FROM (SELECT aircraft_id, day FROM own UNION {shared.USAGE_DAYS}) d
ASOF LEFT JOIN own o ON o.aircraft_id = d.aircraft_id AND o.day <= d.day
"""

FLIGHT_CATALOG = f"""
SELECT file_name, f.aircraft_id, f.day, substr(right(file_name, 30), 8, 3) AS origin,
       substr(right(file_name, 30), 12, 3) AS destination,
       substr(right(file_name, 30), 16, 4) AS flight_number,
       count(value) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (ts::DATE > f.day) AS readings_after_day
FROM ({shared.FILES_WITH_KEYS}) f LEFT JOIN ({shared.FILE_READINGS}) r USING (file_name)
WHERE f.day IS NOT NULL GROUP BY ALL
"""

SENSOR_GAPS = """
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 300000000 - 1 AS missing_readings
FROM (SELECT flight_id, lag(ts) OVER (PARTITION BY flight_id ORDER BY ts) AS gap_start,
             ts AS gap_end
      FROM sensor_readings WHERE ts IS NOT NULL AND isfinite(value))
WHERE gap_end >= gap_start + INTERVAL 10 MINUTE
"""

FLIGHT_SENSOR_SUMMARY = """
SELECT flight_id, count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, median(value) AS median_value,
       stddev_samp(value) AS stddev_value,
       CASE WHEN max(hours) > 0 THEN regr_slope(value, hours) END AS slope_per_hour
FROM (SELECT *, (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY flight_id))) / 3.6e9 AS hours
      FROM sensor_readings WHERE ts IS NOT NULL AND isfinite(value))
GROUP BY flight_id
"""

SENSOR_BEFORE_EVENTS = f"""
SELECT (event_day - day)::INT AS days_before, count(*) AS pairs, avg(m.sensor_avg) AS sensor_avg,
       min(m.sensor_avg) AS lowest, max(m.sensor_avg) AS highest
FROM (SELECT DISTINCT aircraft_id, event_day FROM ({shared.EVENTS})) e
JOIN ({shared.LIVE_MEANS}) m
  ON m.aircraft_id = e.aircraft_id AND m.day BETWEEN e.event_day - 13 AND e.event_day
GROUP BY ALL
"""

SENSOR_ANOMALY_DAYS = f"""
WITH means AS ({shared.LIVE_MEANS})
SELECT m.aircraft_id, m.day, m.sensor_avg, count(b.day)::INT AS baseline_days,
       avg(b.sensor_avg) AS baseline_avg,
       CASE WHEN stddev_samp(b.sensor_avg) >= 1e-6
            THEN (m.sensor_avg - avg(b.sensor_avg)) / stddev_samp(b.sensor_avg) END AS z_score
FROM means m LEFT JOIN means b
  ON b.aircraft_id = m.aircraft_id AND b.day BETWEEN m.day - 30 AND m.day - 1
GROUP BY m.aircraft_id, m.day, m.sensor_avg
"""

SMOOTH_SENSOR_TREND = f"""
WITH RECURSIVE means AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY aircraft_id ORDER BY day) AS n
  FROM ({shared.LIVE_MEANS})
), trend AS (
  SELECT *, sensor_avg AS smoothed, 0::DOUBLE AS rise FROM means WHERE n = 1
  UNION ALL
  SELECT m.*, 0.25 * m.sensor_avg + 0.75 * t.smoothed,
         greatest(0, t.rise + m.sensor_avg - t.smoothed - 1)
  FROM trend t JOIN means m ON m.aircraft_id = t.aircraft_id AND m.n = t.n + 1
)
SELECT * EXCLUDE (n) FROM trend
"""
