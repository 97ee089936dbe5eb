"""Reference SQL for the incremental jobs, written as full recomputations."""

from hangarcast.plans import shared_sql as shared

MERGE_LATE_SENSOR_FILES = f"""
SELECT aircraft_id, day, count(*) AS readings, avg(value) AS sensor_avg,
       CASE WHEN max(arrived_at) < TIMESTAMP '2016-09-07' THEN 'unchanged'
            WHEN min(arrived_at) >= TIMESTAMP '2016-09-07' THEN 'inserted'
            ELSE 'updated' END AS change
FROM ({shared.FILE_READINGS}) JOIN sensor_files USING (file_name) GROUP BY aircraft_id, day
"""

BACKFILL_STORED_MEANS = f"""
SELECT *, 'rebuilt' AS origin FROM ({shared.FILE_MEANS})
WHERE day BETWEEN DATE '2016-06-01' AND DATE '2016-08-31'
UNION ALL
SELECT *, 'kept' FROM ({shared.VALID_STORED_MEANS})
WHERE day NOT BETWEEN DATE '2016-06-01' AND DATE '2016-08-31'
"""

UPSERT_UTILIZATION = f"""
SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, unscheduledoutofservice,
       loaded_at
FROM ({shared.KEYED_UTILIZATION})
QUALIFY row_number() OVER (
  PARTITION BY aircraftid, timeid
  ORDER BY loaded_at DESC, flighthours DESC NULLS LAST, flightcycles DESC NULLS LAST,
           delayedminutes DESC NULLS LAST, unscheduledoutofservice DESC NULLS LAST) = 1
"""

RELABEL_AFTER_LATE_EVENTS = f"""
SELECT d.aircraft_id, d.day, logged_at AS known_at, event_id
FROM ({shared.USAGE_DAYS}) d JOIN ({shared.EVENTS}) e
  ON e.aircraft_id = d.aircraft_id AND e.event_day BETWEEN d.day AND d.day + 6
WHERE d.day < DATE '2016-09-07'
QUALIFY row_number() OVER (PARTITION BY d.aircraft_id, d.day ORDER BY logged_at, event_id) = 1
    AND logged_at >= TIMESTAMP '2016-09-07'
"""
