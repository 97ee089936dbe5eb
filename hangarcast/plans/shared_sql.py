"""Subqueries and SQL fragments shared across the SQL plans."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

FILES_WITH_KEYS = """
SELECT *, substr(right(file_name, 10), 1, 6) AS aircraft_id,
       CASE WHEN length(file_name) >= 30 AND regexp_matches(right(file_name, 30), '^[0-9]{6}')
            THEN try_strptime(substr(right(file_name, 30), 1, 4) || '20'
                              || substr(right(file_name, 30), 5, 2), '%d%m%Y')::DATE END AS day
FROM sensor_files WHERE ends_with(file_name, '.csv')
"""

FILE_LINES = f"""
SELECT file_name, generate_subscripts(lines, 1)::INT AS line_no, aircraft_id, day,
       unnest(lines) AS line
FROM (SELECT *, string_split(content, chr(10)) AS lines FROM ({FILES_WITH_KEYS}) WHERE day IS NOT NULL)
"""

DATA_LINES = f"""
SELECT *, CASE WHEN regexp_full_match(third, '{NUMBER_PATTERN}') AND isfinite(try_cast(third AS DOUBLE))
               THEN try_cast(third AS DOUBLE) END AS value
FROM (SELECT *, trim(string_split(line, ';')[3], ' ' || chr(9) || chr(13)) AS third
      FROM ({FILE_LINES}) WHERE line <> '' AND NOT contains(line, 'date'))
"""

FILE_READINGS = f"""
SELECT file_name, line_no, aircraft_id, day,
       CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S.%g') = split_part(line, ';', 1)
                 AND year(parsed) BETWEEN 1 AND 9999 THEN parsed END AS ts,
       split_part(line, ';', 2) AS series, value
FROM (SELECT *, try_cast(split_part(line, ';', 1) AS TIMESTAMP) AS parsed FROM ({DATA_LINES}))
WHERE value IS NOT NULL
"""

FILE_MEANS = f"""
SELECT aircraft_id, day, avg(value) AS sensor_avg FROM ({FILE_READINGS}) GROUP BY ALL
"""

LIVE_MEANS = """
SELECT aircraft_id, day, avg(value) AS sensor_avg FROM sensor_readings
WHERE aircraft_id IS NOT NULL AND day IS NOT NULL AND isfinite(value) GROUP BY ALL
"""

STORED_MEANS = """
SELECT mean_key.aircraft AS aircraft_id,
       CASE WHEN strftime(parsed, '%Y-%m-%d') = mean_key.day_text
                 AND year(parsed) BETWEEN 1 AND 9999 THEN parsed END AS day,
       mean_value AS sensor_avg
FROM (SELECT *, try_cast(mean_key.day_text AS DATE) AS parsed FROM stored_means)
"""

VALID_STORED_MEANS = f"""
SELECT * FROM ({STORED_MEANS})
WHERE aircraft_id IS NOT NULL AND day IS NOT NULL AND isfinite(sensor_avg)
"""

KEYED_UTILIZATION = """
SELECT aircraftid AS aircraft_id, timeid AS day, * FROM aircraftutilization
WHERE aircraftid IS NOT NULL AND timeid IS NOT NULL
"""

USAGE_DAYS = f"SELECT DISTINCT aircraft_id, day FROM ({KEYED_UTILIZATION})"

FEATURE_COLUMNS = """
printf('%.2f', flighthours::DOUBLE)::DOUBLE AS flight_hours,
trunc(flightcycles)::INT AS flight_cycles, trunc(delayedminutes)::INT AS delayed_minutes
"""

USAGE = f"SELECT aircraft_id, day, {FEATURE_COLUMNS} FROM ({KEYED_UTILIZATION})"

UNSCHEDULED_EVENTS = """
SELECT event_id, aircraftregistration AS aircraft_id, starttime AS start_time,
       starttime::DATE AS event_day, subsystem, kind, logged_at
FROM maintenanceevents
WHERE kind IN ('Delay', 'AircraftOnGround', 'Safety') AND subsystem IS NOT NULL
  AND aircraftregistration IS NOT NULL AND starttime IS NOT NULL
"""

EVENTS = f"SELECT * FROM ({UNSCHEDULED_EVENTS}) WHERE subsystem = '3453'"

VALID_LINES = f"""
WITH tokens AS (
  SELECT line_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS token
  FROM (SELECT line_id, regexp_split_to_array(trim(line, ' '), ' +') AS parts FROM matrix_lines)
), entries AS (
  SELECT line_id, place, if(place = 1, '0', left(token, 1)) AS slot,
         regexp_full_match(token, if(place = 1, '', '[123]:') || '{NUMBER_PATTERN}') AS well_formed,
         try_cast(if(place = 1, token, substr(token, 3)) AS DOUBLE) AS number
  FROM tokens
), checked AS (
  SELECT *, coalesce(well_formed AND isfinite(number), false)
            AND slot > lag(slot, 1, '') OVER (PARTITION BY line_id ORDER BY place) AS good
  FROM entries
)
SELECT line_id, bool_or(slot = '0' AND number = 1)::INT AS label,
       coalesce(max(number) FILTER (slot = '1'), 0) AS flight_hours,
       coalesce(max(number) FILTER (slot = '2'), 0) AS flight_cycles,
       coalesce(max(number) FILTER (slot = '3'), 0) AS delayed_minutes
FROM checked GROUP BY line_id HAVING bool_and(good) AND bool_or(slot = '0' AND number IN (0, 1))
"""

CONFUSION_COLUMNS = """
count(*) FILTER (label = 1 AND prediction = 1) AS tp,
count(*) FILTER (label = 0 AND prediction = 1) AS fp,
count(*) FILTER (label = 0 AND prediction = 0) AS tn,
count(*) FILTER (label = 1 AND prediction = 0) AS fn
"""


def with_label_sql(source_sql: str) -> str:
    """Build SQL that adds ``label`` to each aircraft-day: 1 if its horizon has an event, else 0."""
    return f"""
    SELECT r.*, EXISTS (SELECT 1 FROM ({EVENTS}) e WHERE e.aircraft_id = r.aircraft_id
                        AND e.event_day BETWEEN r.day AND r.day + 6)::INT AS label
    FROM ({source_sql}) r
    """


def scored(source_sql: str) -> str:
    """Build SQL that scores rows with all three features by recursively traversing ``saved_tree``."""
    contribution_exprs = ", ".join(
        f"w.{name} + if(n.feature_index = {index}, c.risk - n.risk, 0)"
        for index, name in enumerate(
            ["hours_effect", "cycles_effect", "delay_effect"], start=1
        )
    )
    return f"""
    WITH RECURSIVE inputs AS ({source_sql}),
    nodes AS (SELECT *, positives / (positives + negatives) AS risk FROM saved_tree),
    walk(x, node_id, path, hours_effect, cycles_effect, delay_effect) AS (
      SELECT DISTINCT [flight_hours, flight_cycles, delayed_minutes]::DOUBLE[],
             (SELECT min(node_id) FROM nodes), [(SELECT min(node_id) FROM nodes)],
             0::DOUBLE, 0::DOUBLE, 0::DOUBLE
      FROM inputs WHERE flight_hours + flight_cycles + delayed_minutes IS NOT NULL
      UNION ALL
      SELECT w.x, c.node_id, list_append(w.path, c.node_id), {contribution_exprs}
      FROM walk w JOIN nodes n ON n.node_id = w.node_id AND n.feature_index > 0
      JOIN nodes c ON c.node_id = if(
        if(len(n.left_values) > 0, list_contains(n.left_values, w.x[n.feature_index]),
           w.x[n.feature_index] <= n.threshold), n.left_id, n.right_id)
    )
    SELECT i.*, w.* EXCLUDE (x), n.risk, (n.positives > n.negatives)::INT::DOUBLE AS prediction
    FROM inputs i
    JOIN walk w ON w.x[1] = flight_hours AND w.x[2] = flight_cycles AND w.x[3] = delayed_minutes
    JOIN nodes n ON n.node_id = w.node_id AND n.feature_index = 0
    """
