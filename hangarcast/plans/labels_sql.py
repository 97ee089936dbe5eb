"""Reference SQL for labels, event statistics and usage history."""

from hangarcast.plans import shared_sql as shared

DISTINCT_HORIZON_DAYS = f"""
SELECT aircraft_id, event_day - back::INT AS day, count(*) AS events
FROM (SELECT *, unnest(range(7)) AS back FROM ({shared.EVENTS})) GROUP BY ALL
"""

LABEL_EVENT_HORIZON = shared.with_label_sql(shared.USAGE)

LABELS_BY_HORIZON = f"""
WITH usage AS ({shared.KEYED_UTILIZATION}), events AS ({shared.EVENTS})
SELECT *, positive_rows / nullif(total_rows, 0) AS positive_share
FROM (SELECT horizon_days, (SELECT count(*) FROM usage) AS total_rows,
             (SELECT count(*) FROM usage u WHERE EXISTS (
                SELECT 1 FROM events e WHERE e.aircraft_id = u.aircraft_id
                AND e.event_day BETWEEN u.day AND u.day + horizon_days - 1)) AS positive_rows
      FROM (VALUES (1), (3), (7), (14), (30)) horizons(horizon_days))
"""

LABELS_BY_SUBSYSTEM = f"""
SELECT d.aircraft_id, d.day, subsystem, count(*) AS events, min(event_day) AS first_event_day
FROM ({shared.USAGE_DAYS}) d JOIN ({shared.UNSCHEDULED_EVENTS}) e
  ON e.aircraft_id = d.aircraft_id AND e.event_day BETWEEN d.day AND d.day + 6
GROUP BY ALL
"""

DAYS_TO_NEXT_EVENT = f"""
SELECT *, (next_event_day - day)::INT AS days_to_event,
       next_event_day IS NULL AND NOT EXISTS (
         SELECT 1 FROM maintenanceevents WHERE starttime::DATE >= n.day + 6) AS censored
FROM (SELECT d.aircraft_id, d.day, min(event_day) AS next_event_day
      FROM ({shared.USAGE_DAYS}) d LEFT JOIN ({shared.EVENTS}) e
        ON e.aircraft_id = d.aircraft_id AND e.event_day >= d.day
      GROUP BY ALL) n
"""

USAGE_SINCE_LAST_EVENT = f"""
WITH days AS (
  SELECT d.aircraft_id, d.day, max(event_day) AS last_event_day
  FROM ({shared.USAGE_DAYS}) d LEFT JOIN ({shared.EVENTS}) e
    ON e.aircraft_id = d.aircraft_id AND e.event_day < d.day
  GROUP BY ALL
)
SELECT d.aircraft_id, d.day, last_event_day,
       coalesce(sum(flighthours), 0)::DECIMAL(18, 3) AS hours_since,
       coalesce(sum(flightcycles), 0)::DECIMAL(18, 1) AS cycles_since
FROM days d JOIN aircraftutilization u ON u.aircraftid = d.aircraft_id AND u.timeid <= d.day
WHERE last_event_day IS NULL OR u.timeid > last_event_day
GROUP BY ALL
"""

ROLLING_FEATURES = f"""
WITH weeks AS (
  SELECT d.aircraft_id, d.day, count(DISTINCT timeid)::INT AS days_7d,
         coalesce(sum(flighthours), 0)::DECIMAL(18, 3) AS hours_7d,
         coalesce(sum(flightcycles), 0)::DECIMAL(18, 1) AS cycles_7d,
         coalesce(sum(delayedminutes), 0)::DECIMAL(18, 1) AS delay_7d
  FROM ({shared.USAGE_DAYS}) d JOIN aircraftutilization u
    ON u.aircraftid = d.aircraft_id AND u.timeid BETWEEN d.day - 6 AND d.day
  GROUP BY ALL
)
SELECT *, (SELECT avg(value) FROM sensor_readings r WHERE r.aircraft_id = w.aircraft_id
           AND r.day BETWEEN w.day - 6 AND w.day AND isfinite(value)) AS sensor_avg_7d
FROM weeks w
"""

EVENT_EPISODES = f"""
WITH events AS ({shared.EVENTS}), starts AS (
  SELECT DISTINCT aircraft_id, event_day AS first_day FROM events e
  WHERE NOT EXISTS (SELECT 1 FROM events p WHERE p.aircraft_id = e.aircraft_id
                    AND p.event_day BETWEEN e.event_day - 6 AND e.event_day - 1)
), episodes AS (
  SELECT e.aircraft_id, first_day, max(event_day) AS last_day, count(*) AS events,
         count(DISTINCT event_day) AS event_days
  FROM events e ASOF JOIN starts s ON s.aircraft_id = e.aircraft_id AND e.event_day >= s.first_day
  GROUP BY ALL
)
SELECT *, (first_day - lag(last_day) OVER (PARTITION BY aircraft_id ORDER BY first_day))::INT
          AS days_since_previous
FROM episodes
"""

EVENT_RATES = f"""
WITH facts AS (
  SELECT aircraft_id, strftime(day, '%Y-%m') AS month, flighthours, 0 AS struck
  FROM ({shared.KEYED_UTILIZATION})
  UNION ALL
  SELECT aircraft_id, strftime(event_day, '%Y-%m'), NULL, 1 FROM ({shared.EVENTS})
)
SELECT aircraft_id, coalesce(month, 'all') AS period,
       coalesce(sum(flighthours), 0)::DECIMAL(18, 3) AS flight_hours,
       sum(struck)::BIGINT AS events,
       CASE WHEN sum(flighthours) > 0 THEN 1000 * sum(struck) / sum(flighthours)::DOUBLE END
         AS events_per_1000_hours
FROM facts GROUP BY aircraft_id, ROLLUP (month)
"""

EVENT_FREE_SURVIVAL = f"""
WITH spans AS (
  SELECT aircraft_id, min(entered_on) AS entered_on,
         max(if(left_on <= DATE '2016-11-30', left_on, DATE '2016-11-30')) AS left_on
  FROM fleet_register GROUP BY ALL
), starts AS (
  SELECT DISTINCT aircraft_id, subsystem, event_day, left_on
  FROM ({shared.UNSCHEDULED_EVENTS}) JOIN spans USING (aircraft_id)
  WHERE event_day BETWEEN entered_on AND left_on
), spells AS (
  SELECT s.subsystem, (coalesce(n.event_day, s.left_on) - s.event_day)::INT AS days,
         n.event_day IS NOT NULL AS fails
  FROM starts s ASOF LEFT JOIN starts n
    ON n.aircraft_id = s.aircraft_id AND n.subsystem = s.subsystem AND n.event_day > s.event_day
), counts AS (
  SELECT subsystem, l.days, count(*) AS at_risk,
         count(*) FILTER (s.days = l.days AND fails) AS failed,
         count(*) FILTER (s.days = l.days AND NOT fails) AS censored
  FROM (SELECT DISTINCT subsystem, days FROM spells) l JOIN spells s USING (subsystem)
  WHERE s.days >= l.days GROUP BY ALL
)
SELECT *, (SELECT product(1 - e.failed / e.at_risk) FROM counts e
           WHERE e.subsystem = c.subsystem AND e.days <= c.days) AS survival
FROM counts c
"""
