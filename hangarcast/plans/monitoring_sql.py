"""SQL equivalents of the model monitoring plans."""

from hangarcast.plans import shared_sql as shared
from hangarcast.plans.batch_sql import SCORE_FLIGHTS

_SCORED_LINES = shared.scored(shared.VALID_LINES)
_SCORED_USAGE = shared.scored(shared.USAGE)
_SCORED_LABELS = shared.scored(shared.with_label_sql(shared.USAGE))

EVALUATE_SAVED_MODEL = f"""
SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, 1 - accuracy AS test_error,
       accuracy AS weighted_recall, tp / nullif(tp + fn, 0) AS positive_recall,
       tp / nullif(tp + fp, 0) AS positive_precision
FROM (SELECT {shared.CONFUSION_COLUMNS} FROM ({_SCORED_LINES}))
"""

BACKTEST_SAVED_MODEL = f"""
SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       tp / nullif(tp + fn, 0) AS positive_recall, tp / nullif(tp + fp, 0) AS positive_precision
FROM (SELECT date_trunc('month', day)::DATE AS month, {shared.CONFUSION_COLUMNS}
      FROM ({_SCORED_LABELS}) GROUP BY ALL)
"""

LEAF_CALIBRATION = f"""
SELECT node_id, positives / (positives + negatives) AS stated_risk, count(label) AS scored_rows,
       count(*) FILTER (label = 1) AS positive_rows, avg(label) AS observed_risk
FROM saved_tree LEFT JOIN ({_SCORED_LABELS}) USING (node_id)
WHERE feature_index = 0 GROUP BY ALL
"""

RISK_THRESHOLD_CURVE = f"""
WITH lines AS MATERIALIZED ({_SCORED_LINES}), flagged AS (
  SELECT threshold, count(*) FILTER (label = 1) AS tp, count(*) FILTER (label = 0) AS fp
  FROM (SELECT DISTINCT risk AS threshold FROM lines) JOIN lines ON risk >= threshold GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY threshold DESC))::INT AS position, *,
       tp / nullif((SELECT count(*) FROM lines WHERE label = 1), 0) AS recall,
       fp / nullif((SELECT count(*) FROM lines WHERE label = 0), 0) AS false_alarm_rate,
       tp / (tp + fp) AS positive_precision
FROM flagged
"""

EXPLAIN_PREDICTIONS = f"""
SELECT aircraft_id, day, path, risk, hours_effect, cycles_effect, delay_effect
FROM ({_SCORED_USAGE}) WHERE day >= DATE '2016-09-07'
"""

DAILY_ALERT_COUNTS = f"""
SELECT day, count(DISTINCT aircraft_id) AS active_aircraft, count(prediction) AS scored_rows,
       count(DISTINCT aircraft_id) FILTER (prediction IS NOT NULL) AS scored_aircraft,
       count(DISTINCT aircraft_id) FILTER (prediction = 1) AS flagged_aircraft,
       count(DISTINCT aircraft_id) FILTER (prediction IS NULL) AS unscored_aircraft
FROM ({shared.USAGE_DAYS}) LEFT JOIN ({SCORE_FLIGHTS}) USING (aircraft_id, day)
WHERE day >= DATE '2016-09-07' GROUP BY day
"""

TOP_RISK_AIRCRAFT = f"""
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY risk DESC, aircraft_id))::INT AS position,
       aircraft_id, risk
FROM (SELECT day, aircraft_id, max(risk) AS risk FROM ({_SCORED_USAGE})
      WHERE day >= DATE '2016-09-07' GROUP BY ALL)
QUALIFY position <= 5
"""

ALERTS_WITH_COOLDOWN = f"""
WITH RECURSIVE warned AS MATERIALIZED (
  SELECT DISTINCT aircraft_id, day FROM ({_SCORED_USAGE}) WHERE prediction = 1
), opened AS (
  SELECT aircraft_id, min(day) AS day, 1 AS order_no FROM warned GROUP BY aircraft_id
  UNION ALL
  SELECT o.aircraft_id, min(w.day), o.order_no + 1
  FROM opened o JOIN warned w ON w.aircraft_id = o.aircraft_id AND w.day > o.day + 6
  GROUP BY o.aircraft_id, o.order_no
)
SELECT o.aircraft_id, o.day, o.order_no, count(*)::INT AS warned_days
FROM opened o JOIN warned w ON w.aircraft_id = o.aircraft_id AND w.day BETWEEN o.day AND o.day + 6
GROUP BY ALL
"""

EVENT_WARNING_LEAD = f"""
SELECT event_id, e.aircraft_id, event_day, count(DISTINCT day)::INT AS scored_days,
       (count(DISTINCT day) FILTER (prediction = 1))::INT AS warned_days,
       (max(event_day - day) FILTER (prediction = 1))::INT AS lead_days
FROM ({shared.EVENTS}) e LEFT JOIN ({_SCORED_USAGE}) s
  ON s.aircraft_id = e.aircraft_id AND s.day BETWEEN e.event_day - 6 AND e.event_day
GROUP BY ALL
"""
