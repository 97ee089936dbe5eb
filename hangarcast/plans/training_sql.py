"""Reference SQL for training data preparation."""

from hangarcast.plans import shared_sql as shared

SCAN_MATRIX_LINES = shared.VALID_LINES

INDEX_LABELS = f"""
SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM ({shared.VALID_LINES}) GROUP BY label
"""


def _category_index_sql(feature: str) -> str:
    return f"""
    if((SELECT count(DISTINCT {feature}) FROM lines) <= 5,
       dense_rank() OVER (ORDER BY {feature} <> 0, {feature}) - 1, {feature})
    """


INDEX_CATEGORICAL_FEATURES = f"""
WITH lines AS MATERIALIZED ({shared.VALID_LINES})
SELECT line_id, label, {_category_index_sql("flight_hours")} AS hours_indexed,
       {_category_index_sql("flight_cycles")} AS cycles_indexed, {_category_index_sql("delayed_minutes")} AS delay_indexed
FROM lines
"""
