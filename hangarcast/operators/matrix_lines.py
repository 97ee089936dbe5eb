"""Validate and parse a labelled LibSVM matrix with three features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, ltrim, substring_index, when

from hangarcast.defaults import FEATURES
from hangarcast.functions.numbers import DECIMAL_NUMBER, is_finite
from hangarcast.operators.columns import require_columns, with_columns_evaluated_once

_FEATURE_INDICES = {name: index for index, name in enumerate(FEATURES, start=1)}
_ENTRIES_PATTERN = "".join(
    f"(?: +{index}:{DECIMAL_NUMBER})?" for index in _FEATURE_INDICES.values()
)
_LINE_PATTERN = rf"\A *{DECIMAL_NUMBER}{_ENTRIES_PATTERN} *\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines, skipping blanks and comments. Invalid lines keep their text in ``bad_line``.

    A valid line has a label of 0 or 1 and finite ``index:number`` entries with ascending indices.
    The ``line_id`` column is preserved if present.
    """
    require_columns(lines, ["line"], "matrix")
    line = col("line")
    id_cols = [name for name in lines.columns if name == "line_id"]
    data_lines = lines.filter((ltrim(line) != "") & ~ltrim(line).startswith("#"))
    parsed = with_columns_evaluated_once(
        data_lines.select(*id_cols, "line"),
        label=when(line.rlike(_LINE_PATTERN), _parse_first_number(ltrim(line))),
        **{
            name: _parse_feature(line, index)
            for name, index in _FEATURE_INDICES.items()
        },
    )
    max_abs_value = greatest(*(F.abs(name) for name in FEATURES))
    is_valid = col("label").isin(0.0, 1.0) & is_finite(max_abs_value)
    return parsed.select(
        *id_cols,
        when(is_valid, col("label").cast("int")).alias("label"),
        *FEATURES,
        when(is_valid, None).otherwise(line).alias("bad_line"),
    )


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines with their ``label`` and features. Omitted features are 0."""
    return parsed.filter(col("label").isNotNull()).drop("bad_line")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text in ``line``."""
    invalid = parsed.filter(col("label").isNull()).drop("label", *FEATURES)
    return invalid.withColumnRenamed("bad_line", "line")


def _parse_first_number(text: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0; otherwise it would become a separate category.
    return substring_index(text, " ", 1).try_cast("double") + 0.0


def _parse_feature(line: Column, index: int) -> Column:
    prefix = f" {index}:"
    value = _parse_first_number(substring_index(line, prefix, -1))
    return when(line.contains(prefix), value).otherwise(0.0)
