"""Partition pruning predicates that limit reads to the dates in a batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, lit, unix_date


@dataclass(frozen=True)
class DaySet:
    """Distinct dates as Unix epoch days. The set is bounded by the date range, not the batch size.

    Its predicates use literal IN lists, which allow partition and Parquet page pruning.
    """

    numbers: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, date_col: Column | str) -> DaySet:
        """Collect the distinct non-null dates in ``date_col``."""
        return cls(tuple(df.agg(collect_set(unix_date(date_col))).first()[0]))

    def has_day(self, date_col: str) -> Column:
        """Return a predicate matching any date in the set."""
        return self._among(date_col, "date_from_unix_date({})")

    def has_month(self, date_col: str) -> Column:
        """Return a predicate matching the month start of any date in the set."""
        return self._among(date_col, "trunc(date_from_unix_date({}), 'month')")

    def _among(self, date_col: str, template: str) -> Column:
        literals = ", ".join(map(template.format, self.numbers))
        return expr(f"`{date_col}` IN ({literals})") if literals else lit(False)
