"""Versioned Parquet tables for the incremental and streaming jobs.

Each load writes only its own rows and commits them as one version in the table directory. Loads
are therefore atomic and can be identified by name after a restart. A load's cost depends on the
rows it changes plus a lookup of the affected days and clustering keys, not on the table size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from hangarcast.functions.times import ALL_DATES, DateRange, month_start
from hangarcast.operators.hot_keys import skew_aware_join
from hangarcast.operators.pruning import DaySet
from hangarcast.runtime import background, cached, create_literal_table
from hangarcast.sources.versions import Version, VersionedFolder

_ROWS = "rows"
_COMPACTED = "compacted."

# Tiered compaction: this many versions at one level are merged into one at the next level. A read
# then opens a few dozen directories at most, and each row is rewritten only a few times.
COMPACT_EVERY = 16

# Within a day, rows are sorted into this many hash buckets by clustering key (``owner``). Parquet
# pages are kept small so that looking up one key decodes few unrelated rows.
OWNER_SLOTS = 1024
PAGE_ROWS = 1000

Records = Mapping[str, DataFrame]


class AppendTable:
    """An append-only table in which each load adds rows.

    Rows are partitioned by the month of the date expression ``dated_by``. They are sorted by that
    date and then by the hash bucket of the clustering column ``owner``, such as the flight ID, so
    that a lookup skips all other days and nearly all other clustering keys.
    """

    _BOOKKEEPING = "_version int, _day date, _slot int, _month date"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        dated_by: Column,
        owner: str | None = None,
    ) -> None:
        self.location = location
        self._spark = spark
        self._folder = VersionedFolder(spark, location)
        self._stored_schema = f"{schema}, {self._BOOKKEEPING}"
        self._columns = StructType.fromDDL(schema).names
        self._day = coalesce(dated_by, lit("1970-01-01").cast("date"))
        self._slot = pmod(F.hash(owner), lit(OWNER_SLOTS)) if owner else lit(0)

    def is_new(self) -> bool:
        """Return True if no load has been committed yet."""
        return not self._folder.last_number()

    def has_load(self, load_name: str) -> bool:
        """Return True if a load with this name has been committed."""
        return self._folder.has_finished(load_name)

    def read(self, period: DateRange = ALL_DATES) -> DataFrame:
        """Return a snapshot of the rows in ``period``, unaffected by later loads."""
        month_filter = period.from_month_start().covers(col("_month"))
        return self._current(
            lambda stored: stored.filter(month_filter & period.covers(col("_day")))
        )

    def lookup(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows that match ``lookup_df`` on the ``dated_by`` date and ``on`` columns."""
        if self.is_new():
            return self.read()
        keys_df = lookup_df.select(*on, self._day.alias("_day")).distinct()
        pruning_filter = self._touched(lookup_df)
        return self._current(
            lambda stored: skew_aware_join(
                stored.filter(pruning_filter), keys_df, keys_df.columns, "left_semi"
            )
        )

    def records(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Return all rows that committed loads have written to the side output ``name``.

        Side outputs are compacted along with the table. Those with a ``month`` column are
        partitioned by it and require an explicit ``schema`` to be read.
        """
        return self._scan(self._live(), name, schema)

    def obsolete_folders(self) -> list[str]:
        """Return the directories of compacted and incomplete loads, which can be expired."""
        superseded = sorted({*self._folder.versions()} - {*self._live()})
        return [
            version.folder for version in superseded
        ] + self._folder.abandoned_folders()

    def append(
        self, df: DataFrame, load_name: str, records: Records | None = None
    ) -> None:
        """Append rows atomically with the side outputs in ``records``, such as quarantined input.

        All loads of a table must use the same side output names.
        """
        self._load(df.select(*self._columns), load_name, records)

    def _load(self, df: DataFrame, load_name: str, records: Records | None) -> None:
        if load_name.startswith(_COMPACTED):
            raise ValueError(f"Load names that start with {_COMPACTED!r} are reserved")
        self._write(df, load_name, records or {})
        level = 0
        while (
            len(
                to_compact := [
                    v for v in self._live() if _get_compaction_level(v) <= level
                ]
            )
            >= COMPACT_EVERY
        ):
            level += 1
            side_outputs = {
                name: self._scan(to_compact, name, side_df.schema).hint(
                    "rebalance", *_get_partition_columns(side_df)
                )
                for name, side_df in (records or {}).items()
            }
            compacted_df = self._fold(self._stored(to_compact)).withColumn(
                "_day", self._day
            )
            tag = f"{_COMPACTED}{level}.{_get_first_covered_version(to_compact[0])}"
            self._write(compacted_df.hint("rebalance", "_day"), tag, side_outputs)

    def _write(self, df: DataFrame, tag: str, records: Records) -> None:
        with self._folder.publish(tag) as version, background(self._spark) as submit:
            for name, side_df in records.items():
                submit(
                    side_df.write.partitionBy(_get_partition_columns(side_df)).parquet,
                    version.path(name),
                )
            metadata_cols = {
                "_version": lit(version.number),
                "_day": self._day,
                "_slot": self._slot,
            }
            annotated_df = df.withColumns(metadata_cols).withColumn(
                "_month", month_start("_day")
            )
            # Union onto an empty DataFrame so the write runs in the table's own session. A stateful
            # stream's session has no adaptive execution, which is needed to size the output files.
            empty_df = self._stored([])
            output_df = empty_df.union(annotated_df.to(empty_df.schema))
            writer = output_df.sortWithinPartitions("_month", "_day", "_slot").write
            writer.option("parquet.page.row.count.limit", PAGE_ROWS)
            writer.parquet(version.path(_ROWS), partitionBy="_month")

    def _touched(self, lookup_df: DataFrame) -> Column:
        agg_row = lookup_df.agg(
            collect_set(unix_date(self._day)), collect_set(self._slot)
        ).first()
        days = DaySet(tuple(agg_row[0]))
        buckets = ", ".join(map(str, agg_row[1])) or "NULL"
        return (
            days.has_month("_month")
            & days.has_day("_day")
            & expr(f"_slot IN ({buckets})")
        )

    def _live(self) -> list[Version]:
        """Return the active versions. A compaction supersedes all earlier lower-level versions."""
        active_versions = []
        version_number = self._folder.last_number()
        while version_number:
            active_versions.insert(0, self._folder.numbered(version_number))
            version_number = _get_first_covered_version(active_versions[0]) - 1
        return active_versions

    def _stored(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan(versions, _ROWS, self._stored_schema)

    def _scan(
        self, versions: Sequence[Version], subdir: str, schema: StructType | str | None
    ) -> DataFrame:
        if not versions and isinstance(schema, str):
            return create_literal_table(self._spark, [], schema)
        paths = [version.path(subdir) for version in versions]
        # Allow one scan to span several directories that each have their own month partitions.
        return self._spark.read.load(
            paths, "parquet", schema, ignoreInvalidPartitionPaths=True
        )

    def _fold(self, stored: DataFrame) -> DataFrame:
        """Merge rows from multiple versions. This is a no-op for append-only tables."""
        return stored

    def _current(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return filter_fn(self._stored(self._live())).select(*self._columns)


class KeyedTable(AppendTable):
    """A merge-on-read table that returns the latest row for each key.

    ``dated_by`` may reference only key columns. The first key column is the clustering column.
    """

    _BOOKKEEPING = f"_withdrawn boolean, {AppendTable._BOOKKEEPING}"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        dated_by: Column,
    ) -> None:
        super().__init__(spark, location, schema, dated_by, key[0])
        self.key = list(key)
        self._values = [name for name in self._columns if name not in key]

    def append(
        self, df: DataFrame, load_name: str, records: Records | None = None
    ) -> None:
        """Upsert the rows of ``df`` by key."""
        self.upsert(df, load_name, records=records)

    def upsert(
        self,
        df: DataFrame,
        load_name: str,
        *,
        withdrawn: Column | bool = False,
        records: Records | None = None,
    ) -> None:
        """Upsert the rows of ``df`` by key, writing a tombstone where ``withdrawn`` is true."""
        self._load(
            df.select(*self._columns, lit(withdrawn).alias("_withdrawn")),
            load_name,
            records,
        )

    def merge(
        self,
        df: DataFrame,
        load_name: str,
        combine: Callable[[DataFrame], DataFrame],
        records: Records | None = None,
    ) -> None:
        """Merge ``df`` into the table. ``combine`` must reduce any table rows to one per key."""
        if self.is_new():
            self.upsert(combine(df), load_name, records=records)
            return
        with cached(combine(df)) as incoming_df:
            union_df = self.lookup(incoming_df, self.key).unionByName(incoming_df)
            self.upsert(combine(union_df), load_name, records=records)

    def replace(
        self, before_df: DataFrame, after_df: DataFrame, load_name: str
    ) -> None:
        """Replace the current rows ``before_df`` with ``after_df``, writing only the changes."""
        old_df = before_df.select(*self.key, struct(*self._values).alias("old"))
        new_df = after_df.select(*self.key, struct(*self._values).alias("new"))
        changed_df = old_df.join(new_df, self.key, "full").filter(
            ~col("old").eqNullSafe(col("new"))
        )
        self.upsert(
            changed_df.select("*", "new.*"), load_name, withdrawn=col("new").isNull()
        )

    def _fold(self, stored: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, "_version").alias(name)
            for name in [*self._values, "_withdrawn"]
        )
        return stored.groupBy(*self.key).agg(*latest_values)

    def _current(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        active_versions = self._live()
        filtered_df = filter_fn(self._stored(active_versions))
        latest_df = self._fold(filtered_df) if len(active_versions) > 1 else filtered_df
        return latest_df.filter(~col("_withdrawn")).select(*self._columns)


def _get_compaction_level(version: Version) -> int:
    """Return 0 for a load, 1 for a compaction of loads, 2 for a compaction of those, and so on."""
    return int(version.tag.split(".")[1]) if version.tag.startswith(_COMPACTED) else 0


def _get_first_covered_version(version: Version) -> int:
    """Return the oldest version number covered by this version."""
    return (
        int(version.tag.split(".")[2])
        if _get_compaction_level(version)
        else version.number
    )


def _get_partition_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name == "month"]
