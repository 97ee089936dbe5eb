"""Tests for scratch folders, versioned publishing and keyed tables."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from hangarcast.functions.times import DateRange
from hangarcast.runtime import (
    create_literal_table,
    materialize,
    release,
    scratch_folder,
    scratch_scope,
)
from hangarcast.sources import loaded_tables, versions
from hangarcast.sources.loaded_tables import AppendTable, KeyedTable
from hangarcast.sources.versions import VersionedFolder, resolve_current_path
from tests.compare import assert_same_rows, get_physical_plan

SCHEMA = "day date, amount bigint"
MAY = date(2016, 5, 31)
JUNE = date(2016, 6, 15)
JULY = date(2016, 7, 1)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["day"], col("day"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_table(spark, values, SCHEMA)


def add(amounts):
    return amounts.groupBy("day").agg(F.sum("amount").alias("amount"))


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert Path(scratch_folder(spark, "test")).parent == tmp_path


def test_release_deletes_only_materialized_tables(spark):
    def files_exist(files):
        return [Path(file.removeprefix("file://")).exists() for file in files]

    outer_df = materialize(spark.range(1))
    with scratch_scope():
        files = [outer_df.inputFiles()[0], materialize(outer_df).inputFiles()[0]]
    release(spark.read.parquet(files[0]), outer_df.select("id"))
    assert files_exist(files) == [True, False]
    release(outer_df, outer_df)
    assert files_exist(files) == [False, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.publish("good") as first:
        pass
    with pytest.raises(KeyboardInterrupt), folder.publish("bad") as failed:
        raise KeyboardInterrupt
    assert resolve_current_path(spark, str(tmp_path), "rows") == first.path("rows")
    with folder.publish("next") as second:
        Path(failed.folder).mkdir()
        assert folder.latest() == first and folder.obsolete_folders() == []
    assert folder.versions() == [first, second]
    assert folder.obsolete_folders() == [first.folder, failed.folder]


def test_uncommitted_first_version_is_not_readable(spark, tmp_path):
    with pytest.raises(FileNotFoundError), VersionedFolder(
        spark, str(tmp_path)
    ).publish():
        resolve_current_path(spark, str(tmp_path), "rows")


def test_publish_fails_if_concurrent_run_commits_first(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another run"), folder.publish("slow"):
        with folder.publish("quick"):
            pass
    assert [version.tag for version in folder.versions()] == ["quick"]


def test_tag_lookup_does_not_list_all_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MARKERS_PER_FOLDER", 8)
    folder = VersionedFolder(spark, str(tmp_path))
    listed_entries = []
    list_folder = VersionedFolder._named_in
    for number in range(1, 208):
        with folder.publish(f"batch-{number}") as version:
            assert version.number == number
    with pytest.raises(KeyboardInterrupt), folder.publish("stopped"):
        raise KeyboardInterrupt

    def list_and_record(*args):
        listed_entries.extend(entries := list_folder(*args))
        return entries

    monkeypatch.setattr(VersionedFolder, "_named_in", list_and_record)
    reopened = VersionedFolder(spark, str(tmp_path))
    assert reopened.has_finished("batch-3") and len(listed_entries) <= 16
    assert reopened.has_finished("batch-207") and not reopened.has_finished("stopped")
    assert [version.number for version in reopened.versions()] == list(range(1, 208))


def test_publish_rejects_path_traversal_in_tag(spark, tmp_path):
    with pytest.raises(ValueError, match="tag"):
        with VersionedFolder(spark, str(tmp_path)).publish("../elsewhere"):
            pass


def test_upsert_updates_and_deletes_rows(table, rows):
    assert table.read().collect() == []
    table.upsert(rows((MAY, 1), (JUNE, 2), (JULY, 3)), "first")
    snapshot_df = table.read()
    table.upsert(rows((MAY, None), (JUNE, 0)), "second", withdrawn=col("day") == JUNE)
    assert_same_rows(table.read(), [(MAY, None), (JULY, 3)])
    assert_same_rows(table.read(DateRange(JUNE, JULY)), [(JULY, 3)])
    assert snapshot_df.count() == 3
    assert table.has_load("second") and not table.has_load("third")


def test_merge_prunes_partitions_and_writes_only_affected_keys(spark, table, rows):
    table.merge(rows((MAY, 1), (JUNE, 2), (JUNE, 3)), "first", add)
    plan = get_physical_plan(table.lookup(rows((JUNE, 0)), ["day"]))
    assert re.search(r"PartitionFilters: .*_month#\d+ = 2016-06-01", plan)
    table.merge(rows((JUNE, 10), (JULY, 20)), "second", add)
    assert_same_rows(table.read(), [(MAY, 1), (JUNE, 15), (JULY, 20)])
    assert (
        spark.read.parquet(resolve_current_path(spark, table.location, "rows")).count()
        == 2
    )


def test_replace_writes_only_changed_rows(spark, table, rows):
    table.upsert(rows((MAY, 1), (JUNE, 2)), "first")
    table.replace(table.read(), rows((MAY, 1), (JULY, 3)), "second")
    assert_same_rows(table.read(), [(MAY, 1), (JULY, 3)])
    assert (
        spark.read.parquet(resolve_current_path(spark, table.location, "rows")).count()
        == 2
    )


def test_upsert_commits_rows_and_records_atomically(spark, table, rows):
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("string").alias("note")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.upsert(rows((MAY, 1)), "first", records={"notes": failing_df})
    assert table.is_new() and table.read().collect() == []


def test_compaction_preserves_rows_deletes_records_and_load_tags(
    table, rows, monkeypatch
):
    monkeypatch.setattr(loaded_tables, "COMPACT_EVERY", 2)
    changes = [
        (MAY, 1),
        (JUNE, 2),
        (MAY, 3),
        (JULY, 4),
        (JUNE, 0),
        (MAY, 6),
        (JULY, 0),
        (JUNE, 8),
    ]
    for count, change in enumerate(changes, start=1):
        notes = {"notes": rows(change)}
        table.upsert(
            rows(change), f"load-{count}", withdrawn=col("amount") == 0, records=notes
        )
        assert_same_rows(
            table.read(), [row for row in dict(changes[:count]).items() if row[1]]
        )
        row_dirs = {file.split("/rows/")[0] for file in table.read().inputFiles()}
        note_dirs = {
            file.split("/notes/")[0] for file in table.records("notes").inputFiles()
        }
        assert len(row_dirs) == len(note_dirs) == count.bit_count()
    assert_same_rows(table.records("notes"), changes)
    assert table.has_load("load-1") and len(table.obsolete_folders()) == 14


def test_append_table_retains_all_rows(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(loaded_tables, "COMPACT_EVERY", 2)
    table = AppendTable(spark, str(tmp_path), SCHEMA, col("day"))
    for _ in range(3):
        table.append(rows((MAY, 1), (None, 2)), "load")
    assert_same_rows(table.read(), [(MAY, 1), (None, 2)] * 3)
    assert_same_rows(table.lookup(rows((MAY, 0), (MAY, 0)), ["day"]), [(MAY, 1)] * 3)
