"""Test readers and writers against real files and an in-process database."""

import re
import uuid
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from hangarcast.defaults import FEATURES
from hangarcast.functions.times import DateRange
from hangarcast.jobs.matrix import build_matrix
from hangarcast.jobs.sensor_input import SensorMode, load_daily_means
from hangarcast.operators.daily_means import filter_valid_stored_means
from hangarcast.operators.matrix_lines import parse_lines, select_valid_lines
from hangarcast.operators.sensor_files import (
    get_file_errors,
    file_readings,
    compute_file_stats,
)
from hangarcast.operators.utilization import since, extract_usage_features
from hangarcast.plans import batch_sql
from hangarcast.plans.fleet import FILES, MAINTENANCE, UTILIZATION, FleetDataset
from hangarcast.runtime import create_literal_table
from hangarcast.sources import (
    DatabaseTable,
    FileTable,
    MatrixFolder,
    MeanStore,
    SensorFolder,
)
from hangarcast.sources.libsvm import write_libsvm
from hangarcast.sources.mean_store import AVRO, write_means
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.odd_rows import make_sensor_file_content


@pytest.fixture(scope="module")
def fleet(spark, odd_fleet):
    return FleetDataset(spark, odd_fleet)


def load_in_memory_database(df, **read_options):
    """Write `df` to a new in-memory Derby database and return a source that reads it."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    df.write.jdbc(url, "loaded")
    # Spark writes strings as CLOB, which Derby cannot compare, so cast them to VARCHAR.
    columns = ", ".join(
        (
            f'CAST("{name}" AS VARCHAR(40)) AS "{name}"'
            if data_type == "string"
            else f'"{name}"'
        )
        for name, data_type in df.dtypes
    )
    return DatabaseTable(
        url, f"(SELECT {columns} FROM loaded) AS source", **read_options
    )


def test_sensor_folder_readings_match_files_table(spark, odd_fleet, sensor_folder):
    readings = file_readings(SensorFolder(sensor_folder).read(spark))
    assert_matches_sql(readings, odd_fleet, batch_sql.PARSE_SENSOR_FILES)


def test_sensor_folder_errors_match_files_table(spark, odd_fleet, sensor_folder):
    errors = get_file_errors(
        compute_file_stats(SensorFolder(sensor_folder).read(spark))
    )
    assert_matches_sql(errors, odd_fleet, batch_sql.VALIDATE_SENSOR_FILES)


@pytest.mark.parametrize(
    ("path", "recursive", "folders"),
    [
        ("in box", False, ["in box"]),
        ("in box/*", False, ["in box", "in box/day"]),
        ("i*/{day,night}/*.csv", False, ["in box/day"]),
        ("", True, ["in box", "in box/day"]),
    ],
)
def test_sensor_folder_includes_hidden_and_empty_csv_files(
    spark, tmp_path, path, recursive, folders
):
    names = ["a.csv", "_b.csv", ".c.csv", "_d=1.csv", "_metadata.csv", "_e +%.csv"]
    for folder in ("in box", "in box/day", "_temporary"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "empty.csv").touch()
        for name in [*names, "_upload.tmp"]:
            (tmp_path / folder / name).write_text(f"{folder} é")
    files = (
        SensorFolder(f"{tmp_path}/{path}", recursive)
        .read(spark)
        .select("file_name", "content")
    )
    expected = [(name, f"{folder} é") for name in names for folder in folders]
    assert_same_rows(files, expected + [("empty.csv", "")] * len(folders))


def test_sensor_folder_distributes_listing_and_reads_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hangarcast.sources.sensor_folder.TASK_FILES", 10)
    for folder, count in ((tmp_path, 300), (tmp_path / "2016/09/07", 20)):
        folder.mkdir(parents=True, exist_ok=True)
        for number in range(count):
            (folder / f"{count}-{number}.csv").write_text(f"\ufeff{number} é\r\n")
    files = SensorFolder(str(tmp_path), recursive=True).read(spark)
    # inputFiles() lists the files that the driver tracks individually in its file index.
    assert not [path for path in files.inputFiles() if path.endswith(".csv")]
    partition_sizes = (
        files.groupBy(spark_partition_id()).agg(F.count("content")).collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 320
        and max(size for _, size in partition_sizes) < 40
    )
    assert_same_rows(
        files, SensorFolder(str(tmp_path), True, fetch_skipped=False).read(spark)
    )


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    assert SensorFolder(str(tmp_path)).read(spark).collect() == []
    for missing in ("missing", "*.csv"):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            SensorFolder(f"{tmp_path}/{missing}").read(spark)


def test_files_outside_date_range_are_never_opened(spark, tmp_path):
    old, recent = (
        tmp_path / f"{day}-AAA-BBB-0001-ZZ-ODD.csv" for day in ("060916", "070916")
    )
    for file in (old, recent):
        file.write_text(make_sensor_file_content(1, 2))
    files = SensorFolder(str(tmp_path)).read(spark)
    old.unlink()
    means, _ = load_daily_means(files, SensorMode.FILES, DateRange(date(2016, 9, 7)))
    assert means.collect() == [("ZZ-ODD", date(2016, 9, 7), 1.5)]


def test_mean_store_contains_nested_avro_records(spark, fleet, tmp_path):
    store = write_means(fleet.file_means(), f"{tmp_path}/means")
    assert_same_rows(filter_valid_stored_means(store.read(spark)), fleet.file_means())
    month_partition = spark.read.format(AVRO).load(f"{tmp_path}/means/month=2016-02-01")
    assert month_partition.dtypes == [
        ("_1", "struct<_1:string,_2:string>"),
        ("_2", "double"),
    ]
    assert (("ZZ-ODD", "2016-02-29"), 20.0) in month_partition.collect()


def test_scoring_prunes_mean_store_partitions_by_month(spark, fleet, tmp_path):
    store = write_means(fleet.file_means(), f"{tmp_path}/means")
    means, _ = load_daily_means(
        store.read(spark), SensorMode.STORE, DateRange(date(2016, 9, 7))
    )
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2016-09-01", get_physical_plan(means)
    )
    assert_same_rows(means, since(fleet.file_means(), "2016-09-07"))


def test_mean_store_reads_unpartitioned_avro_folder(spark, tmp_path):
    key = struct(lit("ZZ-ODD").alias("_1"), lit("2016-09-07").alias("_2"))
    df = spark.range(1).select(key.alias("_1"), lit(4.5).alias("_2"))
    df.write.save(f"{tmp_path}/plain", format=AVRO)
    means = filter_valid_stored_means(MeanStore(f"{tmp_path}/plain").read(spark))
    assert means.collect() == [("ZZ-ODD", date(2016, 9, 7), 4.5)]


def test_libsvm_round_trips_exactly_with_custom_and_builtin_readers(spark, tmp_path):
    rows = [
        (1, 0.1 + 0.2, 4, 37),
        (0, 0.0, 0, 0),
        (0, 0.0, 0, 0),
        (1, 1e-7, -2, 20_000_000),
    ]
    schema = "label int, flight_hours double, flight_cycles int, delayed_minutes int"
    write_libsvm(
        create_literal_table(spark, rows, schema), col("label"), f"{tmp_path}/matrix"
    )

    parsed = select_valid_lines(
        parse_lines(MatrixFolder(f"{tmp_path}/matrix").read(spark))
    )
    assert sorted(parsed.select("label", *FEATURES).collect()) == sorted(rows)
    assert "Exchange" not in get_physical_plan(parsed)
    builtin_rows = (
        spark.read.format("libsvm").load(f"{tmp_path}/matrix", numFeatures=3).collect()
    )
    assert sorted(
        (row.label, *row.features.toArray()) for row in builtin_rows
    ) == sorted(rows)


def test_matrix_from_jdbc_sources_matches_reference_sql(spark, fleet, tmp_path):
    # The partition bounds cover only part of the year, and some dates are null.
    bounds = (date(2016, 3, 1), date(2016, 9, 1))
    usage = load_in_memory_database(
        fleet.table(UTILIZATION), split_by="timeid", bounds=bounds, connections=3
    )
    matrix = build_matrix(
        spark,
        utilization=usage,
        maintenance=load_in_memory_database(fleet.table(MAINTENANCE)),
        sensors=fleet.source(FILES),
        output=str(tmp_path),
    )
    assert_matches_sql(matrix, fleet.data_dir, batch_sql.BUILD_TRAINING_MATRIX)
    plan = get_physical_plan(
        since(extract_usage_features(usage.read(spark)), "2016-09-07")
    )
    assert "numPartitions=3" in plan and "GreaterThanOrEqual(timeid,2016-09-07)" in plan


def test_database_table_repr_omits_credentials():
    # The URL and password are dummy values.
    table = DatabaseTable(
        "jdbc:x://example.invalid?password=made-up", "t", {"password": "made-up"}
    )
    assert "made-up" not in repr(table)


@pytest.mark.parametrize(
    "url", ["jdbc:x://{host}?password={key}", "jdbc:x://me:{key}@{host}/db"]
)
def test_database_table_repr_depends_on_host_but_not_password(url):
    # The URLs and passwords are dummy values.
    def get_table_repr(host, password):
        return repr(
            DatabaseTable(
                url.format(host=host, key=password), "t", {"password": password}
            )
        )

    assert get_table_repr("a.invalid", "old") == get_table_repr("a.invalid", "new")
    assert get_table_repr("a.invalid", "old") != get_table_repr("b.invalid", "old")


def test_bounds_require_partition_column():
    with pytest.raises(ValueError, match="together"):
        DatabaseTable("jdbc:x", "t", bounds=(0, 9))


@pytest.mark.parametrize(
    ("split_by", "bounds", "rows", "tasks"),
    [
        ("starttime", None, "true", 4),
        ("starttime", ["2016-03-01 00:00:00", "2016-04-01 12:00:00"], "true", 4),
        ("starttime", None, "starttime IS NULL", 1),
        ("event_id", None, "true", 4),
        ("event_id", (5, 6), "true", 2),
    ],
)
def test_partitioned_jdbc_read_returns_each_row_once(
    spark, fleet, split_by, bounds, rows, tasks
):
    maintenance_log = fleet.table(MAINTENANCE).filter(rows)
    table = load_in_memory_database(
        maintenance_log, split_by=split_by, bounds=bounds, connections=4
    ).read(spark)
    assert f"numPartitions={tasks}" in get_physical_plan(table)
    assert_same_rows(table, maintenance_log)


def test_error_lists_missing_columns(fleet):
    with pytest.raises(ValueError, match="lacks these columns: timeid, flightcycles"):
        extract_usage_features(fleet.table(UTILIZATION).drop("timeid", "flightcycles"))


def test_utilization_can_be_read_from_csv(spark, fleet, tmp_path):
    csv_options = {
        "header": "true",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "NULL",
    }
    fleet.table(UTILIZATION).write.options(**csv_options).csv(f"{tmp_path}/usage")
    table = FileTable(f"{tmp_path}/usage", "csv", csv_options).read(spark)
    assert_same_rows(extract_usage_features(table), fleet.usage())
