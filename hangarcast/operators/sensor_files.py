"""Parse raw per-flight files into readings, daily totals and validation errors.

The aircraft and day come from the file name, regardless of the timestamps in the file, so that an
overnight flight joins to the utilization row for its departure date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from hangarcast.defaults import AIRCRAFT_DAY_KEY
from hangarcast.functions.file_names import SUFFIX, file_day, extract_name_field
from hangarcast.functions.numbers import DECIMAL_NUMBER, is_finite, safe_divide
from hangarcast.functions.times import DateRange, parse_timestamp
from hangarcast.operators.columns import require_columns, with_columns_evaluated_once
from hangarcast.operators.hot_keys import skew_aware_join
from hangarcast.runtime import materialize

# The line format is "date;series;value". Any line containing "date" is treated as a header.
SEPARATOR = ";"
HEADER_TOKEN = "date"

# Matches a newline followed by a line whose third field is a number, with optional whitespace.
_READING_PATTERN = (
    rf"\n[^;\n]*+;[^;\n]*+;[ \t\r]*+({DECIMAL_NUMBER})[ \t\r]*+(?![^;\n])"
)


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep files with the sensor file extension, ignoring others such as partial uploads."""
    require_columns(files, ["file_name", "content"], "sensor source")
    return files.filter(col("file_name").endswith(SUFFIX))


def with_file_key(files: DataFrame) -> DataFrame:
    """Add ``aircraft_id`` and ``day`` from the file name; both are null if the name is invalid."""
    file_name = col("file_name")
    aircraft_id = when(
        col("day").isNotNull(), extract_name_field(file_name, "aircraft_id")
    )
    return files.withColumn("day", file_day(file_name)).withColumn(
        "aircraft_id", aircraft_id
    )


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Keep sensor files with valid names and add their ``aircraft_id`` and ``day``."""
    return with_file_key(filter_csv_files(files)).filter(col("day").isNotNull())


def filter_files_with_readings(files: DataFrame) -> DataFrame:
    """Keep valid files with at least one reading. Parsing stops at each file's first reading."""
    return filter_valid_files(files).filter(
        exists(_split_lines(), lambda line: is_finite(_parse_value(line)))
    )


def get_days_with_readings(files: DataFrame) -> DataFrame:
    """Return the distinct aircraft-days with readings. This is cheaper than computing their means."""
    return filter_files_with_readings(files).select(*AIRCRAFT_DAY_KEY).distinct()


def filter_files_by_period(files: DataFrame, period: DateRange) -> DataFrame:
    """Drop files dated outside ``period`` before parsing. Files without a valid date are kept."""
    return files.filter(coalesce(period.covers(file_day(col("file_name"))), lit(True)))


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per line with a 1-based ``line_no``, keeping other columns."""
    lines = files.select("*", posexplode(_split_lines()).alias("line_no", "line")).drop(
        "content"
    )
    return lines.withColumn("line_no", col("line_no") + 1)


def is_data_line(line: Column) -> Column:
    """Return whether a line is neither empty nor a header, and so should contain a reading."""
    return (line != "") & ~line.contains(HEADER_TOKEN)


def with_values(lines: DataFrame) -> DataFrame:
    """Add each line's parsed ``value``, or null if the line is not a valid reading."""
    parsed = with_columns_evaluated_once(lines, value=_parse_value(col("line")))
    return parsed.withColumn("value", when(is_finite("value"), col("value")))


def file_readings(files: DataFrame) -> DataFrame:
    """Parse valid lines into typed readings. A malformed timestamp gives a null ``ts``, not an error."""
    lines = with_values(explode_lines(filter_valid_files(files)))
    return lines.filter(col("value").isNotNull()).select(
        "file_name",
        "line_no",
        *AIRCRAFT_DAY_KEY,
        _parse_timestamp(col("line")).alias("ts"),
        _parse_series(col("line")).alias("series"),
        "value",
    )


def compute_file_stats(files: DataFrame) -> DataFrame:
    """Compute per-file ingestion statistics in a single pass, without a shuffle.

    Returns each file's number of ``readings``, their ``total``, and any ``bad_lines``. Values are
    extracted with one regex search per file, which costs half as much as one per line. Only files
    with fewer values than data lines are then validated line by line.
    """

    def to_error_record(line: Column, index: Column) -> Column:
        is_invalid = is_data_line(line) & ~coalesce(
            is_finite(_parse_value(line)), lit(False)
        )
        return when(
            is_invalid, struct((index + 1).alias("line_no"), line.alias("line"))
        )

    data_lines = when(col("day").isNotNull(), F.filter(_split_lines(), is_data_line))
    raw_values = regexp_extract_all(
        concat_ws("\n", lit(""), "data_lines"), lit(_READING_PATTERN)
    )
    parsed = with_columns_evaluated_once(
        with_file_key(filter_csv_files(files)).withColumn("data_lines", data_lines),
        values=F.filter(raw_values.try_cast("array<double>"), is_finite),
    )
    has_bad_lines = array_size("values") < array_size("data_lines")
    return parsed.select(
        "file_name",
        *AIRCRAFT_DAY_KEY,
        array_size("values").cast("long").alias("readings"),
        aggregate("values", lit(0.0), lambda acc, value: acc + value).alias("total"),
        when(
            has_bad_lines, array_compact(transform(_split_lines(), to_error_record))
        ).alias("bad_lines"),
    )


def get_file_errors(file_stats: DataFrame) -> DataFrame:
    """List invalid lines and files with a ``reason``. File-level errors have ``line_no`` 0."""
    file_error = struct(lit(0).alias("line_no"), lit(None).cast("string").alias("line"))
    bad_lines = coalesce("bad_lines", array())
    errors = when(col("readings") == 0, array_prepend(bad_lines, file_error))
    reason = (
        when(col("day").isNull(), "bad_name")
        .when(col("line").isNull(), "no_readings")
        .when(array_size(split("line", SEPARATOR)) < 3, "short_line")
        .otherwise("bad_value")
    )
    error_rows = file_stats.select(
        "file_name", "day", inline(errors.otherwise(bad_lines))
    )
    return error_rows.select("file_name", "line_no", reason.alias("reason"), "line")


def get_file_totals(file_stats: DataFrame) -> DataFrame:
    """Return one row per file with readings, in the schema that ``add_totals`` expects."""
    return file_stats.filter(col("readings") > 0).select(
        *AIRCRAFT_DAY_KEY, lit(1).cast("long").alias("files"), "readings", "total"
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Sum ``files``, ``readings`` and ``total`` by aircraft-day. The output can be re-aggregated."""
    return totals.groupBy(*AIRCRAFT_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("files", "readings", "total"))
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """Replace ``total`` with ``sensor_avg``, the pooled mean ``total / readings``."""
    means = totals.withColumn("total", safe_divide("total", "readings"))
    return means.withColumnRenamed("total", "sensor_avg")


def build_flight_catalog(files: DataFrame) -> DataFrame:
    """Summarize each validly named file: route, time span and count of readings after its date."""
    file_name = col("file_name")
    reading_ts = when(col("value").isNotNull(), _parse_timestamp(col("line")))
    route_cols = (
        extract_name_field(file_name, f).alias(f)
        for f in ("origin", "destination", "flight_number")
    )
    flight_stats = (
        with_values(explode_lines(filter_valid_files(files)))
        .withColumn("ts", reading_ts)
        .groupBy(file_name, *AIRCRAFT_DAY_KEY)
        .agg(
            count("value").alias("readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(col("ts").cast("date") > col("day")).alias("readings_after_day"),
        )
    )
    return flight_stats.select(
        file_name,
        *AIRCRAFT_DAY_KEY,
        *route_cols,
        "readings",
        "first_ts",
        "last_ts",
        "readings_after_day",
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with readings that duplicate an earlier file's aircraft, day and content.

    Contents are compared by their SHA-256 digest, so the text is read once and never shuffled.
    """
    digest = unhex(sha2("content", 256)).alias("digest")
    file_digests = materialize(
        filter_files_with_readings(files).select(
            "file_name", "arrived_at", *AIRCRAFT_DAY_KEY, digest
        )
    )
    dedup_key = [*AIRCRAFT_DAY_KEY, "digest"]
    earliest_file = F.min(struct("arrived_at", "file_name"))["file_name"]
    originals = (
        file_digests.groupBy(*dedup_key)
        .agg(earliest_file.alias("original_name"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
    )
    return (
        skew_aware_join(file_digests, originals, dedup_key)
        .filter(col("file_name") != col("original_name"))
        .select("file_name", *AIRCRAFT_DAY_KEY, "original_name")
    )


def _split_lines() -> Column:
    return split("content", "\n")


def _parse_series(line: Column) -> Column:
    return substring_index(substring_index(line, SEPARATOR, 2), SEPARATOR, -1)


def _parse_timestamp(line: Column) -> Column:
    return parse_timestamp(substring_index(line, SEPARATOR, 1))


def _parse_value(line: Column) -> Column:
    # A cast alone would be too lenient: it also accepts NaN, 41.7F and hexadecimal.
    raw_value = regexp_extract(concat(lit("\n"), line), _READING_PATTERN, 1)
    return when(is_data_line(line), raw_value.try_cast("double"))
