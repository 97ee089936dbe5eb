"""The Avro store of daily sensor means.

Each record has a key ``_1`` (``_1`` aircraft, ``_2`` day as ``yyyy-MM-dd``) and a value ``_2`` (the
mean). Files are partitioned by month so that scoring recent days does not scan the full history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from hangarcast.functions.times import day_text, month_start
from hangarcast.sources.versions import resolve_current_path

MEANS = "means"

# The class name works with Spark's bundled jars; the short name "avro" needs an extra package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
AVRO_SCHEMA = "_1 struct<_1: string, _2: string>, _2 double"


@dataclass(frozen=True)
class MeanStore:
    """Source for the ingest job's output, or any directory of Avro files with the same schema."""

    location: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read ``mean_key`` (aircraft, day_text), ``mean_value`` and, if partitioned, ``month``."""
        path = resolve_current_path(spark, self.location, MEANS)
        avro_df = spark.read.load(path, format=AVRO, schema=AVRO_SCHEMA)
        key = struct(col("_1._1").alias("aircraft"), col("_1._2").alias("day_text"))
        return avro_df.withColumns({"mean_key": key, "mean_value": col("_2")}).drop(
            "_1", "_2"
        )


def write_means(means_df: DataFrame, path: str) -> MeanStore:
    """Write ``aircraft_id``, ``day`` and ``sensor_avg`` to a new directory as Avro records."""
    avro_df = means_df.select(
        struct(col("aircraft_id").alias("_1"), day_text(col("day")).alias("_2")).alias(
            "_1"
        ),
        col("sensor_avg").alias("_2"),
        month_start("day").alias("month"),
    )
    avro_df.hint("rebalance", "month").write.save(
        path, format=AVRO, partitionBy="month"
    )
    return MeanStore(path)
