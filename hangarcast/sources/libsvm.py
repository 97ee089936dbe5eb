"""Read and write feature matrices as LibSVM text, and write predictions as plain text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from hangarcast.defaults import FEATURES
from hangarcast.sources.versions import resolve_current_path

LIBSVM = "libsvm"


@dataclass(frozen=True)
class MatrixFolder:
    """Source for the matrix job's output, or any file or directory of LibSVM text.

    Lines are read as text because Spark's LibSVM reader fails on the first malformed line.
    """

    location: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw text into a single ``line`` column."""
        return spark.read.text(resolve_current_path(spark, self.location, LIBSVM)).toDF(
            "line"
        )


def write_libsvm(df: DataFrame, label: Column, path: str) -> None:
    """Write rows to a new directory as ``1.0 1:6.42 2:4.0 3:37.0``. Features must be non-null."""
    entries = (
        concat(lit(f"{index}:"), _format_as_double(col(name)))
        for index, name in enumerate(FEATURES, start=1)
    )
    df.select(concat_ws(" ", _format_as_double(label), *entries)).write.text(path)


def write_prediction_lines(predictions: DataFrame, path: str) -> None:
    """Write each prediction and its features to a new directory as ``(1.0, [6.42, 4.0, 37.0])``."""
    prediction = _format_as_double(col("prediction"))
    features = concat_ws(", ", *(_format_as_double(col(name)) for name in FEATURES))
    line = concat(lit("("), prediction, lit(", ["), features, lit("])"))
    predictions.select(line).write.text(path)


def _format_as_double(column: Column) -> Column:
    return column.cast("double").cast("string")
