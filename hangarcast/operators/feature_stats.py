"""Feature distribution statistics: class separation, quantile bins and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    inline,
    lit,
    row_number,
    stddev_pop,
    struct,
    when,
)

from hangarcast.defaults import FEATURES, FEATURES_WITH_SENSOR, MAX_BINS
from hangarcast.functions.numbers import safe_divide, sum_or_zero
from hangarcast.functions.times import month_start
from hangarcast.operators.hot_keys import TASK_ROWS, with_running_totals
from hangarcast.runtime import materialize


def count_feature_values(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows by ``feature``, non-null ``value`` and ``group_cols``."""
    feature_cols = [col(name).cast("double").alias(name) for name in FEATURES]
    return (
        df.unpivot(list(group_cols), feature_cols, "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", "value", *group_cols)
        .agg(count("*").alias("rows"))
    )


def compute_class_separation(matrix: DataFrame) -> DataFrame:
    """Compute each feature's mean per class and its correlation with the label."""

    def profile_feature(name: str) -> Column:
        value = col(name).cast("double")
        label = when(value.isNotNull(), col("label"))
        both_vary = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
        correlation = safe_divide(
            covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
        )
        return struct(
            lit(name).alias("feature"),
            count_if(value.isNull()).alias("null_rows"),
            count_if(label == 0).alias("negatives"),
            count_if(label == 1).alias("positives"),
            avg(when(label == 0, value)).alias("mean_negative"),
            avg(when(label == 1, value)).alias("mean_positive"),
            when(both_vary, correlation).alias("correlation"),
        )

    profiles = array(*map(profile_feature, FEATURES_WITH_SENSOR))
    return matrix.agg(profiles.alias("profiles")).select(inline("profiles"))


def compute_quantile_bins(
    matrix: DataFrame, num_bins: int = MAX_BINS, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Bin each feature by quantile and count the rows and positives in each bin.

    Equal values share a bin, so bin sizes are only approximately equal. Using value counts takes
    one pass over the matrix, whereas a quantile sketch would need a second pass to fill the bins.
    """
    positives = sum_or_zero(when(col("label") == 1, col("rows")))
    value_counts = materialize(
        count_feature_values(matrix, "label")
        .groupBy("feature", "value")
        .agg(F.sum("rows").alias("rows"), positives.alias("positives"))
    )
    cumulative_counts = with_running_totals(
        value_counts, ["feature"], "value", ["rows"], task_rows
    )
    rows_below = col("rows_so_far") - col("rows")
    quantile = call_function("div", rows_below * num_bins, col("rows_total"))
    bins = cumulative_counts.groupBy("feature", quantile).agg(
        F.max("value").alias("upper_edge"),
        F.sum("rows").alias("row_count"),
        F.sum("positives").alias("positives"),
    )
    bin_number = row_number().over(Window.partitionBy("feature").orderBy("upper_edge"))
    return bins.select(
        "feature", bin_number.alias("bin"), "upper_edge", "row_count", "positives"
    )


def compute_monthly_drift(
    usage: DataFrame, matrix: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Compute each feature's monthly Kolmogorov-Smirnov distance from the training matrix.

    The two empirical CDFs differ most at, or just below, a value observed in that month. Only
    those values are evaluated, which avoids replicating the training values for each month.
    """
    current_counts = count_feature_values(
        usage.withColumn("month", month_start("day")), "month"
    )
    training_counts = count_feature_values(matrix).withColumnRenamed("rows", "trained")
    counts = materialize(
        current_counts.unionByName(training_counts, allowMissingColumns=True)
    )

    join_keys = ["feature", "value"]
    by_value = counts.groupBy(*join_keys).agg(
        sum_or_zero("trained").alias("trained"),
        sum_or_zero(col("trained") * col("value")).alias("amount"),
    )
    training = with_running_totals(
        by_value, ["feature"], "value", ["trained", "amount"], task_rows
    )
    by_month = counts.filter(col("rows").isNotNull()).drop("trained")
    monthly = with_running_totals(
        by_month, ["feature", "month"], "value", ["rows"], task_rows
    )

    def cdf_at(count_col: str) -> Column:
        return safe_divide(f"{count_col}_so_far", f"{count_col}_total")

    def cdf_below(count_col: str) -> Column:
        return safe_divide(
            col(f"{count_col}_so_far") - col(count_col), f"{count_col}_total"
        )

    cdf_diff = greatest(
        *(F.abs(cdf("rows") - cdf("trained")) for cdf in (cdf_at, cdf_below))
    )
    return (
        monthly.join(training, join_keys)
        .groupBy("month", "feature")
        .agg(
            F.sum("rows").alias("current_rows"),
            safe_divide(F.sum(col("rows") * col("value")), F.sum("rows")).alias(
                "current_mean"
            ),
            F.max(safe_divide("amount_total", "trained_total")).alias("training_mean"),
            F.max(cdf_diff).alias("distance"),
        )
    )
