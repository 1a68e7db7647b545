"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.operators.joins import equi_join
from flightloom.storage import materialize


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``row_count``, ``median`` and maximum (``greatest``), ignoring nulls.

    Spark's built-in median buffers a group's values in one task's memory. This function instead
    range-partitions the value counts into slices. Cumulative slice counts identify the slices
    that contain a group's median, and only those are sorted.
    """
    value_counts_df = (
        df.where(F.isnotnull(value_col))
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("weight"))
        .repartitionByRange(*keys, "value")
    )
    # Materialize the slices because range partition boundaries can change between evaluations.
    sliced_df = materialize(value_counts_df.withColumn("slice", F.spark_partition_id()))

    def contains_median(cumulative_count: Column) -> Column:
        """Check whether a rank range covers the middle rank, or either one for an even count."""
        row_count = F.col("row_count")
        return (2 * (cumulative_count - F.col("weight")) <= row_count) & (
            2 * cumulative_count >= row_count
        )

    group_window = Window.partitionBy(*keys)
    median_slices_df = (
        sliced_df.groupBy(*keys, "slice")
        .agg(F.sum("weight").alias("weight"), F.max("value").alias("greatest"))
        .withColumns(
            {
                "row_count": F.sum("weight").over(group_window),
                "greatest": F.max("greatest").over(group_window),
                "through": F.sum("weight").over(group_window.orderBy("slice")),
            }
        )
        .where(contains_median(F.col("through")))
        .withColumn("before", F.col("through") - F.col("weight"))
        .drop("through", "weight")
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy("value")
    return (
        equi_join(sliced_df, median_slices_df, [*keys, "slice"], match_nulls=True)
        .withColumn("through", F.col("before") + F.sum("weight").over(slice_window))
        .where(contains_median(F.col("through")))
        .groupBy(*keys, "row_count", "greatest")
        .agg(F.avg("value").alias("median"))
        .select(*keys, "row_count", "median", "greatest")
    )
