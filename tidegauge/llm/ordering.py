"""Distributed prefix sums, and Parquet writes with eager shuffle file cleanup."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.sources.folders import create_scratch_dir

EAGER_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_and_clean_up_shuffles(df: DataFrame, path: str) -> None:
    """Append `df` to a Parquet table and delete its shuffle files, which Spark keeps until garbage collection."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(EAGER_SHUFFLE_CLEANUP)
    conf.set(EAGER_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, mode="append")
    finally:
        conf.set(EAGER_SHUFFLE_CLEANUP, previous_setting)


def running_total(
    df: DataFrame, order_by: Sequence[str | Column], amount: Column
) -> DataFrame:
    """Add `total_before`, the exclusive prefix sum of `amount` in sort order. `amount` must be a non-null integer.

    An unpartitioned window, or one partitioned by a hot key, would run in a single task. Instead, the sort
    range-partitions the data evenly, each partition is summed independently, and only one total per shuffle partition
    is collected to the driver. The sorted data is materialised so that every reader sees the same sums.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "sorted")
    (
        df.orderBy(*order_by)
        .withColumns(
            {"slice": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
        .write.parquet(scratch_dir)
    )
    sorted_df = spark.read.parquet(scratch_dir)

    totals = dict(sorted_df.groupBy("slice").agg(F.sum(amount)).collect())
    partition_offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )
    window = (
        Window.partitionBy("slice")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_before = (
        F.lit(partition_offsets)[F.col("slice")] + F.sum(amount).over(window) - amount
    )
    return sorted_df.withColumn("total_before", total_before).drop("slice", "place")
