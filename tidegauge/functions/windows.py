"""Skew-resistant ordered window functions for series of any length.

`Window.partitionBy("asset")` sends a whole series to one task, and a single minute feed can hold a third
of the table. Instead, `number_rows` assigns a global row number across all series, and windows run over
chunks of `CHUNK_ROWS` consecutive positions. This bounds each window partition to one chunk, regardless of
skew across assets or time. A chunk gets the context of preceding rows in one of two ways:

* rolling frames use copies of the lookback rows (`assign_overlapping_chunks`, `repartition_into_chunks`);
* expanding frames use one carry-in row that aggregates the preceding chunks (`forward_fill`,
  `running_aggregate`, `expanding_deviation`).

The results match those of a plain window over the whole series.
"""

from collections.abc import Callable, Mapping, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.partitioning import repartition_by_keys
from tidegauge.sources.folders import create_scratch_dir

CHUNK_ROWS = 20_000


def number_rows(
    df: DataFrame, keys: Sequence[str], order: str = "event_time"
) -> DataFrame:
    """Add `position`, a zero-based global row number ordered by the series keys and then by `order`.

    The sort uses range partitioning, so a long series is split across as many tasks as needed. The output is
    materialised to shared storage, which keeps the numbering stable for all readers and lets each one skip
    the series it does not need.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "ordered-series")
    sorted_df = df.orderBy(*keys, order).withColumns(
        {"slice": F.spark_partition_id(), "row_id": F.monotonically_increasing_id()}
    )
    sorted_df.write.parquet(scratch_dir)
    sorted_df = spark.read.schema(sorted_df.schema).parquet(scratch_dir)

    # Row ids are consecutive within a partition. Per-partition offsets make them globally contiguous, and
    # only require collecting one row per shuffle partition to the driver.
    stats = (
        sorted_df.groupBy("slice")
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("size"))
        .collect()
    )
    offsets = [0] * (max((row.slice for row in stats), default=0) + 1)
    rows_before = 0
    for partition_id, first_id, size in sorted(stats):
        offsets[partition_id] = rows_before - first_id
        rows_before += size
    return sorted_df.withColumn(
        "position", F.col("row_id") + F.lit(offsets)[F.col("slice")]
    ).drop("slice", "row_id")


def assign_overlapping_chunks(numbered_df: DataFrame, lookback: int = 0) -> DataFrame:
    """Add `chunk`, and copy the preceding `lookback` rows into each chunk, flagged with `is_copy`.

    Callers should partition windows by `chunk` and the series keys, order by `position`, then drop the copies.
    """
    first_chunk = F.floor(F.col("position") / CHUNK_ROWS)
    last_chunk = F.floor((F.col("position") + lookback) / CHUNK_ROWS)
    chunked_df = numbered_df.withColumn(
        "chunk", F.explode(F.sequence(first_chunk, last_chunk))
    )
    return chunked_df.withColumn("is_copy", F.col("chunk") != first_chunk)


def repartition_into_chunks(numbered_df: DataFrame, lookback: int) -> DataFrame:
    """Apply `assign_overlapping_chunks` and repartition to bound the number of chunks per task.

    The expanding-window functions do their own repartitioning.
    """
    return repartition_by_keys(
        assign_overlapping_chunks(numbered_df, lookback), ["chunk"], numbered_df.count()
    )


def _union_carry_in_rows(df: DataFrame, carry_in_df: DataFrame) -> DataFrame:
    """Union the chunks with their carry-in rows and repartition to bound the number of chunks per task."""
    return repartition_by_keys(
        df.unionByName(carry_in_df, allowMissingColumns=True), ["chunk"], df.count()
    )


def rolling_zscore(
    chunked_df: DataFrame, keys: Sequence[str], column: str, size: int, cap: float = 3.0
) -> DataFrame:
    """Add `zscore`, the z-score of `column` over the last `size` rows, using the sample standard deviation.

    The result is clamped to [-cap, cap]. It is null unless the frame has `size` non-null values and non-zero variance.

    Spark recomputes a sliding frame for every row. To avoid that, every `size`-th row is a pivot, so each
    frame contains exactly one and splits into a backward and a forward running sum from that pivot,
    regardless of frame size. Values are centred on the pivot's value, which preserves precision for large
    values and makes the standard deviation of a constant frame exactly zero.
    """
    value = F.col(column)
    position = F.col("position")
    offset = F.col("offset")
    sums = {
        "n": F.count(offset),
        "total": F.sum(offset),
        "squares": F.sum(offset * offset),
    }
    directions = {
        "back": (F.ceil(position / size), position.desc()),
        "on": (F.floor(position / size), position.asc()),
    }
    df = chunked_df
    for direction, (pivot, sort_order) in directions.items():
        pivot_window = Window.partitionBy("chunk", *keys, "pivot").orderBy(sort_order)
        pivot_window = pivot_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = (
            df.withColumn("pivot", pivot)
            .withColumn("offset", value - F.first(value).over(pivot_window))
            .withColumns(
                {
                    f"{name}_{direction}": aggregate.over(pivot_window)
                    for name, aggregate in sums.items()
                }
            )
        )

    # The first row of the frame holds the backward sums. The rows are already sorted in this order.
    window = Window.partitionBy("chunk", *keys).orderBy("pivot", "position")
    df = df.withColumns(
        {
            f"frame_{name}": F.lag(f"{name}_back", size - 1).over(window)
            + F.col(f"{name}_on")
            for name in sums
        }
    )

    # Both directions include the pivot, which inflates the count by one but does not affect the sums.
    is_full = F.col("frame_n") - 1 == size
    mean_offset = F.col("frame_total") / size
    variance = (F.col("frame_squares") - F.col("frame_total") * mean_offset) / (
        size - 1
    )
    zscore = (offset - mean_offset) / F.sqrt(variance)
    clamped = F.when(
        is_full & (variance > 0), F.greatest(F.lit(-cap), F.least(F.lit(cap), zscore))
    )
    return df.select(*chunked_df.columns, clamped.alias("zscore"))


def rolling_percentile(
    chunked_df: DataFrame, keys: Sequence[str], column: str, size: int
) -> DataFrame:
    """Add `percentile`, the fraction of the last `size` values of `column` less than or equal to the current one.

    The result is null unless the frame has `size` non-null values.
    """
    # Concatenating short blocks is cheaper than collecting the full frame for every row.
    stride = gcd(size, 30)
    window = Window.partitionBy("chunk", *keys).orderBy("position")
    rank = F.array_size(F.filter("frame", lambda x: x <= F.col(column)))
    return (
        chunked_df.withColumn(
            "stretch",
            F.collect_list(column).over(
                window.rowsBetween(1 - stride, Window.currentRow)
            ),
        )
        .withColumn(
            "frame",
            F.concat(
                *[F.lag("stretch", lag).over(window) for lag in range(0, size, stride)]
            ),
        )
        .select(
            *chunked_df.columns,
            F.when(F.array_size("frame") == size, rank / size).alias("percentile"),
        )
    )


def forward_fill(
    chunked_df: DataFrame, keys: Sequence[str], source_cols: Mapping[str, str]
) -> DataFrame:
    """Add columns forward-filled with the last non-null value. `source_cols` maps output names to source columns."""
    columns = list(source_cols.values())
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        chunked_df.groupBy("chunk", *keys)
        .agg(
            *[
                F.max_by(
                    name, F.when(F.col(name).isNotNull(), F.col("position"))
                ).alias(name)
                for name in columns
            ]
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(preceding_chunks)
                for name in columns
            }
        )
    )

    # A carry-in row has a null position, so it sorts first in its chunk.
    window = (
        Window.partitionBy("chunk", *keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _union_carry_in_rows(chunked_df, carry_in_df)
        .withColumns(
            {
                name: F.last(column, ignorenulls=True).over(window)
                for name, column in source_cols.items()
            }
        )
        .filter(F.col("position").isNotNull())
    )


def running_aggregate(
    chunked_df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
    inputs: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative aggregate per series for each entry in `inputs`, which maps output names to expressions.

    `agg_func` must be able to merge its own partial results, as `F.sum`, `F.min` and `F.max` do.
    """
    df = chunked_df.withColumns(
        {name: F.when(~F.col("is_copy"), column) for name, column in inputs.items()}
    )
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        df.groupBy("chunk", *keys)
        .agg(*[agg_func(name).alias(name) for name in inputs])
        .withColumns({name: agg_func(name).over(preceding_chunks) for name in inputs})
    )

    window = (
        Window.partitionBy("chunk", *keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _union_carry_in_rows(df, carry_in_df)
        .withColumns({name: agg_func(name).over(window) for name in inputs})
        .filter(F.col("position").isNotNull())
    )


def expanding_deviation(
    chunked_df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the expanding sample standard deviation of `column` as `name`, and its non-null count as `n_obs`.

    The result is null for fewer than two values and exactly zero while all values are equal. Chunks are merged
    with the pairwise update of Chan, Golub and LeVeque, which adds both sums of squared deviations plus a
    correction for the difference in means. No large sums are subtracted, which avoids catastrophic cancellation.
    """
    value = F.when(~F.col("is_copy"), F.col(column))
    n, n_before = F.col("n"), F.zeroifnull("n_before")
    mean_correction = F.pow("distance", 2) * n * F.try_divide(n_before, n_before + n)
    m2_increment = F.zeroifnull(F.col("variance") * n) + F.zeroifnull(mean_correction)

    # Clamp each mean to the range of its inputs, so rounding error cannot shift the mean of constant values.
    chunk_stats_df = chunked_df.groupBy("chunk", *keys).agg(
        F.count(value).alias("n"),
        F.least(F.greatest(F.avg(value), F.min(value)), F.max(value)).alias("mean"),
        F.var_pop(value).alias("variance"),
    )
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pooled_mean = F.try_divide(
        F.sum(n * F.col("mean")).over(preceding_chunks), F.sum(n).over(preceding_chunks)
    )
    min_mean = F.min("mean").over(preceding_chunks)
    max_mean = F.max("mean").over(preceding_chunks)
    carry_in_cols = ["n_before", "mean_before", "squares_before"]
    carry_in_df = (
        chunk_stats_df.withColumn("n_before", F.sum(n).over(preceding_chunks))
        .withColumn("mean_before", F.least(F.greatest(pooled_mean, min_mean), max_mean))
        .withColumn("distance", F.col("mean") - F.col("mean_before"))
        .withColumn("squares_before", F.sum(m2_increment).over(preceding_chunks))
        .select("chunk", *keys, *carry_in_cols)
    )

    window = (
        Window.partitionBy("chunk", *keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_stats = {
        "n": F.count(value).over(window),
        "distance": F.avg(value - F.col("mean_before")).over(window),
        "variance": F.var_pop(value).over(window),
    }
    n_obs = n_before + n
    stddev = F.when(
        n_obs >= 2,
        F.sqrt((F.zeroifnull("squares_before") + m2_increment) / (n_obs - 1)),
    )
    return (
        _union_carry_in_rows(chunked_df, carry_in_df)
        .withColumns(
            {col_name: F.first(col_name).over(window) for col_name in carry_in_cols}
        )
        .withColumns(running_stats)
        .filter(F.col("position").isNotNull())
        .select(*chunked_df.columns, n_obs.alias("n_obs"), stddev.alias(name))
    )
