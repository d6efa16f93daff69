"""Shuffle helpers that scale partition count with row count, so per-task memory does not grow with the table.

Spark sizes partitions by compressed bytes and caps their number at `spark.sql.shuffle.partitions`. Time series compress
to a few bytes per row, so one task would buffer millions of rows for each sort and aggregate in its stage.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000

# Number of hash buckets for skew detection. The largest bucket is an upper bound on any key's row count.
KEY_BUCKETS = 16_384


def _estimate_num_partitions(df: DataFrame, n_rows: int) -> int:
    """Return the partition count for `n_rows`, rounded up to a multiple of the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return ceil(n_rows / (ROWS_PER_TASK * parallelism)) * parallelism


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by `keys` into partitions of about `ROWS_PER_TASK` rows or fewer. No-op if the data fits one task.

    A downstream window or aggregation whose keys include these needs no additional shuffle. This triggers an
    eager count; if that is expensive, pass an estimate as `n_rows`.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return (
        df.repartition(_estimate_num_partitions(df, n_rows), *keys)
        if n_rows > ROWS_PER_TASK
        else df
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket used to count a key's rows."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows, repartitioned by key, and the skewed rows, or None if there are none.

    A key is skewed if its bucket exceeds the average by more than `threshold` rows, or exceeds `ROWS_PER_TASK`.
    """
    sizes = dict(df.groupBy(_hash_bucket(keys)).count().collect())
    n_rows = sum(sizes.values())
    skewed = [
        bucket
        for bucket, size in sizes.items()
        if size > min(n_rows / KEY_BUCKETS + threshold, ROWS_PER_TASK)
    ]
    if not skewed:
        return repartition_by_keys(df, keys, n_rows), None
    is_skewed = _hash_bucket(keys).isin(skewed)
    return repartition_by_keys(df.filter(~is_skewed), keys, n_rows), df.filter(
        is_skewed
    )


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    """Group by `keys` and apply `agg_func` to each other column. It must also merge partial results, as `F.max` does.

    Large inputs are range-partitioned, so sorting the result by key needs no further shuffle. If a key may exceed
    `ROWS_PER_TASK` rows, the data is first salted with the source partition ID and partially aggregated.
    """
    agg_exprs = [agg_func(name).alias(name) for name in df.columns if name not in keys]
    bucket_counts = df.groupBy(_hash_bucket(keys)).count()
    n_rows, max_bucket_size = bucket_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    if max_bucket_size > ROWS_PER_TASK:
        salted_df = repartition_by_keys(
            df.withColumn("origin", F.spark_partition_id()), [*keys, "origin"], n_rows
        )
        df = salted_df.groupBy(*keys, "origin").agg(*agg_exprs)
    if n_rows > ROWS_PER_TASK:
        df = df.repartitionByRange(_estimate_num_partitions(df, n_rows), *keys)
    return df.groupBy(*keys).agg(*agg_exprs)
