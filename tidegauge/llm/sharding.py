"""Hilbert curve sharding, so that a filter on any of the clustering columns can skip most files.

Each dimension is quantised into equi-depth bins, and the bin coordinates are mapped to a Hilbert index. Rows are
sorted by that index and split into equal-sized shards. The curve preserves locality in every dimension, so each shard
covers a small bounding box, which Parquet's min/max statistics capture for data skipping.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.windows import number_rows
from tidegauge.llm.ordering import running_total


def with_hilbert_index(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the `axes` columns, integers of `bits` bits each, with their Hilbert index, `curve_index`.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    if len(axes) * bits > 63:
        raise ValueError(f"{len(axes)} dimensions of {bits} bits do not fit in a long")

    # From the most significant bit down: if an axis has the current bit set, invert the lower bits of the first axis.
    # Otherwise, swap the lower bits of the two axes.
    first_axis = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            is_bit_set = F.bit_get(axis, F.lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            updated_axes = {
                axis: F.col(axis).bitwiseXOR(F.when(is_bit_set, 0).otherwise(swap_mask))
            }
            updated_axes[axes[0]] = first_axis.bitwiseXOR(
                F.when(is_bit_set, low_mask).otherwise(swap_mask)
            )
            points = points.withColumns(updated_axes)

    # The interleaved bits are now the Gray code of the Hilbert index.
    gray_code = F.array(
        *[
            F.bit_get(axis, F.lit(level))
            for level in reversed(range(bits))
            for axis in axes
        ]
    )
    curve_index = F.aggregate(
        gray_code, F.lit(0).cast("long"), lambda acc, bit: 2 * acc + (acc + bit) % 2
    )
    return points.withColumn("curve_index", curve_index).drop(*axes)


def equi_depth_bins(
    points: DataFrame, columns: Sequence[str], n_rows: int, n_bins: int
) -> list[Column]:
    """Return one expression per column that maps its values to `n_bins` ordered bins with roughly equal row counts.

    Quantiles are exact and computed over all rows. Ties are assigned to the bin of their midrank, and nulls to
    bin 0. At most `n_bins` boundaries per column are collected to the driver.
    """
    counts = points.groupingSets([[name] for name in columns], *columns).agg(
        F.grouping_id().alias("dimension"), F.count("*").alias("n_rows")
    )
    # Each dimension is contiguous in the sort and counts every row once, so the modulo gives a per-dimension rank.
    ranked = running_total(counts, ["dimension", *columns], F.col("n_rows"))
    midrank = F.col("total_before") % n_rows + F.col("n_rows") / 2
    boundaries = (
        ranked.groupBy(F.floor(midrank * n_bins / n_rows).alias("cell"))
        .agg(*[F.min(name).alias(name) for name in columns])
        .collect()
    )

    def build_bin_expr(name):
        bin_starts = [row for row in sorted(boundaries) if row[name] is not None]
        lower_bounds = F.lit([row[name] for row in bin_starts])
        boundary_index = F.size(
            F.filter(lower_bounds, lambda bound: bound <= F.col(name))
        )
        return F.lit([0, *(row.cell for row in bin_starts)])[boundary_index]

    return [build_bin_expr(name).alias(name) for name in columns]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    n_shards: int = 16,
    bits: int = 8,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return every row of `docs` with its `curve_index`, `shard` and `slot` (zero-based position in the shard).

    Shard row counts differ by at most one. Dimensions may have any orderable type, and nulls sort first.
    Rows with the same Hilbert index, including duplicates, are ordered by id and may span a shard boundary, so a
    hot key skews neither shards nor tasks. If there are fewer rows than shards, some shards are empty. The three
    output columns replace input columns of the same name, and empty input returns an empty result. Shards are
    balanced by row count regardless of text length, and rows are never split.
    """
    n_rows = max(docs.count(), 1)
    dim_cols = [f"dimension_{index}" for index in range(len(dimensions))]
    points = docs.select(
        F.struct("*").alias("row"),
        *[expr.alias(name) for name, expr in zip(dim_cols, dimensions)],
    )
    binned = points.select("row", *equi_depth_bins(points, dim_cols, n_rows, 2**bits))
    indexed = with_hilbert_index(binned, dim_cols, bits).withColumns(
        {"id": F.col("row")[id_col], "origin": F.spark_partition_id()}
    )
    sharded = (
        number_rows(indexed, ["curve_index", "id"], order="origin")
        .withColumn("shard", F.floor(F.col("position") * n_shards / n_rows))
        .withColumn(
            "slot", F.col("position") - F.ceil(F.col("shard") * n_rows / n_shards)
        )
    )
    return sharded.withColumn(
        "row", F.col("row").dropFields("curve_index", "shard", "slot")
    ).select("row.*", "curve_index", F.col("shard").cast("int"), "slot")


def shard_documents(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split the documents into 16 shards clustered by source, language and size, and return the manifest.

    If `target_dir` is set, the shards are also written to a new `shards` subdirectory, and the manifest describes those
    files. Document size is the UTF-8 byte length plus one for a separator. Null text is treated as empty.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("long") + 1

    sharded = assign_shards(docs, [F.col("source"), F.col("lang"), size])
    if target_dir:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(f"{target_dir}/shards")
        sharded = spark.read.schema(sharded.schema).parquet(f"{target_dir}/shards")

    return sharded.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
