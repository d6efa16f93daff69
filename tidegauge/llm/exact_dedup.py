"""Two-pass exact deduplication using a Bloom filter.

The first pass builds a filter of the text hashes that may occur more than once. The second probes it for every row.
Only the candidates (true duplicates, plus false positives at a rate of about 0.5 percent) are shuffled and compared
by SHA-256. All other rows go straight from the scan to the output.

The filter is sized to the table, so the false positive rate is the same at any scale. Each partition builds a partial
filter, and these are then merged. A filter too large to broadcast is split into shards, broadcast one at a time.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.sources.folders import cleanup_scratch_on_success, create_scratch_dir

BLOCK_BYTES = 4096  # the size of a Spark bitmap
BLOCK_CELLS = 8 * BLOCK_BYTES
CELLS_PER_ROW = 16
NUM_PROBES = 3
# Approximate number of rows whose filter blocks are merged by a single task.
ROWS_PER_STRIPE = 2**22

EQUAL_TEXT_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def bloom_block_index(n_blocks: int) -> Column:
    """Return the index of the Bloom filter block that `text_hash` maps to."""
    return F.pmod("text_hash", F.lit(n_blocks)).alias("block")


def bloom_cell_indices() -> Column:
    """Return the distinct cell indices that `text_hash` maps to within its block."""
    cells = [
        F.pmod(F.xxhash64("text_hash", F.lit(probe)), F.lit(BLOCK_CELLS))
        for probe in range(NUM_PROBES)
    ]
    return F.array_distinct(F.array(*cells))


def build_partial_filters(
    hashed: DataFrame, n_blocks: int, n_stripes: int
) -> DataFrame:
    """Build a partial filter for each partition, with one row per `stripe` of blocks.

    Partial filters of a large table are sparse, so they are stored as lists of `hashes`. Bitmaps would require a
    full-size filter per partition. Each hash is listed at most twice, regardless of how often its text occurs.
    """
    stripe = (bloom_block_index(n_blocks) % n_stripes).alias("stripe")
    return (
        hashed.select(stripe, F.spark_partition_id().alias("origin"), "text_hash")
        .groupBy("stripe", "origin")
        .agg(F.sort_array(F.collect_list("text_hash")).alias("hashes"))
        .select(
            "stripe",
            F.filter(
                "hashes", lambda x, i: ~x.eqNullSafe(F.get("hashes", i - 2))
            ).alias("hashes"),
        )
    )


def merge_filters(
    partial_filters: DataFrame, n_blocks: int, n_stripes: int
) -> DataFrame:
    """Merge partial filters into one `bitmap` per `block`, omitting blocks with no bits set.

    A cell's bit is set if at least two rows hash to it, so all bits of a duplicated text are set. A stripe's cells are
    counted in the task that receives its partial filters, with no further shuffle.
    """
    return (
        partial_filters.repartition(n_stripes, "stripe")
        .select("stripe", F.explode("hashes").alias("text_hash"))
        .select(
            "stripe",
            bloom_block_index(n_blocks),
            F.explode(bloom_cell_indices()).alias("cell"),
        )
        .groupBy("stripe", "block", "cell")
        .count()
        .filter(F.col("count") > 1)
        .groupBy("stripe", "block")
        .agg(F.bitmap_construct_agg("cell").alias("bitmap"))
        .drop("stripe")
    )


def flag_duplicate_candidates(
    df: DataFrame, bitmaps: DataFrame, n_shards: int
) -> DataFrame:
    """Add a `suspect` column that is true when all bits for a row's `text_hash` are set in its filter `block`.

    Both inputs must include their block's `shard`. With one shard, the filter is probed during the scan. With more, the
    rows are first written partitioned by shard, then broadcast-joined to the matching shard. Neither path shuffles.
    """
    spark = df.sparkSession

    def is_bit_set(cell):
        byte = F.substring("bitmap", F.shiftright(cell, 3).cast("int") + 1, F.lit(1))
        return (
            F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), (cell % 8).cast("int"))
            == 1
        )

    def probe_shard(shard_df, shard):
        shard_bitmaps = F.broadcast(
            bitmaps.filter(F.col("shard") == shard).drop("shard")
        )
        is_candidate = F.col("bitmap").isNotNull() & F.forall(
            bloom_cell_indices(), is_bit_set
        )
        return (
            shard_df.join(shard_bitmaps, "block", "left")
            .withColumn("suspect", is_candidate)
            .drop("shard", "bitmap")
        )

    if n_shards == 1:
        return probe_shard(df, 0)

    flagged_dir = create_scratch_dir(spark, "flagged")
    with cleanup_scratch_on_success():
        staging_dir = create_scratch_dir(spark, "rows-by-shard")
        df.write.partitionBy("shard").parquet(staging_dir)
        staged = spark.read.schema(df.schema).parquet(staging_dir)
        for shard in range(n_shards):
            probe_shard(staged.filter(F.col("shard") == shard), shard).write.parquet(
                f"{flagged_dir}/shard={shard}"
            )
    return spark.read.parquet(flagged_dir).drop("shard")


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = 2**27,
) -> DataFrame:
    """Return every row of `docs` with `keep_id`, `group_size`, `kept` and `text_sha256` added.

    Among rows with identical text, the one with the largest id is kept. Texts are compared in full, without truncation.
    Null text is treated as empty, and null ids rank last. If rows tie, exactly one is kept. Input columns named like
    the four output columns are replaced, and empty input returns an empty result.

    The filter uses two bytes per row, and at most `max_filter_bytes` are broadcast at once. A larger filter requires
    two extra writes of the rows, but changes neither the result nor the fraction of rows that are shuffled.
    """
    spark = docs.sparkSession
    n_rows = max(docs.count(), 1)
    n_blocks = ceil(n_rows * CELLS_PER_ROW / BLOCK_CELLS)
    n_shards = ceil(n_blocks / max(1, max_filter_bytes // BLOCK_BYTES))
    n_stripes = min(
        n_blocks,
        max(ceil(n_rows / ROWS_PER_STRIPE), spark.sparkContext.defaultParallelism),
    )

    doc_id = F.col(f"row.{id_col}")
    text = F.coalesce(f"row.{text_col}", F.lit(""))
    shard = F.col("block") % n_shards
    hashed = (
        docs.drop("keep_id", "group_size", "kept", "text_sha256")
        .select(F.struct("*").alias("row"))
        .withColumn("text_hash", F.xxhash64(text))
    )

    # First pass: build the filter. Only the hashes are shuffled, packed into a few rows per partition.
    filter_dir = create_scratch_dir(spark, "bloom-filter")
    partial_filters = build_partial_filters(hashed, n_blocks, n_stripes)
    bitmaps = merge_filters(partial_filters, n_blocks, n_stripes).withColumn(
        "shard", shard
    )
    bitmaps.write.partitionBy("shard").parquet(filter_dir)

    # Second pass: probe the filter for every row.
    rows = hashed.select(
        "*", bloom_block_index(n_blocks), F.spark_partition_id().alias("salt")
    ).withColumn("shard", shard)
    flagged = flag_duplicate_candidates(
        rows, spark.read.schema(bitmaps.schema).parquet(filter_dir), n_shards
    ).select("row", F.sha2(text, 256).alias("text_sha256"), "suspect", "salt")
    unique_rows = flagged.filter(~F.col("suspect")).select(
        "row.*",
        doc_id.alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )

    # Materialise the candidates so that the row numbers used to break ties between duplicate rows are stable.
    candidates_dir = create_scratch_dir(spark, "suspects")
    numbered = flagged.filter(F.col("suspect")).withColumn(
        "row_number", F.monotonically_increasing_id()
    )
    numbered.write.parquet(candidates_dir)
    candidates = spark.read.parquet(candidates_dir)

    # Salt each group by source partition to avoid skew, so no single task receives all of a large group.
    text_window = Window.partitionBy("text_sha256")
    sort_key = F.struct(doc_id.alias("id"), "row_number")
    groups = (
        candidates.groupBy("text_sha256", "salt")
        .agg(F.max(sort_key).alias("winner"), F.count("*").alias("group_size"))
        .withColumns(
            {
                "winner": F.max("winner").over(text_window),
                "group_size": F.sum("group_size").over(text_window),
            }
        )
    )
    verified_rows = candidates.join(groups, ["text_sha256", "salt"]).select(
        "row.*",
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("row_number") == F.col("winner.row_number")).alias("kept"),
        "text_sha256",
    )
    return unique_rows.unionByName(verified_rows)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and the duplicate group size for each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
