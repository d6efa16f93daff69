"""SCD Type 2 history of each observation's values and validity intervals, since a merge overwrites revised values.

`observation_history` has one row per version of an observation. It is initialized from the stored rows and then
updated from each merge's change set. A late-arriving change dated between two existing records splits their version,
so every ingested record is also kept in `observation_sightings`. Both tables are partitioned by period, and an update
reads and rewrites only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.functions import windows
from tidegauge.functions.expressions import finite_or_null
from tidegauge.functions.partitioning import split_skewed_keys
from tidegauge.functions.windows import assign_overlapping_chunks, number_rows
from tidegauge.plans.loader_runs import ingest_daily_batches
from tidegauge.schemas import MARKET_METRICS, OBSERVATION_HISTORY, WRITE_KEY
from tidegauge.sources.folders import (
    cleanup_scratch_on_success,
    allocate_version_dir,
    create_shared_dir,
    get_table_paths,
    list_table_versions,
)
from tidegauge.sources.merge import (
    filter_paths_by_period,
    collect_periods,
    write_by_period,
    write_key,
)
from tidegauge.sources.observations import read_observations

# A change in these columns starts a new version. Ties on ingestion time go to the greatest record in this column order.
CONTENT = ["value", "market_type", "metric_family", "unit"]
SIGHTING = StructType(
    [MARKET_METRICS[name] for name in [*WRITE_KEY, "ingested_at", *CONTENT]]
)


def extract_history_records(df: DataFrame) -> DataFrame:
    """Keep rows with a metric and event time, replacing non-finite values and empty assets and timeframes with null."""
    valid_df = df.filter(F.col("metric").isNotNull() & F.col("event_time").isNotNull())
    cleaned_df = valid_df.replace("", None, ["asset", "timeframe"]).withColumn(
        "value", finite_or_null(F.col("value"))
    )
    return cleaned_df.select(SIGHTING.names)


def build_version_history(records_df: DataFrame) -> DataFrame:
    """Collapse each observation's consecutive records with identical content into versions, numbered from 1.

    An observation can have any number of records, but nearly all have only a few. Only skewed keys that exceed
    the chunk size incur the cost of row numbering and chunking.
    """
    regular_df, skewed_df = split_skewed_keys(records_df, WRITE_KEY, windows.CHUNK_ROWS)
    versions_df = _build_versions_single_window(regular_df)
    return (
        versions_df
        if skewed_df is None
        else versions_df.unionByName(_build_versions_chunked(skewed_df))
    )


def _build_versions_single_window(records_df: DataFrame) -> DataFrame:
    """Build versions with one shuffle and one sort, for observations whose records fit in a single task."""
    # Leading with the hash lets the sort order most rows without comparing their key columns.
    key_window = Window.partitionBy("key_hash", *WRITE_KEY).orderBy(
        "ingested_at", "content"
    )
    ingestion_time = F.struct("ingested_at")
    return (
        records_df.withColumns(
            {"key_hash": F.xxhash64(*WRITE_KEY), "content": F.struct(*CONTENT)}
        )
        .withColumn("next_time", F.lead(ingestion_time).over(key_window))
        .filter(~ingestion_time.eqNullSafe(F.col("next_time")))
        .withColumn("before", F.lag("content").over(key_window))
        .filter(~F.col("content").eqNullSafe(F.col("before")))
        .select(
            *WRITE_KEY,
            F.row_number().over(key_window).alias("version"),
            "content.*",
            F.col("ingested_at").alias("valid_from"),
            F.lead("ingested_at").over(key_window).alias("valid_to"),
        )
    )


def _build_versions_chunked(records_df: DataFrame) -> DataFrame:
    """Build versions for skewed keys using windows over bounded chunks and over one summary row per chunk."""
    deduplicated_df = records_df.groupBy(*WRITE_KEY, "ingested_at").agg(
        F.max(F.struct(*CONTENT)).alias("content")
    )
    chunked_df = assign_overlapping_chunks(
        number_rows(deduplicated_df, WRITE_KEY, "ingested_at"), lookback=1
    ).select("*", write_key())
    chunk_window = Window.partitionBy("chunk", "write_key").orderBy("position")
    version_starts_df = (
        chunked_df.withColumn("before", F.lag("content").over(chunk_window))
        .filter(~F.col("is_copy") & ~F.col("content").eqNullSafe(F.col("before")))
        .withColumns(
            {
                "in_chunk": F.row_number().over(chunk_window),
                "next_in_chunk": F.lead("ingested_at").over(chunk_window),
            }
        )
    )
    cross_chunk_window = Window.partitionBy("write_key").orderBy("chunk")
    chunk_summaries_df = (
        version_starts_df.groupBy("chunk", "write_key")
        .agg(F.count("*").alias("n_starts"), F.min("ingested_at").alias("first_start"))
        .withColumn(
            "in_earlier_chunks",
            F.sum("n_starts").over(cross_chunk_window) - F.col("n_starts"),
        )
        .withColumn(
            "next_in_later_chunk", F.lead("first_start").over(cross_chunk_window)
        )
    )
    return version_starts_df.join(chunk_summaries_df, ["chunk", "write_key"]).select(
        *WRITE_KEY,
        (F.col("in_earlier_chunks") + F.col("in_chunk")).cast("int").alias("version"),
        "content.*",
        F.col("ingested_at").alias("valid_from"),
        F.coalesce("next_in_chunk", "next_in_later_chunk").alias("valid_to"),
    )


def record_changes(changes: DataFrame, target_dir: str, label: str) -> None:
    """Recompute the version history of the observations in a change set. The update is idempotent."""
    spark = changes.sparkSession
    records_df = extract_history_records(changes)
    periods = collect_periods(records_df)
    if not periods:
        return
    records_dir = f"{target_dir}/observation_sightings"
    history_dir = f"{target_dir}/observation_history"
    write_by_period(
        records_df, allocate_version_dir(spark, records_dir, "append", label)
    )

    def read_and_filter_by_key(
        table_dir: str, schema: StructType, join_type: str
    ) -> DataFrame:
        df = spark.read.schema(schema).parquet(
            *filter_paths_by_period(get_table_paths(spark, table_dir), periods)
        )
        return (
            df.select("*", write_key())
            .join(records_df.select(write_key()), "write_key", join_type)
            .drop("write_key")
        )

    unchanged_df = read_and_filter_by_key(history_dir, OBSERVATION_HISTORY, "left_anti")
    replacement_df = build_version_history(
        read_and_filter_by_key(records_dir, SIGHTING, "left_semi")
    ).unionByName(unchanged_df)
    write_by_period(
        replacement_df,
        allocate_version_dir(spark, history_dir, "append", label, replaces=periods),
    )


@cleanup_scratch_on_success()
def update_history(spark: SparkSession, data_dir: str, target_dir: str) -> None:
    """Initialize the history from the stored rows, or incrementally apply any unprocessed merges.

    Each version of the history table is labelled with the last observation table version it includes, so an
    interrupted update resumes at the first unprocessed merge.
    """
    history_dir = f"{target_dir}/observation_history"
    source_versions = list_table_versions(spark, f"{target_dir}/market_metrics")
    if not (history_versions := list_table_versions(spark, history_dir)):
        label = str(source_versions[-1].number if source_versions else 0)
        stored_df = extract_history_records(
            read_observations(spark, data_dir, target_dir)
        )
        write_by_period(
            stored_df,
            allocate_version_dir(
                spark, f"{target_dir}/observation_sightings", label=label
            ),
        )
        write_by_period(
            build_version_history(stored_df),
            allocate_version_dir(spark, history_dir, label=label),
        )
        return
    for version in source_versions:
        if version.changes and version.number > int(history_versions[-1].label):
            record_changes(
                spark.read.schema(MARKET_METRICS).parquet(version.changes),
                target_dir,
                str(version.number),
            )


def keep_observation_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest pending daily batches, update the history after each one, and return the history table."""
    target_dir = target_dir or create_shared_dir(spark, "history")
    update_history(spark, data_dir, target_dir)
    ingest_daily_batches(
        spark,
        data_dir,
        target_dir,
        after_each=lambda: update_history(spark, data_dir, target_dir),
    )
    return spark.read.schema(OBSERVATION_HISTORY).parquet(
        *get_table_paths(spark, f"{target_dir}/observation_history")
    )
