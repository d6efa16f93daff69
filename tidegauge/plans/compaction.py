"""Compact the observation table's versions into one to limit its growth, without changing any rows.

The new version is committed only after it has been read back and verified to hold the same rows. A run deletes the
superseded versions that it created itself. Those from earlier runs are listed in `compaction_report` for their owner
to expire, since no reader of the current table needs them.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.plans.loader_runs import ingest_daily_batches
from tidegauge.sources.folders import (
    get_file_count_and_size,
    get_completed_load_labels,
    mark_complete,
    allocate_version_dir,
    track_created_versions,
    get_observation_paths,
    remove_owned_dirs,
    create_shared_dir,
    get_table_paths,
    list_table_versions,
)
from tidegauge.sources.json_lines import load_json_lines
from tidegauge.sources.merge import write_by_period
from tidegauge.sources.observations import read_observations

log = logging.getLogger(__name__)

COMPACTED = "compacted"
# Auxiliary tables written by the loads. Each report version replaces the previous one, while logs are append-only.
REPORTS = [
    "merge_changes",
    "failed_loads",
    "refresh_loads",
    "json_line_files",
    "finished_loads",
    "compaction_report",
]
LOGS = [
    "delivered",
    "incomplete_rows",
    "failed_responses",
    "streamed_files",
    "quarantine",
]
REPORT = (
    "n_rows_before long, n_files_before long, n_bytes_before long, n_rows_after long, n_files_after long, "
    "n_bytes_after long, left_to_expire array<string>"
)


def fingerprint(df: DataFrame) -> tuple:
    """Return the row count and sum of row hashes: an order-independent checksum sensitive to duplicates and nulls."""
    row_hash = F.xxhash64(*df.columns, *[F.col(name).isNull() for name in df.columns])
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first())


def rewrite_and_verify(
    df: DataFrame, table_dir: str, by_period: bool
) -> tuple[int, int]:
    """Write a full table version, commit it if its checksum matches, and return the row counts before and after."""
    spark = df.sparkSession
    version_dir = allocate_version_dir(df.sparkSession, table_dir, "full", COMPACTED)
    write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    if by_period:
        write_by_period(df, version_dir, options=write_options)
    else:
        df.hint("rebalance").write.options(**write_options).parquet(version_dir)
    expected = fingerprint(df)
    actual = fingerprint(
        spark.read.schema(df.schema).parquet(version_dir).select(df.columns)
    )
    if expected != actual:
        raise RuntimeError(
            f"{version_dir} does not hold the rows of its table, which stays as it was"
        )
    mark_complete(spark, version_dir)
    return expected[0], actual[0]


def compact(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    own_versions: Collection[str] = (),
) -> DataFrame:
    """Compact the target's observation table and load logs without ingesting new data, and return a report.

    `own_versions` are the directories this run created, as recorded by `track_created_versions`. Tables that are
    already compacted are skipped. Streams resume from a new snapshot. The history must be up to date beforehand.
    """
    table_dir = f"{target_dir}/market_metrics"
    versions = list_table_versions(spark, table_dir)
    size_before = get_file_count_and_size(
        spark, get_observation_paths(spark, data_dir, target_dir)
    )
    if versions and versions[-1].label == COMPACTED:
        row_counts = (read_observations(spark, data_dir, target_dir).count(),) * 2
    else:
        # Version labels record which loads have completed, so save them before those versions are deleted.
        labels = [
            (label,) for label in sorted(get_completed_load_labels(spark, target_dir))
        ]
        completed_loads_df = spark.createDataFrame(labels, "label string").coalesce(1)
        completed_loads_df.write.parquet(
            allocate_version_dir(spark, f"{target_dir}/finished_loads")
        )
        row_counts = rewrite_and_verify(
            read_observations(spark, data_dir, target_dir), table_dir, by_period=True
        )
    for log_dir in (f"{target_dir}/{name}" for name in LOGS):
        if (log_versions := list_table_versions(spark, log_dir)) and log_versions[
            -1
        ].label != COMPACTED:
            paths = get_table_paths(spark, log_dir)
            rewrite_and_verify(
                spark.read.parquet(*paths),
                log_dir,
                by_period="/event_period=" in " ".join(paths),
            )

    superseded_dirs = [
        version.root
        for name in ["market_metrics", *REPORTS, *LOGS]
        for version in list_table_versions(spark, f"{target_dir}/{name}")[:-1]
    ]
    left_to_expire = remove_owned_dirs(spark, superseded_dirs, own_versions)
    size_after = get_file_count_and_size(
        spark, get_observation_paths(spark, data_dir, target_dir)
    )
    report_df = spark.createDataFrame(
        [(row_counts[0], *size_before, row_counts[1], *size_after, left_to_expire)],
        REPORT,
    )
    report_df.coalesce(1).write.parquet(
        allocate_version_dir(spark, f"{target_dir}/compaction_report")
    )
    log.info(
        "Rows, files and bytes went from %s to %s",
        (row_counts[0], *size_before),
        (row_counts[1], *size_after),
    )
    return report_df


def compact_market_metrics(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest pending daily batches, append each valid JSON Lines file once, then compact and return the table."""
    target_dir = target_dir or create_shared_dir(spark, "compact")
    with track_created_versions() as own_versions:
        ingest_daily_batches(spark, data_dir, target_dir)
        load_json_lines(spark, data_dir, target_dir, only_once=True)
        compact(spark, data_dir, target_dir, own_versions)
    return read_observations(spark, data_dir, target_dir)
