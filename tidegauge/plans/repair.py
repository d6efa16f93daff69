"""Repair the observation table so that it satisfies the constraints enforced at ingestion.

    observations -> '' becomes null -> validate -> one row per write key -> repaired table
                                          |                 |
                                          +--- quarantine --+

Bulk loads and legacy writers have left invalid, duplicate and superseded rows. No data is lost: every row removed
from the table is quarantined with a reason.
"""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.plans.loader_runs import validate
from tidegauge.schemas import MARKET_METRICS, VOCABULARY
from tidegauge.sources.folders import (
    cleanup_scratch_on_success,
    allocate_version_dir,
    get_observation_paths,
    create_scratch_dir,
    create_shared_dir,
    get_version_labels,
)
from tidegauge.sources.merge import write_by_period, write_key
from tidegauge.sources.observations import read_observations

log = logging.getLogger(__name__)

# Rows with the same write key are duplicates if they also match on these columns.
CONTENT = ["value", "market_type", "metric_family", "unit"]


def flag_redundant_versions(df: DataFrame) -> DataFrame:
    """Add `reason` to valid rows: null for the row retained per write key, otherwise "repeated" or "superseded".

    In ingestion order, the retained row is the first of the last run of consecutive rows with identical content, so
    its `ingested_at` records when the current value was first captured. Every step either pre-aggregates before the
    shuffle or joins materialized tables, whose partitions Spark can split, so arbitrary key skew is tolerated.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "repair")
    df.select(
        "*", write_key(), F.monotonically_increasing_id().alias("row_number")
    ).write.parquet(f"{scratch_dir}/rows")
    df = spark.read.parquet(f"{scratch_dir}/rows")
    sort_key = F.struct("ingested_at", *CONTENT, "payload", "row_number")

    # The last run starts after the final occurrence of the second most recent distinct content.
    newest_first = Window.partitionBy("write_key").orderBy(F.desc("run_after"))
    (
        df.groupBy("write_key", *CONTENT)
        .agg(F.max(sort_key).alias("run_after"))
        .withColumn("age", F.row_number().over(newest_first))
        .filter(F.col("age") == 2)
        .select("write_key", "run_after")
        .write.parquet(f"{scratch_dir}/breaks")
    )
    df = df.join(spark.read.parquet(f"{scratch_dir}/breaks"), "write_key", "left")
    in_last_run = F.col("run_after").isNull() | (sort_key > F.col("run_after"))

    retained_ids = (
        df.filter(in_last_run)
        .groupBy("write_key")
        .agg(F.min(sort_key)["row_number"].alias("kept_number"))
    )
    reason = F.when(~in_last_run, "superseded").when(
        F.col("kept_number").isNull(), "repeated"
    )
    return df.join(
        retained_ids.drop("write_key"),
        F.col("row_number") == F.col("kept_number"),
        "left",
    ).select(*MARKET_METRICS.names, reason.alias("reason"))


def repair_market_metrics(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rewrite the observation table with one valid row per write key and return it.

    Removed rows are appended to `quarantine`, and `repair_report` holds row counts by outcome. The repaired table is
    committed last, so an interrupted repair leaves the previous version intact and retrying it is idempotent.
    """
    target_dir = target_dir or create_shared_dir(spark, "repair")
    paths = get_observation_paths(spark, data_dir, target_dir)
    existing = read_observations(spark, data_dir, target_dir)
    vocabulary = spark.read.schema(VOCABULARY).parquet(f"{data_dir}/vocabulary.parquet")

    validated = validate(existing.replace("", None, ["asset", "timeframe"]), vocabulary)
    flagged = validated.select(
        *MARKET_METRICS.names,
        F.concat(F.lit("invalid "), "failed_field").alias("reason"),
    )
    valid_rows = flagged.filter(F.col("reason").isNull()).withColumn(
        "key_hash", F.xxhash64(write_key())
    )

    with cleanup_scratch_on_success():
        # Most keys are unique, so only rows with duplicate keys need to be ordered.
        scratch_dir = create_scratch_dir(spark, "repair")
        valid_rows.groupBy("key_hash").count().filter(F.col("count") > 1).write.parquet(
            f"{scratch_dir}/repeated-keys"
        )
        duplicate_keys = spark.read.parquet(f"{scratch_dir}/repeated-keys")
        (
            flag_redundant_versions(
                valid_rows.join(duplicate_keys, "key_hash", "left_semi")
            )
            .unionByName(
                valid_rows.join(duplicate_keys, "key_hash", "left_anti").drop(
                    "key_hash"
                )
            )
            .unionByName(flagged.filter(F.col("reason").isNotNull()))
            .write.parquet(f"{scratch_dir}/judged")
        )
        classified = spark.read.parquet(f"{scratch_dir}/judged")

        snapshot_label = f"repair-{sha256(' '.join(paths).encode()).hexdigest()[:16]}"
        if snapshot_label not in get_version_labels(spark, f"{target_dir}/quarantine"):
            quarantined = classified.filter(F.col("reason").isNotNull())
            quarantined.write.parquet(
                allocate_version_dir(
                    spark, f"{target_dir}/quarantine", "append", snapshot_label
                )
            )

        report_dir = allocate_version_dir(
            spark, f"{target_dir}/repair_report", label=snapshot_label
        )
        outcome = F.coalesce("reason", F.lit("kept")).alias("outcome")
        classified.groupBy(outcome).agg(F.count("*").alias("n_rows")).write.parquet(
            report_dir
        )
        log.info("Rows by outcome: %s", dict(spark.read.parquet(report_dir).collect()))

        repaired = classified.filter(F.col("reason").isNull()).drop("reason")
        write_by_period(
            repaired,
            allocate_version_dir(
                spark, f"{target_dir}/market_metrics", label=snapshot_label
            ),
        )
    return read_observations(spark, target_dir)
