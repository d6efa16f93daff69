"""Ingest observations that external loaders have already decoded and labelled.

    loader payloads -> map -> validate -> drop failed loads -> deduplicate by write key -> upsert

A load is all payloads of one series fetched on one UTC day. A single invalid row rejects the entire load. Each step
is also available as a standalone job, for debugging why a row was or was not ingested.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.expressions import (
    parse_iso_date,
    finite_or_null,
    parse_json_document,
    serialize_payload,
    quote_json_numbers,
    utc_date,
    utc_midnight,
)
from tidegauge.schemas import LOADER_PAYLOADS, MARKET_METRICS, VOCABULARY, WRITE_KEY
from tidegauge.sources.folders import (
    TableVersion,
    get_compacted_load_labels,
    allocate_version_dir,
    list_observation_versions,
    create_shared_dir,
    list_table_versions,
)
from tidegauge.sources.merge import (
    compute_change_set,
    validate_labels,
    deduplicate_by_write_key,
    restore_keys,
    upsert,
    write_key,
)
from tidegauge.sources.observations import read_observations, read_versions

log = logging.getLogger(__name__)

# Number of salt buckets per load, to mitigate skew in the anti join against failed loads.
LOAD_SALTS = 32


def map_payloads_to_observations(payloads: DataFrame) -> DataFrame:
    """Map payloads to the observation table's columns without validating them. Labels are not trimmed or recased."""
    # Extract the date from the string, because converting its offset to UTC could shift it by a day.
    event_date = parse_iso_date(F.substring_index("obs_date", "T", 1))
    # Keep the raw record only if it is a non-empty JSON object.
    record_json = serialize_payload(
        parse_json_document(
            payloads.sparkSession, quote_json_numbers(F.col("raw_observation"))
        )
    )
    payload = F.when(F.col("raw_observation").rlike(r'^\s*\{\s*"'), record_json)
    return payloads.select(
        "payload_id",
        "series",
        utc_date(F.col("fetched_at")).alias("run_date"),
        F.col("source_name").alias("source"),
        "market_type",
        F.nullif("asset_code", F.lit("")).alias("asset"),
        F.col("metric_code").alias("metric"),
        F.col("metric_family_code").alias("metric_family"),
        finite_or_null(F.col("obs_value")).alias("value"),
        "unit",
        F.nullif("timeframe_name", F.lit("")).alias("timeframe"),
        utc_midnight(event_date).alias("event_time"),
        F.col("fetched_at").alias("ingested_at"),
        payload.alias("payload"),
    )


def validate(observations: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `failed_field`, the first field that fails validation: a label, the metric, the value or the event time."""
    failed_field = F.coalesce(
        "failed_field",
        F.when(finite_or_null(F.col("value")).isNull(), "value"),
        F.when(F.col("event_time").isNull(), "event_time"),
    )
    return validate_labels(observations, vocabulary).withColumn(
        "failed_field", failed_field
    )


def summarize_load_validation(validated: DataFrame) -> DataFrame:
    """Return one row per load with its total, invalid and accepted row counts and its first invalid row."""
    is_invalid = F.col("failed_field").isNotNull()
    return (
        validated.groupBy("series", "run_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_invalid).alias("n_invalid"),
            F.min(F.when(is_invalid, F.col("payload_id"))).alias("first_bad_id"),
            F.min_by("failed_field", F.when(is_invalid, F.col("payload_id"))).alias(
                "failed_field"
            ),
        )
        .withColumn(
            "rows_kept", F.when(F.col("n_invalid") == 0, F.col("n_rows")).otherwise(0)
        )
    )


def deduplicate_valid_loads(validated: DataFrame) -> DataFrame:
    """Drop loads that contain an invalid row, then return the latest record for each write key."""
    failed_loads = (
        validated.filter(F.col("failed_field").isNotNull())
        .select("series", "run_date")
        .distinct()
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(LOAD_SALTS - 1))))
    )
    salted = validated.withColumn(
        "salt", F.pmod(F.hash("payload_id"), F.lit(LOAD_SALTS))
    )
    return deduplicate_by_write_key(
        salted.join(failed_loads, ["series", "run_date", "salt"], "left_anti"),
        ["payload_id"],
    )


def land(validated: DataFrame, data_dir: str, target_dir: str, label: str = "") -> int:
    """Upsert valid loads into the observation table. Write failed loads to `failed_loads` and return their count."""
    spark = validated.sparkSession
    report_dir = allocate_version_dir(spark, f"{target_dir}/failed_loads", label=label)
    failed_loads = summarize_load_validation(validated).filter(F.col("n_invalid") > 0)
    failed_loads.write.parquet(report_dir)
    if n_failed := spark.read.schema(failed_loads.schema).parquet(report_dir).count():
        log.warning(
            "%d loads failed and are left out. They are listed in %s",
            n_failed,
            report_dir,
        )
    upsert(deduplicate_valid_loads(validated), data_dir, target_dir, label)
    return n_failed


def ingest_single_batch(spark: SparkSession, data_dir: str, target_dir: str) -> int:
    """Ingest all pending payloads in one merge and return the number of failed loads."""
    payloads = spark.read.schema(LOADER_PAYLOADS).parquet(
        f"{data_dir}/loader_payloads.parquet"
    )
    vocabulary = spark.read.schema(VOCABULARY).parquet(f"{data_dir}/vocabulary.parquet")
    return land(
        validate(map_payloads_to_observations(payloads), vocabulary),
        data_dir,
        target_dir,
    )


def get_completed_runs(versions: list[TableVersion]) -> dict[date, TableVersion]:
    """Map each run date to the table version it committed, excluding runs that were later rolled back."""
    runs = {}
    for version in versions:
        operation, _, suffix = version.label.partition("-")
        if operation == "run":
            runs[date.fromisoformat(suffix[:10])] = version
        elif operation == "undo":
            runs = {
                run_date: run
                for run_date, run in runs.items()
                if run_date < date.fromisoformat(suffix)
            }
    return runs


def roll_back_runs(
    runs: dict[date, TableVersion], payloads: DataFrame, data_dir: str, target_dir: str
) -> None:
    """Restore keys that were changed by `runs` and appear in `payloads` to their state before the earliest run.

    Changes that other loads have since made to other keys are preserved.
    """
    spark = payloads.sparkSession
    versions = list_observation_versions(spark, data_dir, target_dir)
    prior_snapshot = read_versions(spark, versions[: versions.index(runs[min(runs)])])
    labels = {run.label for run in runs.values()}
    merges = [
        merge
        for merge in list_table_versions(spark, f"{target_dir}/merge_changes")
        if merge.label in labels
    ]

    changed_keys = (
        spark.read.schema(MARKET_METRICS)
        .parquet(*[merge.folders[""] for merge in merges])
        .select(write_key())
    )
    keys_to_restore = changed_keys.intersect(
        map_payloads_to_observations(payloads).select(write_key())
    )
    restore_keys(
        keys_to_restore, prior_snapshot, data_dir, target_dir, f"undo-{min(runs)}"
    )


def ingest_daily_batches(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    after_each: Callable[[], None] = lambda: None,
) -> int:
    """Ingest pending payloads in one merge per day, oldest first, and return the number of failed loads.

    Each day's table version is labelled with the run date and a checksum of its payload IDs. A rerun resumes at the
    first day that is missing or has late-arriving payloads. Completed runs from that day onward are rolled back and
    replayed, so the result is the same as if all payloads had arrived on time. A day whose version was removed by
    compaction cannot be rolled back and is only replayed.
    """
    payloads = spark.read.schema(LOADER_PAYLOADS).parquet(
        f"{data_dir}/loader_payloads.parquet"
    )
    vocabulary = spark.read.schema(VOCABULARY).parquet(f"{data_dir}/vocabulary.parquet")
    fetched_at = F.col("fetched_at")
    daily_checksums = payloads.groupBy(utc_date(fetched_at)).agg(
        F.hex(F.bit_xor(F.xxhash64("payload_id")))
    )
    label_by_date = {
        run_date: f"run-{run_date}-{checksum}"
        for run_date, checksum in daily_checksums.collect()
    }

    runs = get_completed_runs(
        list_table_versions(spark, f"{target_dir}/market_metrics")
    )
    pending_dates = sorted(label_by_date)
    completed_labels = get_compacted_load_labels(spark, target_dir) | {
        run.label for run in runs.values()
    }
    while pending_dates and label_by_date[pending_dates[0]] in completed_labels:
        log.info("The run of %s is already complete", pending_dates.pop(0))

    n_failed = 0
    for run_date in pending_dates:
        # A range filter on `fetched_at` is pushed down to the Parquet scan; a filter on its derived date is not.
        day_start = datetime.combine(run_date, time.min, timezone.utc)
        if stale_runs := {day: runs.pop(day) for day in list(runs) if day >= run_date}:
            log.warning(
                "Payloads of %s arrived late. The runs from that day on are repeated",
                run_date,
            )
            roll_back_runs(
                stale_runs,
                payloads.filter(fetched_at >= day_start),
                data_dir,
                target_dir,
            )
        daily_payloads = payloads.filter(
            (fetched_at >= day_start) & (fetched_at < day_start + timedelta(days=1))
        )
        n_failed += land(
            validate(map_payloads_to_observations(daily_payloads), vocabulary),
            data_dir,
            target_dir,
            label_by_date[run_date],
        )
        after_each()
    return n_failed


def land_loader_payloads(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest the loader payloads as one batch and return the observation table."""
    target_dir = target_dir or create_shared_dir(spark, "land")
    ingest_single_batch(spark, data_dir, target_dir)
    return read_observations(spark, target_dir)


def catch_up_missed_runs(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest the days missed during an outage in date order and return the observation table.

    Merging day by day keeps `ingested_at` at a value's first delivery time. A single batch would use its last.
    """
    target_dir = target_dir or create_shared_dir(spark, "catch-up")
    ingest_daily_batches(spark, data_dir, target_dir)
    return read_observations(spark, data_dir, target_dir)


# Pipeline steps as standalone jobs


def map_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payload mapped to the observation table's schema."""
    payloads = spark.read.schema(LOADER_PAYLOADS).parquet(
        f"{data_dir}/loader_payloads.parquet"
    )
    return map_payloads_to_observations(payloads).select(
        "payload_id", *MARKET_METRICS.names
    )


def validate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid payloads, each with the first field that failed validation."""
    payloads = spark.read.schema(LOADER_PAYLOADS).parquet(
        f"{data_dir}/loader_payloads.parquet"
    )
    vocabulary = spark.read.schema(VOCABULARY).parquet(f"{data_dir}/vocabulary.parquet")
    return (
        validate(map_payloads_to_observations(payloads), vocabulary)
        .filter(F.col("failed_field").isNotNull())
        .select("payload_id", "series", "failed_field")
    )


def isolate_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation summary for each load. A load is accepted or rejected in full."""
    payloads = spark.read.schema(LOADER_PAYLOADS).parquet(
        f"{data_dir}/loader_payloads.parquet"
    )
    vocabulary = spark.read.schema(VOCABULARY).parquet(f"{data_dir}/vocabulary.parquet")
    return summarize_load_validation(
        validate(map_payloads_to_observations(payloads), vocabulary)
    )


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch that would be merged: the most recently fetched record per write key from valid loads."""
    payloads = spark.read.schema(LOADER_PAYLOADS).parquet(
        f"{data_dir}/loader_payloads.parquet"
    )
    vocabulary = spark.read.schema(VOCABULARY).parquet(f"{data_dir}/vocabulary.parquet")
    batch = deduplicate_valid_loads(
        validate(map_payloads_to_observations(payloads), vocabulary)
    )
    return batch.select("payload_id", *MARKET_METRICS.names, "n_occurrences")


def merge_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and return the action for each key: insert, update or no change. Nothing is written."""
    payloads = spark.read.schema(LOADER_PAYLOADS).parquet(
        f"{data_dir}/loader_payloads.parquet"
    )
    vocabulary = spark.read.schema(VOCABULARY).parquet(f"{data_dir}/vocabulary.parquet")
    existing = read_observations(spark, data_dir)

    # Skip parsing the raw records, since the merge never compares them.
    incoming = map_payloads_to_observations(payloads).withColumn(
        "payload", F.lit(None).cast("string")
    )
    batch = deduplicate_valid_loads(validate(incoming, vocabulary))

    # Existing rows older than the earliest payload cannot match, so prune them from the scan.
    (min_event_date,) = incoming.agg(F.min(utc_date(F.col("event_time")))).first()
    match_candidates = existing.filter(
        F.col("event_time") >= utc_midnight(F.lit(min_event_date).cast("date"))
    )
    return compute_change_set(match_candidates, batch).select(
        *WRITE_KEY,
        F.col("value").alias("new_value"),
        "matched_rows",
        "changed_rows",
        "action",
    )
