"""Streaming ingestion from landing directories.

Each job processes everything that has arrived since its checkpoint and then stops, so it can be rerun as often
as needed with the same target. There are no watermarks, because updates must be applied regardless of their
event time. Spark may replay an interrupted micro-batch, so every write below is either idempotent or
labeled with the batch ID and skipped if that label is already committed.

Source paths are wrapped in braces, making them glob patterns that match either a single file or a directory.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.plans.refresh import (
    LoadWindow,
    delivered_rows,
    grade_deliveries,
    response_deliveries,
    series_settings,
)
from tidegauge.schemas import MARKET_METRICS, METRIC_LINES, PROVIDER_RESPONSES
from tidegauge.sources.folders import (
    cleanup_scratch_on_success,
    get_completed_load_labels,
    allocate_version_dir,
    create_scratch_dir,
    create_shared_dir,
    get_table_paths,
    get_version_labels,
)
from tidegauge.sources.json_lines import build_file_report, parse_lines
from tidegauge.sources.merge import (
    COMPARED,
    event_period,
    deduplicate_by_write_key,
    filter_paths_by_period,
    collect_periods,
    restore_keys,
    upsert,
    write_by_period,
    write_key,
)
from tidegauge.sources.observations import read_observations


def stream_refresh_responses(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Upsert provider responses into the observation table as they arrive, and return the table.

    Each response is treated as an independent load, and failures are recorded in `failed_responses`. Delivery
    history is kept in `delivered`, so a late-arriving older fetch cannot overwrite a newer one.

    Change detection ignores stored nulls, so a delivery that fills one could let a later delivery update a row that
    it would otherwise leave unchanged. The original rows for such keys are therefore saved in `incomplete_rows`, and
    every delivery is applied to those originals. This makes the resulting values independent of batch boundaries.
    """
    target_dir = target_dir or create_shared_dir(spark, "stream-refresh")
    failed_dir = f"{target_dir}/failed_responses"
    delivered_dir = f"{target_dir}/delivered"
    incomplete_dir = f"{target_dir}/incomplete_rows"
    tie_breakers = ["delivery_id", "pos"]

    def restore_or_snapshot_incomplete_rows(
        keys: DataFrame, periods: list[int], label: str
    ) -> None:
        snapshot = spark.read.schema(MARKET_METRICS).parquet(
            *get_table_paths(spark, incomplete_dir)
        )
        snapshot_keys = snapshot.select(write_key())
        redelivered_keys = keys.join(snapshot_keys, "write_key", "left_semi")
        if not redelivered_keys.isEmpty():
            restore_keys(
                redelivered_keys, snapshot, data_dir, target_dir, f"before-{label}"
            )

        # The source files are not partitioned by period, so other periods must be filtered out explicitly.
        stored = read_observations(spark, data_dir, target_dir, periods).filter(
            event_period().isin(periods)
        )
        stored = stored.select("*", write_key())
        incomplete_rows = stored.filter(
            reduce(or_, [F.col(name).isNull() for name in COMPARED])
        )
        new_keys = keys.join(incomplete_rows, "write_key", "left_semi").join(
            snapshot_keys, "write_key", "left_anti"
        )
        # Materialize these few keys so Spark knows their size and can broadcast them instead of shuffling the wide rows.
        keys_dir = create_scratch_dir(spark, "incomplete-keys")
        new_keys.write.parquet(keys_dir)
        new_keys = spark.read.schema(new_keys.schema).parquet(keys_dir)
        if not new_keys.isEmpty():
            original_rows = stored.join(new_keys, "write_key", "left_semi").drop(
                "write_key"
            )
            original_rows.write.parquet(
                allocate_version_dir(spark, incomplete_dir, "append", label)
            )

    @cleanup_scratch_on_success()
    def upsert_batch(responses: DataFrame, batch_id: int) -> None:
        label = f"responses-{batch_id}"
        # Reload the settings for every batch to pick up newly added series.
        settings = series_settings(responses.sparkSession, data_dir)
        deliveries = grade_deliveries(
            response_deliveries(responses, settings), LoadWindow()
        )
        decoded_dir = create_scratch_dir(spark, "decoded-deliveries")
        deliveries.write.parquet(decoded_dir)
        deliveries = spark.read.schema(deliveries.schema).parquet(decoded_dir)

        if label not in get_version_labels(spark, failed_dir):
            failed = deliveries.filter(F.col("status") != "ok")
            failed = failed.select(
                F.col("delivery_id").alias("response_id"),
                "series",
                "fetched_at",
                "status",
            )
            failed.write.parquet(
                allocate_version_dir(spark, failed_dir, "append", label)
            )

        incoming = deduplicate_by_write_key(
            delivered_rows(deliveries.filter(F.col("status") == "ok")), tie_breakers
        )
        history_paths = get_table_paths(spark, delivered_dir)
        incoming_dir = allocate_version_dir(spark, delivered_dir, "append", label)
        write_by_period(incoming, incoming_dir)
        incoming = (
            spark.read.schema(incoming.schema)
            .parquet(incoming_dir)
            .drop("event_period")
        )
        keys = incoming.select(write_key())
        periods = collect_periods(incoming)
        restore_or_snapshot_incomplete_rows(keys, periods, label)

        # For each incoming key, upsert the latest row across this batch and all previous deliveries.
        batch = incoming
        if pruned_paths := filter_paths_by_period(history_paths, periods):
            history = spark.read.schema(incoming.schema).parquet(*pruned_paths)
            matched_history = (
                history.select("*", write_key())
                .join(keys, "write_key", "left_semi")
                .drop("write_key")
            )
            batch = deduplicate_by_write_key(
                matched_history.unionByName(incoming), tie_breakers
            )
        upsert(batch, data_dir, target_dir, label)

    (
        spark.readStream.schema(PROVIDER_RESPONSES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{provider_responses.parquet}}")
        .writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{target_dir}/checkpoints/refresh_responses")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_observations(spark, data_dir, target_dir)


def stream_load_json_lines(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Append each valid JSON Lines file to the observation table exactly once, and return the report for all files.

    Input is read from `files_dir` if given, otherwise from the `metric_lines` landing table, where all lines of a
    file must arrive together. The report, `streamed_files`, also records rejected files.
    """
    target_dir = target_dir or create_shared_dir(spark, "stream-json-lines")
    table_dir = f"{target_dir}/market_metrics"
    report_dir = f"{target_dir}/streamed_files"
    if files_dir:
        raw_lines = spark.readStream.text(files_dir, recursiveFileLookup=True)
        lines = raw_lines.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("value").alias("line_text"),
        )
    else:
        lines = spark.readStream.schema(METRIC_LINES).parquet(
            f"{data_dir}/{{metric_lines.parquet}}"
        )
    parsed_lines = parse_lines(lines)
    report_schema = build_file_report(parsed_lines).schema

    @cleanup_scratch_on_success()
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"lines-{batch_id}"
        batch.persist()
        try:
            # Materialize the report so Spark knows its size and the join below can split a very large file across tasks.
            batch_report_dir = create_scratch_dir(spark, "file-report")
            build_file_report(batch).write.parquet(batch_report_dir)
            report = spark.read.schema(report_schema).parquet(batch_report_dir)
            if label not in get_version_labels(spark, report_dir):
                report.write.parquet(
                    allocate_version_dir(spark, report_dir, "append", label)
                )
            if label not in get_completed_load_labels(spark, target_dir):
                rows = batch.filter(F.col("is_good")).join(
                    report.filter(F.col("n_bad") > 0), "file_name", "left_anti"
                )
                write_by_period(
                    rows.select(*MARKET_METRICS.names),
                    allocate_version_dir(spark, table_dir, "append", label),
                )
        finally:
            batch.unpersist()

    (
        parsed_lines.writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", f"{target_dir}/checkpoints/load_json_lines")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(report_schema).parquet(*get_table_paths(spark, report_dir))
