"""Streaming jobs that maintain tables from out-of-order, late and revised observations.

Each job processes all data available since its checkpoint and then stops, so it can be rerun as often as needed
with the same target. After every micro-batch, its table matches the batch job's output over all rows seen so far.
Late data is always accepted, so there are no watermarks, and replaying a micro-batch after a restart is idempotent.

The source is the live observation table: the delivered files plus any changes from subsequent loads (see `feed`).
Each stream has its own output table, which no batch job writes to.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.functions.expressions import finite_or_null, utc_date, utc_midnight
from tidegauge.operators.indicators import (
    ONCHAIN_MEASURES,
    btc_exchange_net_flow,
    build_indicators,
    build_indicator_inputs,
    add_signal_labels,
)
from tidegauge.operators.layers import SCORE_COLUMNS, union_signals
from tidegauge.operators.series import SERIES_KEY, get_latest_values
from tidegauge.plans.build import build_validated_layer_table
from tidegauge.rules import RULES
from tidegauge.schemas import EXCHANGE_FLOW_SIGNAL, ONCHAIN_LAYER
from tidegauge.sources.folders import (
    cleanup_scratch_on_success,
    allocate_version_dir,
    create_scratch_dir,
    create_shared_dir,
    get_table_paths,
    get_version_labels,
)
from tidegauge.sources.merge import (
    event_period,
    filter_paths_by_period,
    write_by_period,
)
from tidegauge.sources.observations import read_observations
from tidegauge.streaming.feed import (
    READING_COLUMNS,
    collect_backdated_periods,
    read_observation_stream,
    reload_backdated_readings,
    get_stream_output_paths,
)

# Lookback window for an exchange-flow streak, in calendar days.
STREAK_DAYS = 2

# Number of asset hash buckets in the on-chain stream. Must not change for an existing target.
ASSET_BUCKETS = 256


def stream_series_status(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Update and return `series_status`: the row count, last load time and latest reading of each series.

    The table is the stream's only state, and each version is labeled with the micro-batch that produced it. A
    late-arriving observation is counted but never replaces a newer one. Revisions do not increase the row count.
    A backdated revision can move the last load time earlier, so its series is reread from the observation table.
    """
    target_dir = target_dir or create_shared_dir(spark, "stream-series-status")
    status_dir = f"{target_dir}/series_status"
    observations, generation = read_observation_stream(
        spark, data_dir, target_dir, status_dir, files_per_batch
    )
    series_key = F.struct(*SERIES_KEY).alias("series")

    def to_status_rows(readings: DataFrame, n_rows: Column) -> DataFrame:
        latest_reading = F.struct(
            "event_time", "ingested_at", finite_or_null(F.col("value")).alias("value")
        )
        return readings.filter(F.col("metric").isNotNull()).select(
            *SERIES_KEY,
            n_rows.cast("long").alias("n_rows"),
            F.col("ingested_at").alias("last_loaded_at"),
            F.when(F.col("event_time").isNotNull(), latest_reading).alias("newest"),
        )

    schema = to_status_rows(observations, F.col("is_new")).schema

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        if (label := f"{generation}-{batch_id}") in get_version_labels(
            spark, status_dir
        ):
            return
        current_status = spark.read.schema(schema).parquet(
            *get_stream_output_paths(spark, status_dir, generation)
        )
        combined = current_status.unionByName(to_status_rows(batch_df, F.col("is_new")))
        if collect_backdated_periods(batch_df):
            revised_series = (
                batch_df.filter("is_backdated")
                .select(series_key, F.lit(True).alias("is_revised"))
                .distinct()
            )
            source_rows = to_status_rows(
                read_observations(spark, data_dir, target_dir), F.lit(0)
            ).select("*", series_key)
            reset_columns = {
                name: F.when(F.isnull("is_revised"), F.col(name))
                for name in ("last_loaded_at", "newest")
            }
            combined = (
                combined.select("*", series_key)
                .join(revised_series, "series", "left")
                .withColumns(reset_columns)
            )
            combined = combined.unionByName(source_rows.join(revised_series, "series"))
        (
            combined.groupBy(*SERIES_KEY)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                *[F.max(name).alias(name) for name in ("last_loaded_at", "newest")],
            )
            .withColumns(
                {
                    "newest_time": F.col("newest.event_time"),
                    "newest_value": F.col("newest.value"),
                }
            )
            .write.parquet(allocate_version_dir(spark, status_dir, label=label))
        )

    (
        observations.writeStream.foreachBatch(update_status)
        .option(
            "checkpointLocation", f"{target_dir}/checkpoints/series_board-{generation}"
        )
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    output_schema = StructType(
        [
            *schema[:-1],
            *StructType.fromDDL("newest_time timestamp, newest_value double"),
        ]
    )
    return spark.read.schema(output_schema).parquet(*get_table_paths(spark, status_dir))


def stream_exchange_flow_signal(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Update and return `exchange_flow_signal`, handling inflows and outflows that arrive separately.

    A reading affects only its own day and the streaks of the next two days. Each micro-batch therefore rescores
    only those days for the affected assets and rewrites only the periods that contain them.
    """
    target_dir = target_dir or create_shared_dir(spark, "stream-exchange-flow")
    readings_dir = f"{target_dir}/exchange_flow_readings"
    signal_dir = f"{target_dir}/exchange_flow_signal"
    observations, generation = read_observation_stream(
        spark, data_dir, target_dir, signal_dir, files_per_batch
    )
    rule = RULES["btc_exchange_net_flow"]
    # Struct fields compare null-safely, so this join key also matches global market rows (null asset).
    asset_day = F.struct("asset", utc_date(F.col("event_time")).alias("day")).alias(
        "asset_day"
    )

    @cleanup_scratch_on_success()
    def update_signal(batch_df: DataFrame, batch_id: int) -> None:
        latest_readings = get_latest_values(batch_df)
        if backdated_periods := collect_backdated_periods(batch_df):
            # Superseded readings would win deduplication over backdated revisions, so rewrite their periods.
            existing_paths = filter_paths_by_period(
                get_stream_output_paths(spark, readings_dir, generation),
                backdated_periods,
            )
            combined = (
                spark.read.schema(latest_readings.schema)
                .parquet(*existing_paths)
                .unionByName(latest_readings)
            )
            latest_readings = get_latest_values(
                reload_backdated_readings(
                    combined, batch_df, backdated_periods, data_dir, target_dir
                )
            )
        write_by_period(
            latest_readings,
            allocate_version_dir(
                spark, readings_dir, "append", generation, replaces=backdated_periods
            ),
        )

        # Find the days to rescore, plus the preceding days needed for the streak lookback.
        required_days = (
            batch_df.select(asset_day)
            .distinct()
            .select(
                "asset_day.*",
                F.explode(F.sequence(F.lit(-STREAK_DAYS), F.lit(STREAK_DAYS))).alias(
                    "offset"
                ),
            )
            .withColumn("event_time", utc_midnight(F.date_add("day", "offset")))
            .groupBy(asset_day, event_period().alias("period"))
            .agg(F.bool_or(F.col("offset") >= 0).alias("is_affected"))
        )
        days_dir = create_scratch_dir(spark, "affected-days")
        required_days.write.parquet(days_dir)
        required_days = spark.read.schema(required_days.schema).parquet(days_dir)
        is_period_affected = dict(
            required_days.groupBy("period").agg(F.bool_or("is_affected")).collect()
        )
        affected_days = required_days.filter(F.col("is_affected"))

        reading_paths = filter_paths_by_period(
            get_stream_output_paths(spark, readings_dir, generation), is_period_affected
        )
        readings = spark.read.schema(latest_readings.schema).parquet(*reading_paths)
        required_readings = readings.select("*", asset_day).join(
            required_days, "asset_day", "left_semi"
        )
        (flow_inputs,) = build_indicator_inputs(
            required_readings, ["btc_exchange_net_flow"]
        )
        scored = add_signal_labels(btc_exchange_net_flow(flow_inputs), rule)
        updated_signals = scored.select(*EXCHANGE_FLOW_SIGNAL.names, asset_day).join(
            affected_days, "asset_day", "left_semi"
        )

        # A patch overwrites whole periods, so it must include their unaffected rows too.
        affected_periods = [
            period for period, is_affected in is_period_affected.items() if is_affected
        ]
        signal_paths = get_stream_output_paths(spark, signal_dir, generation)
        existing_signals = spark.read.schema(EXCHANGE_FLOW_SIGNAL).parquet(
            *filter_paths_by_period(signal_paths, affected_periods)
        )
        unaffected_signals = existing_signals.select("*", asset_day).join(
            affected_days, "asset_day", "left_anti"
        )
        patch = updated_signals.unionByName(unaffected_signals).drop("asset_day")
        version_dir = allocate_version_dir(
            spark,
            signal_dir,
            "append" if signal_paths else "full",
            generation,
            replaces=affected_periods,
        )
        write_by_period(patch, version_dir, sort_by=["asset", "event_time"])

    (
        observations.filter(
            F.col("metric").isin(*rule.inputs.values())
            & F.col("event_time").isNotNull()
        )
        .writeStream.foreachBatch(update_signal)
        .option(
            "checkpointLocation",
            f"{target_dir}/checkpoints/exchange_flow_signal-{generation}",
        )
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(EXCHANGE_FLOW_SIGNAL).parquet(
        *get_table_paths(spark, signal_dir)
    )


def stream_onchain_layer(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Update `live_onchain_layer`, which shares the on-chain table's schema, and return its scores.

    A single historical market value changes the deviation for all later days and can shift the calendar's start
    date, so each micro-batch rebuilds the affected assets from their full history. The readings (deduplicated per
    timestamp) and the output table are both bucketed by asset, and only the affected buckets are read and rewritten.
    """
    target_dir = target_dir or create_shared_dir(spark, "stream-onchain")
    readings_dir = f"{target_dir}/onchain_readings"
    layer_dir = f"{target_dir}/live_onchain_layer"
    observations, generation = read_observation_stream(
        spark, data_dir, target_dir, layer_dir, files_per_batch
    )
    metrics = sorted(
        {metric for name in ONCHAIN_MEASURES for metric in RULES[name].inputs.values()}
    )
    bucket_expr = F.pmod(F.xxhash64("asset"), F.lit(ASSET_BUCKETS))

    def rewrite_buckets(
        table_dir: str,
        schema: StructType,
        buckets: set[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        paths = get_stream_output_paths(spark, table_dir, generation)
        partition_suffixes = tuple(
            f"/asset_bucket={bucket_id}" for bucket_id in buckets
        )
        output_df = transform(
            spark.read.schema(schema).parquet(
                *[path for path in paths if path.endswith(partition_suffixes)]
            )
        )
        version_dir = allocate_version_dir(
            spark,
            table_dir,
            "append" if paths else "full",
            generation,
            replaces=buckets,
        )
        (
            output_df.withColumn("asset_bucket", bucket_expr)
            .hint("rebalance", "asset_bucket")
            .sortWithinPartitions("asset_bucket", *schema.names[:3])
            .write.partitionBy("asset_bucket")
            .parquet(version_dir, mode="append")
        )
        return spark.read.schema(schema).parquet(version_dir)

    @cleanup_scratch_on_success()
    def update_layer(batch_df: DataFrame, batch_id: int) -> None:
        affected_assets_dir = create_scratch_dir(spark, "touched-assets")
        batch_df.select(
            F.col("asset").alias("touched"), bucket_expr.alias("bucket")
        ).distinct().write.parquet(affected_assets_dir)
        affected_assets = spark.read.parquet(affected_assets_dir)
        buckets = {
            bucket_id
            for (bucket_id,) in affected_assets.select("bucket").distinct().collect()
        }
        join_condition = F.col("asset").eqNullSafe(F.col("touched"))

        def upsert_readings(existing_readings: DataFrame) -> DataFrame:
            combined = existing_readings.unionByName(batch_df.select(READING_COLUMNS))
            return get_latest_values(
                reload_backdated_readings(
                    combined,
                    batch_df,
                    collect_backdated_periods(batch_df),
                    data_dir,
                    target_dir,
                )
            )

        readings = rewrite_buckets(
            readings_dir,
            batch_df.select(READING_COLUMNS).schema,
            buckets,
            upsert_readings,
        )
        indicators = build_indicators(
            readings.join(affected_assets, join_condition, "left_semi"),
            list(ONCHAIN_MEASURES),
        )
        rebuilt_rows = build_validated_layer_table("onchain", union_signals(indicators))
        rewrite_buckets(
            layer_dir,
            ONCHAIN_LAYER,
            buckets,
            lambda df: df.join(affected_assets, join_condition, "left_anti").union(
                rebuilt_rows
            ),
        )

    (
        observations.filter(
            F.col("metric").isin(metrics) & F.col("event_time").isNotNull()
        )
        .writeStream.foreachBatch(update_layer)
        .option(
            "checkpointLocation", f"{target_dir}/checkpoints/onchain_layer-{generation}"
        )
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    layer_df = spark.read.schema(ONCHAIN_LAYER).parquet(
        *get_table_paths(spark, layer_dir)
    )
    return layer_df.select("asset", "signal_date", *SCORE_COLUMNS)
