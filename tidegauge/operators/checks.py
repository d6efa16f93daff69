"""Data quality checks for the observation table and the models built from it.

Each check returns its violating rows, so an empty result means it passes. Checks are written as functions of
DataFrames so that `run_data_tests` can run them all against a single build of the models. Each one is followed
by the job that runs it standalone. Row-level model assertions are in `tidegauge.operators.laws`.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.expressions import (
    SECONDS_PER_DAY,
    finite_or_null,
    score_to_signal,
)
from tidegauge.functions.partitioning import (
    ROWS_PER_TASK,
    split_skewed_keys,
    repartition_by_keys,
)
from tidegauge.functions.windows import assign_overlapping_chunks
from tidegauge.operators import laws
from tidegauge.operators.indicators import pivot_metrics, build_indicators
from tidegauge.operators.layers import union_signals
from tidegauge.rules import FRESHNESS_GROUPS, LAYER_BY_INDICATOR, LAYERS
from tidegauge.schemas import (
    CONTROLLED_LABELS,
    REFERENCE_POINTS,
    SERIES_CATALOG,
    VOCABULARY,
)
from tidegauge.sources.folders import (
    allocate_version_dir,
    create_scratch_dir,
    create_shared_dir,
)
from tidegauge.sources.observations import read_observations

log = logging.getLogger(__name__)

# The current time is always a parameter so that reports are reproducible. The CLI passes the actual time.
DEFAULT_NOW = datetime(2026, 2, 19, tzinfo=timezone.utc)

# Row number from which each indicator has a full window and must have a non-null signal.
SIGNAL_DUE_FROM_ROW = {
    "fed_balance_sheet": 2,
    "china_m2": 132,
    "eurozone_m3": 192,
    "nasdaq_tech_risk": 200,
    "usa_m2": 252,
}

MAX_CARRIED_ROWS = 5


# Observation checks


def missing_required_columns(observations: DataFrame) -> DataFrame:
    """Return one row per observation and missing required column. NaN and infinite values count as missing."""
    required = {
        "metric": F.col("metric"),
        "event_time": F.col("event_time"),
        "value": finite_or_null(F.col("value")),
    }
    missing_columns = F.array(
        *[F.when(column.isNull(), name) for name, column in required.items()]
    )
    return observations.select(
        F.explode(missing_columns).alias("column_name"),
        "source",
        "asset",
        "metric",
        "event_time",
        "ingested_at",
    ).filter(F.col("column_name").isNotNull())


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored observations with a missing metric, event time or value."""
    observations = read_observations(spark, data_dir)
    return missing_required_columns(observations)


def repeated_instants(observations: DataFrame) -> DataFrame:
    """Return duplicate (asset, metric, event_time) keys. Multiple distinct values indicate conflicting versions.

    Rows with the same key are colocated in a task of bounded size and compared only if their key hash repeats.
    Skewed keys that are too large for one task use distinct counts, which add a shuffle to distribute their rows.
    """
    key_cols = ["asset", "metric", "event_time"]
    # Adding zero normalizes -0.0 to 0.0; collect_set would otherwise treat them as distinct.
    value = (finite_or_null(F.col("value")) + 0.0).alias("value")
    hashed = observations.select(
        *key_cols, "source", value, F.xxhash64(*key_cols).alias("key_hash")
    )
    non_skewed, skewed = split_skewed_keys(hashed, ["key_hash"], ROWS_PER_TASK)

    def find_duplicates(
        df: DataFrame, n_distinct: Callable[[str], Column]
    ) -> DataFrame:
        counts = df.groupBy("key_hash", *key_cols).agg(
            F.count("*").alias("n_rows"),
            n_distinct("source").alias("n_sources"),
            n_distinct("value").alias("n_values"),
        )
        return counts.filter(F.col("n_rows") > 1).drop("key_hash")

    has_duplicate_hash = F.count("*").over(Window.partitionBy("key_hash")) > 1
    candidates = non_skewed.withColumn("is_suspect", has_duplicate_hash).filter(
        F.col("is_suspect")
    )
    duplicates = find_duplicates(
        candidates, lambda name: F.size(F.collect_set(name)).cast("long")
    )
    return (
        duplicates
        if skewed is None
        else duplicates.unionByName(find_duplicates(skewed, F.count_distinct))
    )


def check_duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observation keys with multiple stored versions, which the models have to deduplicate."""
    observations = read_observations(spark, data_dir)
    return repeated_instants(observations)


def find_unknown_labels(observations: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return labels missing from the vocabulary, with their row counts and first and last ingestion times."""
    # Label combinations have low cardinality, so aggregating first leaves few rows to unpivot.
    label_counts = observations.groupBy(*CONTROLLED_LABELS).agg(
        F.count("*").alias("n_rows"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    return (
        label_counts.unpivot(
            ["n_rows", "first", "last"], CONTROLLED_LABELS, "field_name", "term"
        )
        .filter(F.col("term").isNotNull())
        .join(vocabulary, ["field_name", "term"], "left_anti")
        .groupBy("field_name", "term")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels in the stored observations that are not in the controlled vocabulary."""
    observations = read_observations(spark, data_dir)
    vocabulary = spark.read.schema(VOCABULARY).parquet(f"{data_dir}/vocabulary.parquet")
    return find_unknown_labels(observations, vocabulary)


def out_of_range_values(observations: DataFrame) -> DataFrame:
    """Return observations, including superseded ones, whose finite value is out of range for their metric."""
    metric, value = F.col("metric"), F.col("value")
    is_out_of_range = (
        (
            metric.isin("btc_sopr", "btc_rhodl_ratio", "btc_mvrv", "btc_market_cap")
            & (value <= 0)
        )
        | (metric.isin("btc_exchange_inflow", "btc_exchange_outflow") & (value < 0))
        | ((metric == "btc_nupl") & (value >= 1))
    )
    return observations.filter(
        is_out_of_range & finite_or_null(value).isNotNull()
    ).select("source", "asset", "metric", "event_time", "value", "ingested_at")


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values outside the valid range for their metric."""
    observations = read_observations(spark, data_dir)
    return out_of_range_values(observations)


# Freshness checks


def get_latest_loads(
    observations: DataFrame, now: datetime, group_cols: Sequence[str]
) -> DataFrame:
    """Return the latest load time, its age and the thresholds for each freshness group, split by `group_cols`."""
    feeds = observations.groupBy("asset", "metric", "timeframe", "source").agg(
        F.max("ingested_at").alias("loaded_at")
    )
    freshness_groups = [
        F.struct(
            F.col(group.column).isin(*group.terms).alias("is_member"),
            F.lit(group.name).alias("block"),
            F.lit(group.warn_after_days).alias("warn_after_days"),
            F.lit(group.error_after_days).alias("error_after_days"),
        )
        for group in FRESHNESS_GROUPS
    ]
    age_micros = F.unix_micros(F.lit(now)) - F.unix_micros("last_loaded_at")
    return (
        feeds.select(*group_cols, "loaded_at", F.inline(F.array(*freshness_groups)))
        .filter(F.col("is_member"))
        .groupBy(*group_cols, "block", "warn_after_days", "error_after_days")
        .agg(F.max("loaded_at").alias("last_loaded_at"))
        .withColumn("age_seconds", F.call_function("div", age_micros, F.lit(1_000_000)))
    )


def grade_freshness(observations: DataFrame, now: datetime) -> DataFrame:
    """Return pass, warn or error per asset and freshness group by comparing its load age with its thresholds."""
    age = F.col("age_seconds")
    status = (
        F.when(age > F.col("error_after_days") * SECONDS_PER_DAY, "error")
        .when(age > F.col("warn_after_days") * SECONDS_PER_DAY, "warn")
        .otherwise("pass")
    )
    return get_latest_loads(observations, now, ["asset"]).select(
        "asset", "block", "last_loaded_at", "age_seconds", status.alias("status")
    )


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Report the freshness status of each group of feeds based on the time since its latest load."""
    observations = read_observations(spark, data_dir)
    return grade_freshness(observations, now)


def stale_metrics(observations: DataFrame, now: datetime) -> DataFrame:
    """Return metrics whose latest load is older than their freshness group's error threshold."""
    age_days = F.col("age_seconds").cast("decimal(20, 0)") / SECONDS_PER_DAY
    return (
        get_latest_loads(observations, now, ["asset", "metric"])
        .filter(F.col("age_seconds") > F.col("error_after_days") * SECONDS_PER_DAY)
        .withColumn("days_since_last_load", age_days.cast("decimal(10, 1)"))
        .select(
            "asset",
            "block",
            "metric",
            "last_loaded_at",
            "error_after_days",
            "days_since_last_load",
        )
    )


def check_stale_metrics(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Find metrics that stopped loading, even if other metrics keep their freshness group passing."""
    observations = read_observations(spark, data_dir)
    return stale_metrics(observations, now)


def unmonitored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog series that no freshness check covers because they never loaded or have no freshness group."""
    observations = read_observations(spark, data_dir)
    catalog = spark.read.schema(SERIES_CATALOG).parquet(
        f"{data_dir}/series_catalog.parquet"
    )

    in_any_group = F.greatest(
        *[F.col(group.column).isin(*group.terms) for group in FRESHNESS_GROUPS]
    )
    stored = observations.groupBy(
        F.col("asset").alias("stored_asset"), F.col("metric").alias("stored_metric")
    ).agg(
        F.max("ingested_at").alias("last_loaded_at"),
        F.bool_or(in_any_group).alias("is_watched"),
    )
    catalog_series = catalog.select(
        "series",
        F.nullif("asset_code", F.lit("")).alias("asset"),
        F.coalesce(F.nullif("metric_code", F.lit("")), "series").alias("metric"),
    )
    join_condition = F.col("asset").eqNullSafe(F.col("stored_asset")) & (
        F.col("metric") == F.col("stored_metric")
    )
    reason = F.when(F.col("stored_metric").isNull(), "never_loaded").otherwise(
        "unwatched"
    )
    return (
        catalog_series.join(stored, join_condition, "left")
        .filter(~F.col("is_watched").eqNullSafe(True))
        .select("series", "asset", "metric", reason.alias("reason"), "last_loaded_at")
    )


# Model checks


def duplicate_indicator_days(signals: DataFrame) -> DataFrame:
    """Return days with multiple rows for an asset and indicator. The layers use only the latest row."""
    return (
        repartition_by_keys(signals, ["asset", "event_date"])
        .groupBy("asset", "indicator", "event_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.size(F.collect_set("signal")).cast("long").alias("n_signals"),
        )
        .filter(F.col("n_rows") > 1)
    )


def check_stack_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that violate the grain of one row per asset, indicator and day."""
    observations = read_observations(spark, data_dir)
    return duplicate_indicator_days(union_signals(build_indicators(observations)))


def overdue_signals(signals: DataFrame) -> DataFrame:
    """Return rows with a null signal after the warm-up period, for example following a missing value or month.

    The input includes `position`, so row numbers are derived from the offset to the series' first position.
    """
    series_key = F.struct("indicator", "asset").alias("series")
    filtered = signals.filter(F.col("indicator").isin(*SIGNAL_DUE_FROM_ROW)).select(
        "*", series_key
    )
    warmup_lengths = F.map_from_arrays(
        F.lit(list(SIGNAL_DUE_FROM_ROW)), F.lit(list(SIGNAL_DUE_FROM_ROW.values()))
    )
    # Replicate the first position for every chunk of a series so that long series do not skew the join.
    chunked = assign_overlapping_chunks(filtered)
    join_keys = ["series", "chunk"]
    n_rows = filtered.count()
    first_positions = (
        chunked.groupBy(*join_keys)
        .agg(F.min("position").alias("first_position"))
        .withColumn(
            "first_position", F.min("first_position").over(Window.partitionBy("series"))
        )
    )
    return (
        repartition_by_keys(chunked.filter(F.col("signal").isNull()), join_keys, n_rows)
        .join(repartition_by_keys(first_positions, join_keys, n_rows), join_keys)
        .withColumn("row_position", F.col("position") - F.col("first_position") + 1)
        .filter(F.col("row_position") >= warmup_lengths[F.col("indicator")])
        .select("asset", "indicator", "event_time", "row_position")
    )


def check_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicator rows that have a null signal even though their window should be full."""
    observations = read_observations(spark, data_dir)
    indicators = build_indicators(observations, list(SIGNAL_DUE_FROM_ROW))
    return overdue_signals(union_signals(indicators, carried=["position"]))


def stale_yield_legs(yield_curve: DataFrame) -> DataFrame:
    """Return assets where either yield curve leg ends in more than `MAX_CARRIED_ROWS` forward-filled rows."""

    def count_trailing_imputed_rows(leg: str) -> Column:
        last_observed_position = F.max(
            F.when(~F.col(f"is_{leg}_imputed"), F.col("position"))
        )
        return F.coalesce(F.max("position") - last_observed_position, F.count("*"))

    return (
        yield_curve.groupBy("asset")
        .agg(
            count_trailing_imputed_rows("dgs2").alias("dgs2_trailing_rows"),
            count_trailing_imputed_rows("dgs10").alias("dgs10_trailing_rows"),
        )
        .filter(
            F.greatest("dgs2_trailing_rows", "dgs10_trailing_rows") > MAX_CARRIED_ROWS
        )
    )


def check_trailing_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale yield feeds. Legs are forward-filled indefinitely, so the indicator itself never expires."""
    observations = read_observations(spark, data_dir)
    return stale_yield_legs(
        build_indicators(observations, ["yield_curve"])["yield_curve"]
    )


def find_missing_indicators(indicator_rows: DataFrame) -> DataFrame:
    """Return each asset's missing indicators, considering only layers where it has at least one indicator."""
    expected_by_layer = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.lit([member.indicator for member in members]).alias("expected"),
        )
        for layer, members in LAYERS.items()
    ]
    # Aggregate one flag per asset and indicator. Collecting the names would make each task sort all its input rows.
    present = F.array(
        *[
            F.when(F.bool_or(F.col("indicator") == name), name)
            for name in LAYER_BY_INDICATOR
        ]
    )
    return (
        indicator_rows.groupBy("asset")
        .agg(F.array_compact(present).alias("present"))
        .select("asset", "present", F.inline(F.array(*expected_by_layer)))
        .filter(F.arrays_overlap("expected", "present"))
        .select(
            "asset",
            "layer",
            F.explode(F.array_except("expected", "present")).alias("indicator"),
        )
    )


def check_layer_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators missing from a layer's total weight, which silently inflates its coverage."""
    observations = read_observations(spark, data_dir)
    # An indicator has one row per input row, so scoring can be skipped.
    return find_missing_indicators(
        pivot_metrics(observations, list(LAYER_BY_INDICATOR))
    )


def find_reference_mismatches(signals: DataFrame, points: DataFrame) -> DataFrame:
    """Return analyst reference points that differ from the indicator's latest row that day or have no matching row."""
    # Struct keys match even when both assets are null. A null-safe join would reshuffle the repartitioned rows.
    join_key = F.struct("asset", "indicator", "event_date").alias("day_key")
    n_rows = signals.count() + points.count()
    partitioned = repartition_by_keys(
        signals.select(join_key, "event_time", "normalized_value"), ["day_key"], n_rows
    )
    latest_scores = partitioned.groupBy("day_key").agg(
        F.max_by("normalized_value", "event_time").alias("actual_normalized_value"),
        F.lit(True).alias("has_row"),
    )
    expected = points.withColumn("indicator", F.col("indicator_name")).select(
        "*", join_key
    )
    signals_match = F.col("actual_signal").eqNullSafe(F.col("expected_signal"))
    scores_match = F.col("actual_normalized_value").eqNullSafe(
        F.col("expected_normalized_value")
    )
    return (
        repartition_by_keys(expected, ["day_key"], n_rows)
        .join(latest_scores, "day_key", "left")
        .withColumn("actual_signal", score_to_signal(F.col("actual_normalized_value")))
        .filter(~(signals_match & scores_match))
        .select(
            "point_id",
            "asset",
            "indicator_name",
            "event_date",
            "expected_signal",
            "actual_signal",
            "expected_normalized_value",
            "actual_normalized_value",
            F.when(F.col("has_row"), "mismatch").otherwise("no_row").alias("problem"),
        )
    )


def check_reference_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the indicators and analyst reference points at known market tops and bottoms."""
    observations = read_observations(spark, data_dir)
    points = spark.read.schema(REFERENCE_POINTS).parquet(
        f"{data_dir}/reference_points.parquet"
    )
    referenced = (
        points.select("indicator_name")
        .filter(F.col("indicator_name").isin(*LAYER_BY_INDICATOR))
        .distinct()
    )
    indicator_names = sorted(
        row.indicator_name for row in referenced.collect()
    ) or list(LAYER_BY_INDICATOR)
    return find_reference_mismatches(
        union_signals(build_indicators(observations, indicator_names)), points
    )


# Test runner

OBSERVATION_CHECKS = [
    "check_required_columns",
    "check_duplicate_observations",
    "check_accepted_values",
    "check_value_ranges",
    "check_stale_metrics",
]
MODEL_CHECKS = [
    "check_trailing_imputation",
    "check_stack_grain",
    "check_warmup",
    "check_layer_complete",
    "check_reference_points",
    "check_model_invariants",
]
# These mainly test model logic rather than data, so their results go to a separate table.
LAW_CHECKS = ["check_indicator_formulas", "check_output_domains", "check_model_columns"]

# A late feed or a reference point mismatch should be reported without failing the daily run.
WARN_ONLY = {"check_stale_metrics", "check_reference_points"}


def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    only: Sequence[str] = (),
    now: datetime = DEFAULT_NOW,
    indicators: Mapping[str, DataFrame] | None = None,
    layers: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run all checks, or those in `only`, concurrently and report each as pass, warn or fail.

    Each check's violations are written to `violations/<check>` under `target_dir`; only the count is collected to
    the driver. A check that raises an exception fails with a null count and does not stop the others. Pass the
    `indicators` and published `layers` from a completed build to test them without recomputing them.

    Returns the data check results. Results for `LAW_CHECKS` are written to `model_tests`, and each of those checks
    also writes tested and failed row counts per asset, indicator and assertion to a table named after the check.
    """
    selected_checks = (
        list(dict.fromkeys(only)) or OBSERVATION_CHECKS + MODEL_CHECKS + LAW_CHECKS
    )
    if unknown_checks := set(selected_checks).difference(
        OBSERVATION_CHECKS, MODEL_CHECKS, LAW_CHECKS
    ):
        raise ValueError(f"No such check: {', '.join(sorted(unknown_checks))}")
    target_dir = target_dir or create_shared_dir(spark, "data-tests")
    observations = read_observations(spark, data_dir, target_dir)
    vocabulary = spark.read.schema(VOCABULARY).parquet(f"{data_dir}/vocabulary.parquet")
    points = spark.read.schema(REFERENCE_POINTS).parquet(
        f"{data_dir}/reference_points.parquet"
    )
    models_dir = create_scratch_dir(spark, "models")

    def build_model_rows() -> DataFrame:
        laws.model_rows(indicators or build_indicators(observations)).write.parquet(
            f"{models_dir}/rows"
        )
        return spark.read.parquet(f"{models_dir}/rows")

    def build_layer_days() -> DataFrame:
        if layers:
            return laws.stack_layers(layers)
        laws.layer_days(rows.result()).write.parquet(f"{models_dir}/days")
        return spark.read.parquet(f"{models_dir}/days")

    # Observation checks start immediately. Model checks block until the shared build finishes.
    violation_builders = {
        "check_required_columns": lambda: missing_required_columns(observations),
        "check_duplicate_observations": lambda: repeated_instants(observations),
        "check_accepted_values": lambda: find_unknown_labels(observations, vocabulary),
        "check_value_ranges": lambda: out_of_range_values(observations),
        "check_stale_metrics": lambda: stale_metrics(observations, now),
        "check_trailing_imputation": lambda: stale_yield_legs(
            rows.result().filter(F.col("indicator") == "yield_curve")
        ),
        "check_stack_grain": lambda: duplicate_indicator_days(rows.result()),
        "check_warmup": lambda: overdue_signals(rows.result()),
        "check_layer_complete": lambda: find_missing_indicators(rows.result()),
        "check_reference_points": lambda: find_reference_mismatches(
            rows.result(), points
        ),
    }
    assertion_builders = {
        "check_model_invariants": lambda: laws.invariant_verdicts(
            rows.result(), days.result()
        ),
        "check_indicator_formulas": lambda: laws.formula_verdicts(rows.result()),
        "check_output_domains": lambda: laws.domain_verdicts(
            rows.result(), days.result()
        ),
        "check_model_columns": lambda: laws.column_verdicts(
            rows.result(), days.result()
        ),
    }

    def run_assertions(name: str) -> DataFrame:
        assertion_results = assertion_builders[name]()
        failures = assertion_results.filter(~F.col("holds")).drop("holds")
        if name in LAW_CHECKS:
            report = laws.count_verdicts(assertion_results, ["asset", "indicator"])
            report_dir = allocate_version_dir(spark, f"{target_dir}/{name}")
            report.write.parquet(report_dir)
            if (
                spark.read.schema(report.schema)
                .parquet(report_dir)
                .filter(F.col("rows_failed") > 0)
                .isEmpty()
            ):
                return failures.filter(F.lit(False))
        return failures

    def run_check(name: str) -> tuple[str, str, int | None, str]:
        severity = "warn" if name in WARN_ONLY else "error"
        try:
            violations = (
                run_assertions(name)
                if name in assertion_builders
                else violation_builders[name]()
            )
            violations_dir = allocate_version_dir(
                spark, f"{target_dir}/violations/{name}"
            )
            violations.write.parquet(violations_dir)
            n_violations = (
                spark.read.schema(violations.schema).parquet(violations_dir).count()
            )
        except Exception:
            log.exception("%s could not run", name)
            return name, severity, None, "fail"
        if n_violations == 0:
            return name, severity, 0, "pass"
        log.warning(
            "%s found %d violations. They are listed in %s",
            name,
            n_violations,
            violations_dir,
        )
        return name, severity, n_violations, "warn" if name in WARN_ONLY else "fail"

    with ThreadPoolExecutor(max_workers=len(selected_checks) + 2) as pool:
        if set(selected_checks) - set(OBSERVATION_CHECKS):
            rows = pool.submit(inheritable_thread_target(spark)(build_model_rows))
        if set(selected_checks) & set(assertion_builders):
            days = pool.submit(inheritable_thread_target(spark)(build_layer_days))
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_check), name)
            for name in selected_checks
        ]

    results = [future.result() for future in futures]
    summary = spark.createDataFrame(
        results, "check_name string, severity string, n_violations long, status string"
    )
    is_model_test = F.col("check_name").isin(LAW_CHECKS)
    summary.filter(is_model_test).write.parquet(
        allocate_version_dir(spark, f"{target_dir}/model_tests")
    )
    return summary.filter(~is_model_test)
