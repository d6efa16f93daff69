"""Layer scoring: union indicators, forward-fill them daily until they expire, and compute a weighted score.

The pipeline is `union_signals`, `get_active_signals` and then `compute_layer_scores` or `layer_table`. The jobs
that follow analyze those scores or run the same pipeline on the analyst-maintained rules table. From
`get_active_signals` onward there is one row per indicator and day, so an asset's row count is bounded by its
date range and fits in a single task regardless of input frequency.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.expressions import score_to_bias, score_to_signal, utc_date
from tidegauge.functions.partitioning import repartition_by_keys
from tidegauge.operators.indicators import build_indicators
from tidegauge.operators.series import get_latest_values
from tidegauge.rules import (
    LAYER_BULLISH_THRESHOLD,
    LAYER_NEUTRAL_THRESHOLD,
    LAYER_BY_INDICATOR,
    LAYERS,
    MIN_COVERAGE,
    RULES,
    SIGNALS,
    LayerMember,
)
from tidegauge.schemas import INDICATOR_RULES
from tidegauge.sources.folders import create_scratch_dir
from tidegauge.sources.observations import read_observations

SCORE_COLUMNS = ["layer_score", "layer_coverage", "layer_signal"]

# Scores are cast to a decimal with the same scale as the layer score before weighting.
EXACT_SCORE = "decimal(14, 9)"


class StackSize(NamedTuple):
    """Row count of the unioned signals, with upper bounds on the number of indicator-days and layer-days."""

    n_rows: int
    n_indicator_days: int
    n_layer_days: int


def union_signals(
    indicators: Mapping[str, DataFrame],
    layers: Mapping[str, Sequence[LayerMember]] = LAYERS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Union indicators into a long table with layer, weight and maximum age. Rows with a null signal are kept.

    Columns listed in `carried` are passed through from the indicators that have them.
    """
    indicator_dfs = [
        indicators[member.indicator].select(
            "asset",
            F.lit(member.indicator).alias("indicator"),
            "event_time",
            F.lit(layer).alias("layer"),
            "normalized_value",
            F.lit(member.max_age_days).alias("max_age_days"),
            F.lit(member.weight).alias("weight"),
            *[name for name in carried if name in indicators[member.indicator].columns],
        )
        for layer in layers
        for member in layers[layer]
        if member.indicator in indicators
    ]
    signals = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), indicator_dfs
    )
    return signals.select(
        "asset",
        "indicator",
        "event_time",
        "layer",
        utc_date(F.col("event_time")).alias("event_date"),
        score_to_signal(F.col("normalized_value")).alias("signal"),
        "normalized_value",
        F.col("max_age_days").cast("long"),
        F.col("weight").cast("decimal(8, 4)"),
        *[name for name in carried if name in signals.columns],
    )


def estimate_stack_size(signals: DataFrame) -> StackSize:
    """Count rows and calendar days in one pass. Both are needed because rows can be minutes or years apart.

    Date ranges start at the first row rather than the first non-null signal to avoid computing scores.
    """
    series_stats = signals.groupBy("asset", "layer", "indicator").agg(
        F.count("*").alias("n_rows"),
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
    )
    n_days = F.datediff(F.max("last_day"), F.min("first_day")) + 1
    layer_stats = series_stats.groupBy("asset", "layer").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.count("*") * n_days).alias("n_indicator_days"),
        n_days.alias("n_layer_days"),
    )
    return StackSize(
        *layer_stats.agg(
            *[F.zeroifnull(F.sum(name)) for name in StackSize._fields]
        ).first()
    )


def get_active_signals(
    signals: DataFrame, only_last_day: bool = False, size: StackSize | None = None
) -> DataFrame:
    """Return each indicator's as-of observation for every calendar day, or for the last day only.

    The date range for each asset and layer runs from its first non-null signal to its last row. Each day uses
    the indicator's latest row so far in that range, even if its signal is null, which supersedes earlier
    signals. Once that row is older than `max_age_days`, its score and date are null but its age is still reported.

    Each row is exploded up to the day before the indicator's next row, which avoids joining a calendar table.

    Per-asset windows and aggregations run in the same tasks as the explode, so partitions are sized by the number
    of output days. This requires a pass over `signals`. If that is expensive, pass an estimate as `size`.
    """
    size = estimate_stack_size(signals) if size is None else size
    repartitioned = repartition_by_keys(signals, ["asset", "event_date"], size.n_rows)
    daily = repartitioned.groupBy(
        "asset", "layer", "indicator", "weight", "max_age_days", "event_date"
    ).agg(
        F.max_by("normalized_value", "event_time").alias("closing_value"),
        F.count("normalized_value").alias("n_signals"),
    )

    layer_window = Window.partitionBy("asset", "layer")
    series_window = Window.partitionBy("asset", "layer", "indicator").orderBy(
        "event_date"
    )
    bounded = repartition_by_keys(
        daily, ["asset"], size.n_rows if only_last_day else size.n_indicator_days
    ).withColumns(
        {
            "first_day": F.min(
                F.when(F.col("n_signals") > 0, F.col("event_date"))
            ).over(layer_window),
            "last_day": F.max("event_date").over(layer_window),
        }
    )
    # Extend each indicator's first interval back to the start of the range, so earlier days appear with null values.
    is_first = F.row_number().over(series_window) == 1
    intervals = bounded.withColumns(
        {
            "since": F.when(is_first, F.col("first_day")).otherwise(
                F.greatest("event_date", "first_day")
            ),
            "until": F.coalesce(
                F.date_sub(F.lead("event_date").over(series_window), 1), "last_day"
            ),
            "weighted_value": F.col("closing_value").cast(EXACT_SCORE)
            * F.col("weight"),
        }
    ).filter(F.col("first_day").isNotNull() & (F.col("since") <= F.col("until")))
    if only_last_day:
        filled = intervals.filter(F.col("until") == F.col("last_day")).withColumn(
            "signal_date", F.col("last_day")
        )
    else:
        filled = intervals.withColumn(
            "signal_date", F.explode(F.sequence("since", "until"))
        )

    is_in_range = F.col("event_date").between(F.col("first_day"), F.col("signal_date"))
    age = F.when(is_in_range, F.datediff("signal_date", "event_date").cast("long"))
    is_fresh = age <= F.col("max_age_days")
    return filled.select(
        "asset",
        "layer",
        "indicator",
        "signal_date",
        F.when(is_fresh, F.col("event_date")).alias("as_of_date"),
        F.when(is_fresh, F.col("closing_value")).alias("normalized_value"),
        age.alias("data_age_days"),
        "weight",
        F.when(is_fresh, F.col("weighted_value")).alias("contribution"),
    )


def add_weighted_score(totals: DataFrame) -> DataFrame:
    """Add a layer's score, coverage and signal, from `contributions`, `weight_with_signal` and `total_weight`.

    Uses decimal arithmetic because results can fall exactly on a threshold (e.g. 7.7 / 11 = 70%). The totals
    are cast to a lower precision first, or Spark would reduce the quotient's scale to fit 38 digits.
    """
    covered_weight = F.zeroifnull("weight_with_signal").cast("decimal(12, 4)")
    coverage = covered_weight / F.col("total_weight").cast("decimal(12, 4)")
    mean = F.try_divide(F.col("contributions").cast("decimal(23, 13)"), covered_weight)
    score = F.col("layer_score")
    signal = (
        F.when(score >= F.lit(LAYER_BULLISH_THRESHOLD), "BULLISH")
        .when(score >= F.lit(LAYER_NEUTRAL_THRESHOLD), "NEUTRAL")
        .when(score.isNotNull(), "BEARISH")
    )
    return (
        totals.withColumn("layer_coverage", coverage.cast("decimal(38, 9)"))
        .withColumn(
            "layer_score",
            F.when(
                F.col("layer_coverage") >= F.lit(MIN_COVERAGE),
                mean.cast("decimal(38, 9)"),
            ),
        )
        .withColumn("layer_signal", signal)
        .select(*totals.columns, *SCORE_COLUMNS)
    )


def compute_layer_scores(
    active_signals: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute the weighted score per asset, layer and day. Any `extra_aggs` appear before the score columns."""
    totals = active_signals.groupBy("asset", "layer", "signal_date").agg(
        *extra_aggs,
        F.sum("contribution").alias("contributions"),
        F.sum(F.when(F.col("contribution").isNotNull(), F.col("weight"))).alias(
            "weight_with_signal"
        ),
        F.sum("weight").alias("total_weight"),
    )
    return add_weighted_score(totals).drop(
        "contributions", "weight_with_signal", "total_weight"
    )


def layer_table(
    signals: DataFrame, indicators: Sequence[str], with_data_age: bool = False
) -> DataFrame:
    """Build a layer's wide daily table with its score and each indicator's signal, as-of date and optional age."""
    filters = {name: F.col("indicator") == name for name in indicators}
    signal_aggs = [
        score_to_signal(F.max(F.when(filters[name], F.col("normalized_value")))).alias(
            f"signal_{name}"
        )
        for name in indicators
    ]
    date_aggs = [
        F.max(F.when(filters[name], F.col("as_of_date"))).alias(f"{name}_as_of")
        for name in indicators
    ]
    age_aggs = [
        F.max(F.when(filters[name], F.col("data_age_days"))).alias(
            f"{name}_data_age_days"
        )
        for name in indicators
    ]
    extra_aggs = (
        signal_aggs + date_aggs + age_aggs if with_data_age else signal_aggs + date_aggs
    )
    return compute_layer_scores(get_active_signals(signals), extra_aggs).drop("layer")


# Built-in layers: intermediate outputs and diagnostics


def stacked_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sixteen layer indicators in one long table with layer, weight and maximum age."""
    observations = read_observations(spark, data_dir)
    return union_signals(build_indicators(observations))


def signals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's active signal for every calendar day, with its as-of date and data age."""
    observations = read_observations(spark, data_dir)
    signals = union_signals(build_indicators(observations))
    return get_active_signals(signals).select(
        "asset",
        "indicator",
        "signal_date",
        "layer",
        "as_of_date",
        score_to_signal(F.col("normalized_value")).alias("signal"),
        "normalized_value",
        "data_age_days",
    )


def layer_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each asset and layer: indicator count, total weight, date range and number of days per signal."""
    observations = read_observations(spark, data_dir)
    active_signals = get_active_signals(union_signals(build_indicators(observations)))

    # Each of an asset's indicators has a row for every day, so these aggregates are constant across days.
    extra_aggs = [
        F.count("*").alias("n_indicators"),
        F.sum("weight").alias("layer_weight"),
    ]
    signal = F.col("layer_signal")
    return (
        compute_layer_scores(active_signals, extra_aggs)
        .groupBy("asset", "layer", "n_indicators", "layer_weight")
        .agg(
            F.min("signal_date").alias("first_day"),
            F.max("signal_date").alias("last_day"),
            F.min(F.when(signal.isNotNull(), F.col("signal_date"))).alias(
                "first_scored_day"
            ),
            F.count("*").alias("n_days"),
            *[
                F.count_if(signal == name).alias(f"{name.lower()}_days")
                for name in SIGNALS
            ],
        )
    )


def layer_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's contribution to its layer's latest score, including expired indicators."""
    observations = read_observations(spark, data_dir)
    signals = union_signals(build_indicators(observations))
    return get_active_signals(signals, only_last_day=True).select(
        "asset",
        "indicator",
        "layer",
        "signal_date",
        "as_of_date",
        "data_age_days",
        "normalized_value",
        "weight",
        F.col("contribution").cast("decimal(12, 6)"),
    )


def layer_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored days on which a layer's signal would become null or change if one indicator had expired."""
    observations = read_observations(spark, data_dir)
    active_signals = get_active_signals(union_signals(build_indicators(observations)))

    day_window = Window.partitionBy("asset", "layer", "signal_date")
    active_weight = F.when(F.col("contribution").isNotNull(), F.col("weight"))
    totals = active_signals.withColumns(
        {
            "contributions": F.sum("contribution").over(day_window),
            "weight_with_signal": F.sum(active_weight).over(day_window),
            "total_weight": F.sum("weight").over(day_window),
        }
    )
    published = add_weighted_score(totals).select(
        *totals.columns, F.col("layer_signal").alias("published_signal")
    )

    # Subtract each indicator's contribution and weight from the daily totals to rescore the day without it.
    leave_one_out = published.withColumns(
        {
            "contributions": F.col("contributions") - F.zeroifnull("contribution"),
            "weight_with_signal": F.col("weight_with_signal")
            - F.zeroifnull(active_weight),
        }
    )
    signal_before = F.col("published_signal")
    signal_after = F.col("layer_signal")
    return (
        add_weighted_score(leave_one_out)
        .groupBy("asset", "indicator", "layer")
        .agg(
            F.count(signal_before).alias("scored_days"),
            F.count_if(signal_before.isNotNull() & signal_after.isNull()).alias(
                "days_lost"
            ),
            F.count_if(signal_before != signal_after).alias("days_changed"),
        )
    )


def layer_regime_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's regimes: runs of consecutive days with the same signal. A null signal ends a run."""
    observations = read_observations(spark, data_dir)
    scores = compute_layer_scores(
        get_active_signals(union_signals(build_indicators(observations)))
    )

    # Dates are contiguous, so a running count of signal changes gives the run ID.
    date_window = Window.partitionBy("asset", "layer").orderBy("signal_date")
    runs = (
        scores.withColumn(
            "is_change",
            ~F.col("layer_signal").eqNullSafe(F.lag("layer_signal").over(date_window)),
        )
        .withColumn("is_last_day", F.lead("signal_date").over(date_window).isNull())
        .withColumn("run", F.count_if("is_change").over(date_window))
        .filter(F.col("layer_signal").isNotNull())
        .groupBy("asset", "layer", "run", "layer_signal")
        .agg(
            F.min("signal_date").alias("start_date"),
            F.max("signal_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.min("layer_score").alias("min_score"),
            F.max("layer_score").alias("max_score"),
            F.bool_or("is_last_day").alias("is_current"),
        )
    )
    run_window = Window.partitionBy("asset", "layer").orderBy("run")
    return runs.select(
        "asset",
        "layer",
        "start_date",
        "end_date",
        "layer_signal",
        "n_days",
        "min_score",
        "max_score",
        F.lag("layer_signal").over(run_window).alias("previous_signal"),
        "is_current",
    )


def combined_cycle_signal(
    spark: SparkSession, data_dir: str, max_age_days: int = 3
) -> DataFrame:
    """Combine layer scores into one market-cycle signal per asset and day, reusing the layer scoring logic.

    An asset's layers are weighted equally, and `MIN_COVERAGE` applies. Layers end on different dates, so each
    layer's latest score is forward-filled for up to `max_age_days`. A null layer score supersedes earlier
    scores. `layers_conflict` flags days when a bullish and a bearish layer offset each other.
    """
    observations = read_observations(spark, data_dir)
    signals = union_signals(build_indicators(observations))
    # Size partitions for both levels from the indicator signals, as counting the layer scores would compute them twice.
    size = estimate_stack_size(signals)
    scores = compute_layer_scores(get_active_signals(signals, size=size))

    layer_signals = scores.select(
        "asset",
        F.lit("cycle").alias("layer"),
        F.col("layer").alias("indicator"),
        F.col("signal_date").alias("event_time"),
        F.col("signal_date").alias("event_date"),
        F.col("layer_score").alias("normalized_value"),
        F.lit(max_age_days).alias("max_age_days"),
        F.lit(1).cast("decimal(8, 4)").alias("weight"),
    )
    layer_signals_size = size._replace(
        n_rows=size.n_layer_days, n_indicator_days=size.n_layer_days
    )
    score = F.col("normalized_value")
    has_conflict = (F.max(score) >= F.lit(LAYER_BULLISH_THRESHOLD)) & (
        F.min(score) < F.lit(LAYER_NEUTRAL_THRESHOLD)
    )
    extra_aggs = [
        *[
            F.max(F.when(F.col("indicator") == layer, score)).alias(f"{layer}_score")
            for layer in LAYERS
        ],
        F.count(score).alias("n_layers"),
        has_conflict.alias("layers_conflict"),
    ]
    return (
        compute_layer_scores(
            get_active_signals(layer_signals, size=layer_signals_size), extra_aggs
        )
        .drop("layer")
        .withColumnsRenamed(
            {
                "layer_score": "cycle_score",
                "layer_coverage": "cycle_coverage",
                "layer_signal": "cycle_signal",
            }
        )
    )


def get_point_in_time_signals(signals: DataFrame) -> DataFrame:
    """Forward-fill like `get_active_signals`, using only rows with a `known_date` on or before each day.

    The latest row is selected by `event_time`, so late-arriving data never replaces a newer observation.
    """
    key_cols = ["asset", "layer", "indicator"]
    available_date = F.greatest("event_date", "known_date").alias("day")
    daily = signals.groupBy(*key_cols, "weight", "max_age_days", available_date).agg(
        F.max(F.struct("event_time", "event_date", "normalized_value")).alias("pick"),
        F.min(F.when(F.col("normalized_value").isNotNull(), F.col("event_date"))).alias(
            "first_day"
        ),
    )

    layer_window = Window.partitionBy("asset", "layer")
    series_window = Window.partitionBy(*key_cols).orderBy("day")
    bounded = daily.withColumns(
        {
            "first_day": F.min("first_day").over(layer_window),
            "last_day": F.max("pick.event_date").over(layer_window),
        }
    )
    is_first = F.row_number().over(series_window) == 1
    intervals = bounded.withColumns(
        {
            "pick": F.max("pick").over(series_window),
            "since": F.when(is_first, F.col("first_day")).otherwise(
                F.greatest("day", "first_day")
            ),
            "until": F.least(
                F.date_sub(F.lead("day").over(series_window), 1), "last_day"
            ),
        }
    ).filter(F.col("first_day").isNotNull() & (F.col("since") <= F.col("until")))

    is_active = (
        (F.col("day") <= F.col("signal_date"))
        & (F.col("pick.event_date") >= F.col("first_day"))
        & (F.datediff("signal_date", "pick.event_date") <= F.col("max_age_days"))
    )
    contribution = F.when(
        is_active, F.col("pick.normalized_value").cast(EXACT_SCORE) * F.col("weight")
    )
    filled = intervals.withColumn(
        "signal_date", F.explode(F.sequence("since", "until"))
    )
    return filled.select(
        *key_cols, "signal_date", "weight", contribution.alias("contribution")
    )


def point_in_time_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time layer scores for backtests, using each observation only from its ingestion date onward.

    `look_ahead` flags days when the published signal differs from the point-in-time signal.
    """
    observations = read_observations(spark, data_dir)

    # An indicator row's `known_date` is the latest ingestion date across all versions of all its inputs.
    consumers = F.array(
        *[
            F.when(F.col("metric").isin(*RULES[name].inputs.values()), name)
            for name in LAYER_BY_INDICATOR
        ]
    )
    row_key = F.struct("asset", "indicator", "event_time").alias("row_key")
    known_dates = (
        observations.withColumn("indicator", F.explode(consumers))
        .filter(F.col("indicator").isNotNull())
        .groupBy(row_key)
        .agg(utc_date(F.max("ingested_at")).alias("known_date"))
    )
    scratch_dir = create_scratch_dir(spark, "dated-stack")
    signals = union_signals(build_indicators(observations))
    signals.select("*", row_key).join(known_dates, "row_key").drop(
        "row_key"
    ).write.parquet(scratch_dir)
    signals = spark.read.parquet(scratch_dir)

    day_key = F.struct("asset", "layer", "signal_date").alias("day_key")
    published = compute_layer_scores(get_active_signals(signals)).select(
        day_key, "layer_signal"
    )
    point_in_time = compute_layer_scores(get_point_in_time_signals(signals)).select(
        day_key,
        *[F.col(name).alias(name.replace("layer", "known")) for name in SCORE_COLUMNS],
    )
    return point_in_time.join(published, "day_key").select(
        "day_key.*",
        "known_score",
        "known_coverage",
        "known_signal",
        "layer_signal",
        (~F.col("known_signal").eqNullSafe(F.col("layer_signal"))).alias("look_ahead"),
    )


# Table-driven rules


def apply_threshold_rules(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """Score each observation's latest version against every rule for its metric, using the first matching band.

    The rules table is small and manually maintained, so Spark broadcasts it. Its metrics are collected into a
    filter that is pushed down to the scan.
    """
    metrics = [row.metric for row in rules.select("metric").distinct().collect()]
    filtered_observations = observations.filter(F.col("metric").isin(metrics))
    value = F.col("value")

    def contains_value(band: Column) -> Column:
        meets_lower_bound = band["min_inclusive"].isNull() | (
            value >= band["min_inclusive"]
        )
        meets_upper_bound = band["max_exclusive"].isNull() | (
            value < band["max_exclusive"]
        )
        return (
            band.isNotNull() & value.isNotNull() & meets_lower_bound & meets_upper_bound
        )

    first_match = F.nullifzero(
        F.array_position(F.transform("thresholds", contains_value), True)
    )
    matched_band = F.get("thresholds", "band")
    return (
        get_latest_values(filtered_observations)
        .join(rules, "metric")
        .withColumn("band", (first_match - 1).cast("int"))
        .withColumns(
            {
                "normalized_value": matched_band["normalized_value"],
                "message": matched_band["message"],
            }
        )
    )


def rule_band_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify observations using analyst-defined threshold rules, so new indicators need no code changes."""
    observations = read_observations(spark, data_dir)
    rules = spark.read.schema(INDICATOR_RULES).parquet(
        f"{data_dir}/indicator_rules.parquet"
    )
    return apply_threshold_rules(observations, rules).select(
        "asset",
        "rule_name",
        "event_time",
        "value",
        "band",
        "normalized_value",
        score_to_signal(F.col("normalized_value")).alias("signal"),
        score_to_bias(F.col("normalized_value")).alias("btc_bias"),
        "message",
    )


def rule_layer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily scores for the layers defined in the rules table, using each rule's weight and maximum age."""
    observations = read_observations(spark, data_dir)
    rules = spark.read.schema(INDICATOR_RULES).parquet(
        f"{data_dir}/indicator_rules.parquet"
    )
    weighted_rules = rules.filter(F.col("weight") > 0)
    signal_cols = {
        "indicator": F.col("rule_name"),
        "event_date": utc_date(F.col("event_time")),
    }
    signals = apply_threshold_rules(observations, weighted_rules).withColumns(
        signal_cols
    )
    # Estimate from the raw observations to avoid deduplicating twice. They span the same dates as the latest versions.
    size = estimate_stack_size(
        observations.join(weighted_rules, "metric").withColumns(signal_cols)
    )
    return compute_layer_scores(get_active_signals(signals, size=size))
