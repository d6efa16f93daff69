"""Indicator calculations. Each indicator derives a score in [-1, 1] and a signal from one to three stored metrics.

`build_indicator_inputs` reads the observation table once for any set of indicators. Each formula computes a
measure from its inputs and scores it using its rule in `tidegauge.rules`, then `add_signal_labels` maps the score
to labels. Assets are scored independently. Windows are row-based, not day-based, and measures are null until the
window is full. Windows are partitioned by chunk (see `tidegauge.functions.windows`) to parallelize dense series.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.expressions import (
    band_score,
    score_to_bias,
    finite_or_null,
    score_to_signal,
    utc_date,
)
from tidegauge.functions.partitioning import aggregate_by_key
from tidegauge.functions.windows import (
    expanding_deviation,
    forward_fill,
    assign_overlapping_chunks,
    number_rows,
    rolling_percentile,
    rolling_zscore,
    repartition_into_chunks,
)
from tidegauge.rules import LAYER_BY_INDICATOR, RULES, IndicatorRule
from tidegauge.sources.observations import read_observations

ONCHAIN_MEASURES = {
    name: RULES[name].measure
    for name, layer in LAYER_BY_INDICATOR.items()
    if layer == "onchain"
}

# Realized value is unreliable before this date because most coins had been mined before a market price existed.
REALIZED_VALUE_FROM = datetime(2012, 1, 1, tzinfo=timezone.utc)

# Minimum number of observations for a reliable standard deviation of market cap.
MIN_MARKET_VALUES = 365

# Columns returned by every formula. `position` lets downstream steps count rows without re-sorting.
ROW = ["asset", "event_time", "position"]


def pivot_metrics(observations: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot input metrics into `slot_0`, `slot_1`, ..., with one row per indicator, asset and event time.

    A single aggregation both deduplicates each metric to its latest ingested version and aligns an indicator's
    metrics on the union of their timestamps.
    """
    targets_by_metric: dict[str, list[Column]] = {}
    for name in names:
        for slot, metric in enumerate(RULES[name].inputs.values()):
            target = F.struct(F.lit(name).alias("indicator"), F.lit(slot).alias("slot"))
            targets_by_metric.setdefault(metric, []).append(target)
    metrics = list(targets_by_metric)
    targets = F.map_from_arrays(
        F.lit(metrics),
        F.array(*[F.array(*targets_by_metric[metric]) for metric in metrics]),
    )
    slots = range(max(len(RULES[name].inputs) for name in names))

    version = F.struct("ingested_at", finite_or_null(F.col("value")).alias("value"))
    key_cols = ["indicator", "asset", "event_time"]
    versions = (
        observations.filter(
            F.col("metric").isin(metrics) & F.col("event_time").isNotNull()
        )
        .select(
            "asset",
            "event_time",
            "ingested_at",
            "value",
            F.inline(targets[F.col("metric")]),
        )
        .select(
            *key_cols,
            *[
                F.when(F.col("slot") == slot, version).alias(f"version_{slot}")
                for slot in slots
            ],
        )
    )
    pivoted = aggregate_by_key(versions, key_cols, F.max).select(
        "event_time",
        "asset",
        "indicator",
        *[F.col(f"version_{slot}.value").alias(f"slot_{slot}") for slot in slots],
    )
    # Zero ETF flow means the market was closed. Drop these non-trading days so they don't break a streak.
    return pivoted.filter(
        (F.col("indicator") != "btc_etf_net_flow") | (F.col("slot_0") != 0)
    )


def build_indicator_inputs(
    observations: DataFrame, names: Sequence[str]
) -> list[DataFrame]:
    """Return one DataFrame per named indicator, with `asset`, `event_time` and its rule's input columns.

    `position` is the row number in time order. It is null if none of the indicators needs a lookback.
    """
    pivoted = pivot_metrics(observations, names)
    if any(RULES[name].looks_back for name in names):
        pivoted = number_rows(pivoted, ["indicator", "asset"])
    else:
        pivoted = pivoted.withColumn("position", F.lit(None).cast("long"))

    inputs = []
    for name in names:
        column_by_slot = {
            f"slot_{slot}": column for slot, column in enumerate(RULES[name].inputs)
        }
        inputs.append(
            pivoted.filter(F.col("indicator") == name).withColumnsRenamed(
                column_by_slot
            )
        )
    return inputs


def build_label_columns(rule: IndicatorRule) -> dict[str, Column]:
    """Build the `signal` column expression, plus `btc_bias` and `message` if the rule defines messages."""
    score = F.col("normalized_value")
    if rule.messages is None:
        return {"signal": score_to_signal(score)}
    message_by_score = F.map_from_arrays(
        F.lit(list(rule.messages)), F.lit(list(rule.messages.values()))
    )
    return {
        "signal": score_to_signal(score),
        "btc_bias": score_to_bias(score),
        "message": message_by_score[score],
    }


def add_signal_labels(scores: DataFrame, rule: IndicatorRule) -> DataFrame:
    """Add label columns to an indicator's scores and drop the internal `position` column."""
    return scores.withColumns(build_label_columns(rule)).drop("position")


# Rates and central-bank liquidity


def yield_curve(legs: DataFrame) -> DataFrame:
    """Score the 10-year minus 2-year yield spread. Missing yields are flagged and forward-filled with no age limit."""
    return (
        forward_fill(
            assign_overlapping_chunks(legs),
            ["asset"],
            {"dgs2": "short_yield", "dgs10": "long_yield"},
        )
        .withColumn("raw_diff", F.col("dgs10") - F.col("dgs2"))
        .select(
            *ROW,
            "dgs2",
            "dgs10",
            F.col("short_yield").isNull().alias("is_dgs2_imputed"),
            F.col("long_yield").isNull().alias("is_dgs10_imputed"),
            "raw_diff",
            band_score(F.col("raw_diff"), RULES["yield_curve"]).alias(
                "normalized_value"
            ),
        )
    )


def fed_balance_sheet(reports: DataFrame) -> DataFrame:
    """Score the change in the Fed balance sheet between consecutive reports. Input values are in millions."""
    window = Window.partitionBy("chunk", "asset").orderBy("position")
    return (
        repartition_into_chunks(reports, lookback=1)
        .withColumn("value", F.col("millions") * 1e6)
        .withColumn("delta", F.col("value") - F.lag("value").over(window))
        .filter(~F.col("is_copy"))
        .select(*ROW, "value", "delta")
        .withColumn(
            "normalized_value", band_score(F.col("delta"), RULES["fed_balance_sheet"])
        )
    )


# Distance from trend


def compute_trend_distance(levels: DataFrame, size: int) -> DataFrame:
    """Add the `previous` value, the rolling `mean` over `size` rows and the relative `distance` from that mean.

    `mean` is also computed for partial windows. `distance` is null unless the window has `size` non-null values.
    """
    window = Window.partitionBy("chunk", "asset").orderBy("position")
    rolling_window = window.rowsBetween(1 - size, Window.currentRow)
    return (
        repartition_into_chunks(levels, lookback=size - 1)
        .withColumns(
            {
                "previous": F.lag("value").over(window),
                "mean": F.avg("value").over(rolling_window),
                "is_full": F.count("value").over(rolling_window) == size,
            }
        )
        .filter(~F.col("is_copy"))
        .withColumn(
            "distance", F.when(F.col("is_full"), F.try_divide("value", "mean") - 1)
        )
    )


def dxy(levels: DataFrame) -> DataFrame:
    """Score DXY against its 50-row moving average. A strong dollar reduces liquidity, so high values are bearish."""
    return (
        compute_trend_distance(levels, size=50)
        .select(*ROW, "value", F.col("mean").alias("ma50"), "distance")
        .withColumn("normalized_value", band_score(F.col("distance"), RULES["dxy"]))
    )


def spx(levels: DataFrame) -> DataFrame:
    """Score the S&P 500 against its 200-row moving average, as a proxy for risk appetite."""
    return (
        compute_trend_distance(levels, size=200)
        .select(*ROW, "value", F.col("mean").alias("ma200"), "distance")
        .withColumn("normalized_value", band_score(F.col("distance"), RULES["spx"]))
    )


def nasdaq_tech_risk(levels: DataFrame) -> DataFrame:
    """Score the Nasdaq against its 200-row moving average and add the close-to-close return as a fraction."""
    return compute_trend_distance(levels, size=200).select(
        *ROW,
        F.col("value").alias("close"),
        (F.try_divide("value", "previous") - 1).alias("daily_change_pct"),
        F.col("distance").alias("distance_to_ma200"),
        band_score(F.col("distance"), RULES["nasdaq_tech_risk"]).alias(
            "normalized_value"
        ),
    )


# Volatility


def compute_volatility_zscore(
    levels: DataFrame, name: str, smoothing: int, history: int
) -> DataFrame:
    """Smooth a volatility index over `smoothing` rows, then score its clipped z-score over `history` rows."""
    window = (
        Window.partitionBy("chunk", "asset")
        .orderBy("position")
        .rowsBetween(1 - smoothing, Window.currentRow)
    )
    mean_col = f"{name}_ma{smoothing}"

    # The oldest moving average in the z-score window needs its own lookback, so the two lookbacks are summed.
    smoothed = repartition_into_chunks(
        levels, lookback=(smoothing - 1) + (history - 1)
    ).withColumn(
        mean_col,
        F.when(F.count("value").over(window) == smoothing, F.avg("value").over(window)),
    )
    return (
        rolling_zscore(smoothed, ["asset"], mean_col, history)
        .filter(~F.col("is_copy"))
        .select(*ROW, "value", mean_col, "zscore")
        .withColumn("normalized_value", band_score(F.col("zscore"), RULES[name]))
    )


def vix(levels: DataFrame) -> DataFrame:
    """Score the 20-row moving average of equity volatility against about three years of history."""
    return compute_volatility_zscore(levels, "vix", smoothing=20, history=750)


def move(levels: DataFrame) -> DataFrame:
    """Score the 30-row moving average of bond volatility against about four years of history."""
    return compute_volatility_zscore(levels, "move", smoothing=30, history=1000)


# Money supply


def compute_money_growth(
    supply: DataFrame, name: str, growth_col: str, months: int
) -> DataFrame:
    """Compute year-over-year money supply growth as `growth_col` and score its rolling percentile over `months` rows.

    Growth is null unless the 12-row lag is exactly 12 months earlier, so one missing month produces 12 null values.
    """
    window = Window.partitionBy("chunk", "asset").orderBy("position")
    is_year_apart = F.add_months(F.lag("month", 12).over(window), 12) == F.col("month")
    yoy_growth = (
        repartition_into_chunks(supply, lookback=12 + (months - 1))
        .withColumn("month", F.trunc(utc_date(F.col("event_time")), "month"))
        .withColumn(
            growth_col,
            F.when(
                is_year_apart,
                F.try_divide("value", F.lag("value", 12).over(window)) - 1,
            ),
        )
    )
    return (
        rolling_percentile(yoy_growth, ["asset"], growth_col, months)
        .filter(~F.col("is_copy"))
        .select(
            *ROW,
            "value",
            growth_col,
            F.col("percentile").alias("yoy_percentile"),
            band_score(F.col("percentile"), RULES[name]).alias("normalized_value"),
        )
    )


def usa_m2(supply: DataFrame) -> DataFrame:
    """Score US M2 growth by its percentile over the trailing 20 years."""
    return compute_money_growth(supply, "usa_m2", "m2_yoy", months=240)


def eurozone_m3(supply: DataFrame) -> DataFrame:
    """Score eurozone M3 growth by its percentile over the trailing 15 years."""
    return compute_money_growth(supply, "eurozone_m3", "m3_yoy", months=180)


def china_m2(supply: DataFrame) -> DataFrame:
    """Score China M2 growth by its percentile over the trailing 10 years."""
    return compute_money_growth(supply, "china_m2", "m2_yoy", months=120)


# Flows


def btc_etf_net_flow(sessions: DataFrame) -> DataFrame:
    """Score ETF net flow per session. A neutral flow scores +/-0.6 if the last five flows all have the same sign."""
    direction = F.signum("net_flow_musd")
    daily_score = band_score(F.col("net_flow_musd"), RULES["btc_etf_net_flow"])

    streak_window = (
        Window.partitionBy("chunk", "asset")
        .orderBy("position")
        .rowsBetween(-4, Window.currentRow)
    )
    return (
        repartition_into_chunks(sessions, lookback=4)
        .withColumn(
            "is_streak_signal",
            (daily_score == 0) & (F.abs(F.sum(direction).over(streak_window)) == 5),
        )
        .filter(~F.col("is_copy"))
        .select(*ROW, "net_flow_musd", "is_streak_signal")
        .withColumn(
            "normalized_value",
            F.when(F.col("is_streak_signal"), 0.6 * direction).otherwise(daily_score),
        )
    )


def btc_exchange_net_flow(legs: DataFrame) -> DataFrame:
    """Score exchange outflow minus inflow. A moderate score becomes +/-1 from the third day of a same-sign streak.

    Rows where both inflow and outflow are zero are treated as missing data and get a null net flow.
    """
    inflow = F.col("inflow_btc")
    outflow = F.col("outflow_btc")
    flows = legs.withColumn(
        "net_flow_btc", F.when((inflow != 0) | (outflow != 0), outflow - inflow)
    )
    daily_score = band_score(F.col("net_flow_btc"), RULES["btc_exchange_net_flow"])
    direction = F.signum(daily_score)
    event_date = utc_date(F.col("event_time"))

    window = Window.partitionBy("chunk", "asset").orderBy("position")
    is_streak = (
        (F.abs(daily_score) < 1)
        & (F.abs(F.sum(direction).over(window.rowsBetween(-2, Window.currentRow))) == 3)
        & (F.datediff(event_date, F.lag(event_date, 2).over(window)) == 2)
    )
    return (
        repartition_into_chunks(flows, lookback=2)
        .withColumn(
            "is_streak_signal", F.when(F.col("net_flow_btc").isNotNull(), is_streak)
        )
        .filter(~F.col("is_copy"))
        .select(*ROW, "inflow_btc", "outflow_btc", "net_flow_btc", "is_streak_signal")
        .withColumn(
            "normalized_value",
            F.when(F.col("is_streak_signal"), direction).otherwise(daily_score),
        )
    )


# On-chain cycle


def btc_nupl(ratios: DataFrame) -> DataFrame:
    """Score net unrealized profit/loss (NUPL) as a fraction of market cap, derived from the MVRV ratio."""
    mvrv = F.col("mvrv")
    is_valid = (F.col("event_time") >= F.lit(REALIZED_VALUE_FROM)) & (mvrv > 0)
    return (
        ratios.withColumn("nupl", F.when(is_valid, 1 - 1 / mvrv))
        .select(*ROW, "mvrv", "nupl")
        .withColumn("normalized_value", band_score(F.col("nupl"), RULES["btc_nupl"]))
    )


def btc_mvrv_zscore(
    values: DataFrame, min_observations: int = MIN_MARKET_VALUES
) -> DataFrame:
    """Score market cap minus realized cap, normalized by the expanding standard deviation of market cap."""
    market_cap = F.col("market_cap")
    mvrv = F.col("mvrv")
    is_valid = (F.col("event_time") >= F.lit(REALIZED_VALUE_FROM)) & (
        F.col("n_obs") >= min_observations
    )
    return (
        expanding_deviation(
            assign_overlapping_chunks(values), ["asset"], "market_cap", "market_cap_std"
        )
        .withColumn("realized_cap", F.when(mvrv > 0, market_cap / mvrv))
        .withColumn(
            "mvrv_z",
            F.when(
                is_valid,
                F.try_divide(market_cap - F.col("realized_cap"), "market_cap_std"),
            ),
        )
        .select(
            *ROW,
            "market_cap",
            "mvrv",
            "realized_cap",
            "market_cap_std",
            "n_obs",
            "mvrv_z",
            band_score(F.col("mvrv_z"), RULES["btc_mvrv_zscore"]).alias(
                "normalized_value"
            ),
        )
    )


def btc_sopr(ratios: DataFrame) -> DataFrame:
    """Score the spent output profit ratio (sale price over purchase price). Losses are weighted more than profits."""
    return (
        ratios.withColumn("sopr", F.when(F.col("ratio") > 0, F.col("ratio")))
        .select(*ROW, "sopr")
        .withColumn("normalized_value", band_score(F.col("sopr"), RULES["btc_sopr"]))
    )


def btc_rhodl_ratio(ratios: DataFrame) -> DataFrame:
    """Score the RHODL ratio (value of recently moved coins over long-held coins), which peaks with speculation."""
    return (
        ratios.withColumn("rhodl", F.when(F.col("ratio") > 0, F.col("ratio")))
        .select(*ROW, "rhodl")
        .withColumn(
            "normalized_value", band_score(F.col("rhodl"), RULES["btc_rhodl_ratio"])
        )
    )


def btc_realized_price(values: DataFrame) -> DataFrame:
    """Score spot price against realized price. Excluded from layers because it duplicates the `btc_nupl` input."""
    market_cap = F.col("market_cap")
    mvrv = F.col("mvrv")
    supply = F.col("supply")
    is_valid = (F.col("event_time") >= F.lit(REALIZED_VALUE_FROM)) & (mvrv > 0)
    distance = F.when(is_valid, mvrv - 1)
    return values.select(
        *ROW,
        "mvrv",
        F.when(is_valid, F.try_divide(F.try_divide(market_cap, mvrv), supply)).alias(
            "realized_price"
        ),
        F.when(is_valid, F.try_divide(market_cap, supply)).alias("spot_price"),
        distance.alias("distance"),
        band_score(distance, RULES["btc_realized_price"]).alias("normalized_value"),
    )


FORMULAS = {
    "yield_curve": yield_curve,
    "fed_balance_sheet": fed_balance_sheet,
    "dxy": dxy,
    "spx": spx,
    "nasdaq_tech_risk": nasdaq_tech_risk,
    "vix": vix,
    "move": move,
    "usa_m2": usa_m2,
    "eurozone_m3": eurozone_m3,
    "china_m2": china_m2,
    "btc_etf_net_flow": btc_etf_net_flow,
    "btc_exchange_net_flow": btc_exchange_net_flow,
    "btc_nupl": btc_nupl,
    "btc_mvrv_zscore": btc_mvrv_zscore,
    "btc_sopr": btc_sopr,
    "btc_rhodl_ratio": btc_rhodl_ratio,
    "btc_realized_price": btc_realized_price,
}


def build_indicators(
    observations: DataFrame, names: Sequence[str] = tuple(LAYER_BY_INDICATOR)
) -> dict[str, DataFrame]:
    """Compute measures and scores for the named indicators from a single read. Defaults to all layer indicators."""
    inputs = build_indicator_inputs(observations, names)
    return {name: FORMULAS[name](df) for name, df in zip(names, inputs)}


def union_measures(
    observations: DataFrame, measure_by_indicator: Mapping[str, str]
) -> DataFrame:
    """Union the named indicators into a long table of scores, with each one's selected column as `measure`."""
    indicators = build_indicators(observations, list(measure_by_indicator))
    measure_dfs = [
        indicators[name]
        .withColumns({"indicator": F.lit(name), "measure": F.col(column)})
        .select("asset", "indicator", "event_time", "measure", "normalized_value")
        for name, column in measure_by_indicator.items()
    ]
    return reduce(DataFrame.unionByName, measure_dfs)


# Standalone jobs for computing a single indicator


def indicator_yield_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the spread between long and short yields."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["yield_curve"])
    return add_signal_labels(yield_curve(inputs), RULES["yield_curve"])


def indicator_fed_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the change in the Fed balance sheet."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["fed_balance_sheet"])
    return add_signal_labels(fed_balance_sheet(inputs), RULES["fed_balance_sheet"])


def indicator_dxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the US dollar index against its moving average."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["dxy"])
    return add_signal_labels(dxy(inputs), RULES["dxy"])


def indicator_spx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the S&P 500 against its moving average."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["spx"])
    return add_signal_labels(spx(inputs), RULES["spx"])


def indicator_nasdaq_tech_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the Nasdaq against its moving average."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["nasdaq_tech_risk"])
    return add_signal_labels(nasdaq_tech_risk(inputs), RULES["nasdaq_tech_risk"])


def indicator_vix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score equity volatility against its history."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["vix"])
    return add_signal_labels(vix(inputs), RULES["vix"])


def indicator_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bond volatility against its history."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["move"])
    return add_signal_labels(move(inputs), RULES["move"])


def indicator_usa_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score US M2 growth against its history."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["usa_m2"])
    return add_signal_labels(usa_m2(inputs), RULES["usa_m2"])


def indicator_eurozone_m3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score eurozone M3 growth against its history."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["eurozone_m3"])
    return add_signal_labels(eurozone_m3(inputs), RULES["eurozone_m3"])


def indicator_china_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score China M2 growth against its history."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["china_m2"])
    return add_signal_labels(china_m2(inputs), RULES["china_m2"])


def indicator_btc_etf_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily net flow into Bitcoin ETFs."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["btc_etf_net_flow"])
    return add_signal_labels(btc_etf_net_flow(inputs), RULES["btc_etf_net_flow"])


def indicator_btc_exchange_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score net Bitcoin outflow from exchanges."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["btc_exchange_net_flow"])
    return add_signal_labels(
        btc_exchange_net_flow(inputs), RULES["btc_exchange_net_flow"]
    )


def indicator_btc_nupl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score net unrealized profit/loss (NUPL)."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["btc_nupl"])
    return add_signal_labels(btc_nupl(inputs), RULES["btc_nupl"])


def indicator_btc_mvrv_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score market cap against realized cap using the MVRV z-score."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["btc_mvrv_zscore"])
    return add_signal_labels(btc_mvrv_zscore(inputs), RULES["btc_mvrv_zscore"])


def indicator_btc_sopr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the spent output profit ratio (SOPR)."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["btc_sopr"])
    return add_signal_labels(btc_sopr(inputs), RULES["btc_sopr"])


def indicator_btc_rhodl_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the RHODL ratio of recently moved coins to long-term holdings."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["btc_rhodl_ratio"])
    return add_signal_labels(btc_rhodl_ratio(inputs), RULES["btc_rhodl_ratio"])


def indicator_btc_realized_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score spot price against realized price (holders' average cost basis)."""
    observations = read_observations(spark, data_dir)
    (inputs,) = build_indicator_inputs(observations, ["btc_realized_price"])
    return add_signal_labels(btc_realized_price(inputs), RULES["btc_realized_price"])
