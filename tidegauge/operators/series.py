"""Jobs over all stored series: staging, latest values, rolling statistics and point-in-time views.

A series is keyed by asset and metric. The observation table may hold several versions per event time, such as
revisions, duplicates and rows from a second source. Readers use the most recently ingested version, and treat
NaN and infinite values as null.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.expressions import (
    finite_or_null,
    parse_json_document,
    extract_json_number,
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
    running_aggregate,
    repartition_into_chunks,
)
from tidegauge.sources.observations import read_observations

SERIES_KEY = ["asset", "metric"]


def _add_version_column(observations: DataFrame) -> DataFrame:
    """Drop rows with a null metric or event time, and add the `version` struct whose maximum is the latest record."""
    valid_df = observations.filter(
        F.col("metric").isNotNull() & F.col("event_time").isNotNull()
    )
    version = F.struct("ingested_at", finite_or_null(F.col("value")).alias("value"))
    return valid_df.select(*SERIES_KEY, "event_time", version.alias("version"))


def get_latest_values(observations: DataFrame) -> DataFrame:
    """Return the most recently ingested value per series and event time, breaking ties by the greater value.

    Uses an aggregate rather than a ranking window, so partial aggregation removes duplicates before the shuffle.
    """
    return (
        _add_version_column(observations)
        .groupBy("event_time", "asset", "metric")
        .agg(F.max("version").alias("latest"))
        .select("asset", "metric", "event_time", "latest.value", "latest.ingested_at")
    )


def get_range_partitioned_values(observations: DataFrame) -> DataFrame:
    """Return the same values as `get_latest_values`, partitioned into bounded ranges of series and event time."""
    latest_df = aggregate_by_key(
        _add_version_column(observations), [*SERIES_KEY, "event_time"], F.max
    )
    return latest_df.select(*SERIES_KEY, "event_time", "version.value")


def get_latest_values_with_position(observations: DataFrame) -> DataFrame:
    """Return the same values as `get_latest_values` with their `position`, deduplicated and sorted in one shuffle."""
    return number_rows(get_range_partitioned_values(observations), SERIES_KEY)


def staged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged observations that the models read: labels and value, one row per series and event time."""
    return stage(read_observations(spark, data_dir))


def stage(observations: DataFrame) -> DataFrame:
    """Deduplicate to the most recently ingested version per series and event time, keeping its label columns.

    Ties on ingestion time are broken by value and then by the label columns, so the result does not depend on
    row order.
    """
    version = F.struct(
        "ingested_at",
        "value",
        "source",
        "market_type",
        "metric_family",
        "unit",
        "timeframe",
    )
    return (
        observations.withColumn("value", finite_or_null(F.col("value")))
        .filter(F.col("metric").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("event_time", "asset", "metric")
        .agg(F.max(version).alias("latest"))
        .select(
            "latest.source",
            "latest.market_type",
            "asset",
            "metric",
            "latest.metric_family",
            "latest.value",
            "latest.unit",
            "latest.timeframe",
            "event_time",
        )
    )


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null observation of each series, regardless of its age."""
    observations = read_observations(spark, data_dir)
    return (
        get_latest_values(observations)
        .filter(F.col("value").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("event_time").alias("event_time"),
            F.max_by("value", "event_time").alias("value"),
            F.max_by("ingested_at", "event_time").alias("ingested_at"),
        )
    )


def series_trend_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with its change from the previous one and distance from the 200-row moving average."""
    observations = read_observations(spark, data_dir)
    series_df = get_latest_values_with_position(observations)

    # Spark recomputes a sliding frame for every row, so build the 200-row sum from ten 20-row sums.
    chunk_window = Window.partitionBy("chunk", *SERIES_KEY).orderBy("position")
    trailing_20_window = chunk_window.rowsBetween(-19, Window.currentRow)
    return (
        forward_fill(
            assign_overlapping_chunks(series_df, lookback=199),
            SERIES_KEY,
            {"filled_value": "value"},
        )
        .withColumn("previous", F.lag("value").over(chunk_window))
        .withColumn(
            "sum_of_20",
            F.when(
                F.count("value").over(trailing_20_window) == 20,
                F.sum("value").over(trailing_20_window),
            ),
        )
        .withColumn(
            "ma200",
            sum(
                F.lag("sum_of_20", offset).over(chunk_window)
                for offset in range(0, 200, 20)
            )
            / 200,
        )
        .filter(~F.col("is_copy"))
        .select(
            "asset",
            "metric",
            "event_time",
            "value",
            "filled_value",
            (F.col("value") - F.col("previous")).alias("delta"),
            (F.try_divide("value", "previous") - 1).alias("pct_change"),
            "ma200",
            (F.try_divide("value", "ma200") - 1).alias("distance"),
        )
    )


def series_rolling_zscore(
    spark: SparkSession, data_dir: str, size: int = 750
) -> DataFrame:
    """Compute each observation's z-score over the last `size` rows, and the expanding standard deviation."""
    observations = read_observations(spark, data_dir)
    series_df = get_latest_values_with_position(observations)
    expanding_std_df = expanding_deviation(
        assign_overlapping_chunks(series_df, lookback=size - 1),
        SERIES_KEY,
        "value",
        "expanding_std",
    )
    return (
        rolling_zscore(expanding_std_df, SERIES_KEY, "value", size)
        .filter(~F.col("is_copy"))
        .select("asset", "metric", "event_time", "zscore", "n_obs", "expanding_std")
    )


def series_rolling_percentile(
    spark: SparkSession, data_dir: str, size: int = 240
) -> DataFrame:
    """Compute each observation's percentile rank over the last `size` rows of its series, as a fraction up to 1."""
    observations = read_observations(spark, data_dir)
    series_df = get_latest_values_with_position(observations)
    return (
        rolling_percentile(
            repartition_into_chunks(series_df, lookback=size - 1),
            SERIES_KEY,
            "value",
            size,
        )
        .filter(~F.col("is_copy"))
        .select("asset", "metric", "event_time", "value", "percentile")
    )


def point_in_time_monthly(
    spark: SparkSession, data_dir: str, last_day: date = date(2026, 2, 18)
) -> DataFrame:
    """For each day and monthly series, compare the point-in-time observation with the latest one by event time.

    A monthly value is dated by the month it describes but arrives weeks later. `look_ahead` flags the days
    on which a backtest by event time would use a value that was not yet available (look-ahead bias).
    """
    observations = read_observations(spark, data_dir)
    versions_df = observations.filter(
        (F.col("timeframe") == "1mo")
        & F.col("metric").isNotNull()
        & F.col("event_time").isNotNull()
        & finite_or_null(F.col("value")).isNotNull()
    ).withColumns(
        {
            "dated_on": utc_date(F.col("event_time")),
            "ingested_on": utc_date(F.col("ingested_at")),
        }
    )

    # The result changes only on a version's event date and on its ingestion date. Aggregating to those
    # dates first limits each series to one row per day, regardless of how many versions it has.
    day = F.col("day")
    is_effective = F.col("dated_on") <= day
    is_ingested = F.col("ingested_on") <= day
    changes_df = (
        versions_df.withColumn("day", F.explode(F.array("dated_on", "ingested_on")))
        .filter(day <= F.lit(last_day))
        .groupBy("day", *SERIES_KEY)
        .agg(
            F.max(F.when(is_effective, F.col("event_time"))).alias("dated_time"),
            F.max(
                F.when(
                    is_effective & is_ingested,
                    F.struct("event_time", "ingested_at", "value"),
                )
            ).alias("known"),
            F.max(is_ingested).alias("has_loaded"),
        )
    )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    intervals_df = changes_df.withColumns(
        {
            **{
                name: F.max(name).over(series_window)
                for name in ("dated_time", "known", "has_loaded")
            },
            "until": F.coalesce(
                F.date_sub(F.lead("day").over(series_window), 1), F.lit(last_day)
            ),
        }
    )
    return intervals_df.filter(F.col("has_loaded")).select(
        "asset",
        "metric",
        F.explode(F.sequence("day", "until")).alias("as_of_date"),
        "dated_time",
        F.col("known.event_time").alias("known_time"),
        F.col("known.value").alias("known_value"),
        (~F.col("dated_time").eqNullSafe(F.col("known.event_time"))).alias(
            "look_ahead"
        ),
    )


def fund_flow_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract per-fund flows from the stored payloads, with each fund's running total and daily rank."""
    observations = read_observations(spark, data_dir)
    funds = F.try_variant_get(
        parse_json_document(spark, F.col("payload")), "$.etfs", "map<string, variant>"
    )

    reports_df = (
        observations.filter(
            (F.col("metric") == "btc_etf_net_flow") & F.col("event_time").isNotNull()
        )
        .filter(funds.isNotNull())
        .groupBy("event_time", "asset")
        .agg(F.max(F.struct("ingested_at", "payload"))["payload"].alias("payload"))
    )
    rank_window = Window.partitionBy("event_time", "asset").orderBy(F.desc("flow_musd"))
    flows_df = (
        reports_df.select(
            "asset", "event_time", F.explode(funds).alias("fund", "entry")
        )
        .select(
            "asset",
            "event_time",
            "fund",
            extract_json_number(F.col("entry")).alias("flow_musd"),
        )
        .filter(F.col("flow_musd").isNotNull())
        .withColumn("flow_rank", F.rank().over(rank_window))
    )

    fund_key = ["asset", "fund"]
    chunked_df = assign_overlapping_chunks(number_rows(flows_df, fund_key))
    totals_df = running_aggregate(
        chunked_df, fund_key, F.sum, {"cumulative_musd": F.col("flow_musd")}
    )
    return totals_df.select(
        "asset", "event_time", "fund", "flow_musd", "cumulative_musd", "flow_rank"
    )
