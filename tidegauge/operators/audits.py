"""Audit reports that analysts use to validate the stored series and the indicators."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.expressions import (
    SECONDS_PER_DAY,
    band_score,
    parse_decimal,
    finite_or_null,
    parse_json_document,
    extract_json_number,
    score_to_signal,
    utc_date,
)
from tidegauge.functions.partitioning import aggregate_by_key, repartition_by_keys
from tidegauge.functions.windows import number_rows
from tidegauge.operators.indicators import (
    ONCHAIN_MEASURES,
    build_indicators,
    union_measures,
)
from tidegauge.operators.layers import union_signals
from tidegauge.operators.series import SERIES_KEY, get_latest_values
from tidegauge.rules import REFRESH_WINDOW_DAYS, RULES
from tidegauge.schemas import MARKET_PERIODS
from tidegauge.sources.observations import read_observations

# Days are joined to periods by year. Later years are clamped to this one, and open-ended periods extend through it.
LAST_YEAR = 2100

# Fallback payload keys for a record's value, in priority order, for providers that do not use the metric name.
FIGURE_KEYS = ["value", "OBS_VALUE", "Close", "total"]


def join_periods(df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Join each row to every period that contains its `day`, adding `period_name`.

    Exploding the periods by year turns the range join into an equi-join. The periods table is small and manually
    maintained, so Spark broadcasts it automatically based on its size.
    """
    last_year = F.lit(LAST_YEAR)
    years = F.sequence(
        F.least(F.year("start_date"), last_year), F.least(F.year("end_date"), last_year)
    )
    day, end_date = F.col("day"), F.col("end_date")
    return (
        df.withColumn("year", F.least(F.year(day), last_year))
        .join(periods_df.withColumn("year", F.explode(years)), "year")
        .filter((day >= F.col("start_date")) & (end_date.isNull() | (day <= end_date)))
        .select(*df.columns, "period_name")
    )


# Stored series audits


def continuity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' grain, duplicates, missing values and gaps. Gaps are in calendar days regardless of cadence."""
    observations_df = read_observations(spark, data_dir)
    n_observations = observations_df.count()
    event_key = [*SERIES_KEY, "event_time"]
    counts_df = observations_df.filter(
        F.col("metric").isNotNull() & F.col("event_time").isNotNull()
    ).select(
        *event_key,
        F.lit(1).alias("n_rows"),
        finite_or_null(F.col("value")).isNull().cast("int").alias("n_missing_values"),
    )
    event_counts_df = aggregate_by_key(counts_df, event_key, F.sum).withColumn(
        "day", utc_date(F.col("event_time"))
    )
    partitioned_df = repartition_by_keys(
        event_counts_df, [*SERIES_KEY, "day"], n_observations
    )
    is_off_midnight = F.unix_micros("event_time") % (SECONDS_PER_DAY * 1_000_000) != 0
    daily_counts_df = partitioned_df.groupBy(*SERIES_KEY, "day").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - 1).alias("n_duplicates"),
        F.sum(F.when(is_off_midnight, F.col("n_rows")).otherwise(0)).alias(
            "n_off_midnight"
        ),
        F.sum("n_missing_values").alias("n_missing_values"),
    )

    # Each series now has one row per day, so even a high-frequency series fits in one window partition.
    previous_day = F.lag("day").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
    return (
        repartition_by_keys(daily_counts_df, SERIES_KEY, n_observations)
        .withColumn(
            "gap", F.zeroifnull(F.datediff("day", previous_day) - 1).cast("long")
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_dates"),
            F.sum("n_duplicates").alias("n_duplicates"),
            F.sum("n_off_midnight").alias("n_off_midnight"),
            F.sum("n_missing_values").alias("n_missing_values"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def revision_delays(
    spark: SparkSession, data_dir: str, window_days: int = REFRESH_WINDOW_DAYS
) -> DataFrame:
    """Report revision counts and delays per source and metric, to check whether the refresh window is long enough.

    An observation is revised if its source's latest value differs from its first. The delay is the number of days from
    the event date to the first ingestion of that latest value. A delay of `window_days` or more requires a backfill.
    """
    observations_df = read_observations(spark, data_dir)
    observation_key = ["event_time", "source", *SERIES_KEY]
    versions_df = (
        observations_df.withColumn("value", finite_or_null(F.col("value")))
        .dropna(subset=["metric", "event_time", "value"])
        .groupBy(*observation_key, "value")
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    history_df = versions_df.groupBy(*observation_key).agg(
        F.min(F.struct("first_seen", "value")).alias("original"),
        F.max(F.struct("last_seen", "value", "first_seen")).alias("final"),
    )

    is_revised = F.col("final.value") != F.col("original.value")
    delay_days = F.when(
        is_revised,
        F.datediff(utc_date(F.col("final.first_seen")), utc_date(F.col("event_time"))),
    )
    relative_change = F.when(
        is_revised, F.abs(F.try_divide("final.value", "original.value") - 1)
    )
    return history_df.groupBy("source", "metric").agg(
        F.count("*").alias("n_observations"),
        F.count_if(is_revised).alias("n_revised"),
        F.count_if(delay_days >= window_days).alias("n_beyond_window"),
        F.max(delay_days).alias("max_delay_days"),
        F.max(relative_change).alias("max_relative_change"),
    )


def period_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max with their earliest timestamps, the exact median and the mean, per series and period."""
    observations_df = read_observations(spark, data_dir)
    periods_df = spark.read.schema(MARKET_PERIODS).parquet(
        f"{data_dir}/market_periods.parquet"
    )
    group_cols = [*SERIES_KEY, "period_name"]
    values_df = get_latest_values(observations_df).filter(F.col("value").isNotNull())
    values_df = join_periods(
        values_df.withColumn("day", utc_date(F.col("event_time"))), periods_df
    )

    # Spark's exact median buffers a whole group in one task. Ranking the values with a distributed sort instead
    # puts the middle values at known positions, which a join can look up.
    ranked_df = number_rows(
        values_df.select(*group_cols, "value", "event_time"), [*group_cols, "value"]
    )
    summary_df = ranked_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        F.min_by("event_time", "position").alias("min_time"),
        F.max("value").alias("max_value"),
        F.min_by("event_time", F.struct(-F.col("value"), "event_time")).alias(
            "max_time"
        ),
        F.avg("value").alias("mean_value"),
        ((F.min("position") + F.max("position")) / 2).alias("middle"),
    )
    lower_df = ranked_df.select(
        F.col("position").alias("lower_position"), F.col("value").alias("lower_value")
    )
    upper_df = ranked_df.select(
        F.col("position").alias("upper_position"), F.col("value").alias("upper_value")
    )
    return (
        summary_df.join(lower_df, F.floor("middle") == F.col("lower_position"))
        .join(upper_df, F.ceil("middle") == F.col("upper_position"))
        .withColumn("median_value", (F.col("lower_value") + F.col("upper_value")) / 2)
        .select(
            *group_cols,
            "n_values",
            "min_value",
            "min_time",
            "max_value",
            "max_time",
            "median_value",
            "mean_value",
        )
    )


def audit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored values with the providers' raw payloads, per metric.

    Missing and unparsable payloads are counted separately so that they are not mistaken for matches.
    """
    observations_df = read_observations(spark, data_dir)
    fields = F.col("fields")
    payload_value = F.coalesce(
        fields[F.col("metric")], *[fields[key] for key in FIGURE_KEYS]
    )
    fund_flows = F.map_values(fields["etfs"].try_cast("map<string, variant>"))
    total_fund_flow = F.aggregate(
        fund_flows,
        F.lit(0.0),
        lambda acc, flow: acc + F.zeroifnull(extract_json_number(flow)),
    )

    parsed_df = (
        observations_df.filter(F.col("metric").isNotNull())
        .withColumn(
            "fields",
            parse_json_document(spark, F.col("payload")).try_cast(
                "map<string, variant>"
            ),
        )
        .select(
            "metric",
            F.col("payload").isNotNull().alias("has_payload"),
            fields.isNotNull().alias("is_parsed"),
            finite_or_null(F.col("value")).alias("value"),
            parse_decimal(payload_value.try_cast("string")).alias("figure"),
            F.abs(total_fund_flow - extract_json_number(fields["total"])).alias(
                "fund_gap"
            ),
        )
    )
    abs_diff = F.abs(F.col("value") - F.col("figure"))
    return parsed_df.groupBy("metric").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("has_payload")).alias("n_without"),
        F.count_if(F.col("has_payload") & ~F.col("is_parsed")).alias("n_unparsable"),
        F.count(abs_diff).alias("n_compared"),
        F.count_if(abs_diff > 1e-9 * F.greatest(F.abs("value"), F.abs("figure"))).alias(
            "n_value_mismatch"
        ),
        F.count_if(F.col("fund_gap") > 0.05).alias("n_fund_mismatch"),
    )


# Cross-checks against a second provider


def reconcile_provider_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the derived on-chain measures with the values published by a second provider."""
    observations_df = read_observations(spark, data_dir)
    measures = {
        "btc_nupl": "nupl",
        "btc_mvrv_zscore": "mvrv_z",
        "btc_realized_price": "realized_price",
    }

    # The second provider's series use the indicator names as their metric names.
    published_df = get_latest_values(
        observations_df.filter(F.col("metric").isin(*measures))
    )
    pairs_df = (
        union_measures(observations_df, measures)
        .unionByName(
            published_df.withColumnRenamed("metric", "indicator"),
            allowMissingColumns=True,
        )
        .groupBy("asset", "indicator", "event_time")
        .agg(F.max("measure").alias("derived"), F.max("value").alias("published"))
        .dropna(subset=["derived", "published"])
    )

    derived = F.col("derived")
    published = F.col("published")
    abs_diff = F.abs(derived - published)
    both_vary = (F.min(derived) < F.max(derived)) & (
        F.min(published) < F.max(published)
    )
    correlation = F.try_divide(
        F.covar_pop(derived, published), F.stddev_pop(derived) * F.stddev_pop(published)
    )
    # Realized price has no bands of its own, so its mismatch count stays null.
    is_band_mismatch = F.coalesce(
        *[
            F.when(
                F.col("indicator") == name,
                band_score(derived, RULES[name]) != band_score(published, RULES[name]),
            )
            for name in ("btc_nupl", "btc_mvrv_zscore")
        ]
    )
    return pairs_df.groupBy("asset", "indicator").agg(
        F.count("*").alias("n_pairs"),
        F.max(abs_diff).alias("max_abs_diff"),
        F.max(F.try_divide(abs_diff, F.abs(derived))).alias("max_rel_diff"),
        F.when(both_vary, correlation).alias("correlation"),
        F.sum(is_band_mismatch.cast("int")).alias("band_mismatches"),
    )


def provider_date_shift(
    spark: SparkSession, data_dir: str, max_shift: int = 21, min_pairs: int = 30
) -> DataFrame:
    """Detect a date shift in the second provider's series by comparing it with the derived series at each day offset."""
    observations_df = read_observations(spark, data_dir)
    derived_df = build_indicators(observations_df, ["btc_nupl"])["btc_nupl"].select(
        "asset", "event_time", "nupl"
    )
    published_df = get_latest_values(
        observations_df.filter(F.col("metric") == "btc_nupl")
    ).select("asset", "event_time", "value")
    combined_df = derived_df.unionByName(
        published_df, allowMissingColumns=True
    ).withColumns(
        {
            "day": F.unix_date(utc_date(F.col("event_time"))),
            "time_of_day": F.pmod(
                F.unix_micros("event_time"), F.lit(SECONDS_PER_DAY * 1_000_000)
            ),
        }
    )

    # Timestamps whole days apart share a time of day. Partitioning by it bounds partition size by the number of days,
    # even for a high-frequency series, and lets one window find the matches at all offsets without a join.
    shift_window = (
        Window.partitionBy("asset", "time_of_day")
        .orderBy("day")
        .rangeBetween(-max_shift, max_shift)
    )
    published_record = F.when(
        F.col("value").isNotNull(),
        F.struct(F.col("day").alias("published_day"), "value"),
    )
    shift_errors_df = (
        combined_df.withColumn(
            "partners", F.collect_list(published_record).over(shift_window)
        )
        .filter(F.col("nupl").isNotNull())
        .select("asset", "day", "nupl", F.inline("partners"))
        .groupBy("asset", (F.col("published_day") - F.col("day")).alias("shift_days"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(F.abs(F.col("nupl") - F.col("value"))).alias("mean_abs_diff"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )
    # Round so that floating-point summation order cannot break ties between equally good shifts.
    rank_window = Window.partitionBy("asset").orderBy(
        F.round("mean_abs_diff", 13), F.abs("shift_days"), "shift_days"
    )
    return shift_errors_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


# Indicator audits


def nearest_to_band_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest observation on each side of every on-chain band edge, to verify that the score changes there."""
    observations_df = read_observations(spark, data_dir)

    # Only the lowest and the highest observation of a band can be nearest to an edge.
    measure = F.col("measure")
    observation = F.struct("event_time", "measure")
    candidates_df = (
        union_measures(observations_df, ONCHAIN_MEASURES)
        .filter(measure.isNotNull())
        .groupBy("asset", "indicator", "normalized_value")
        .agg(
            F.min_by(observation, F.struct(measure, "event_time")).alias("lowest"),
            F.min_by(observation, F.struct(-measure, "event_time")).alias("highest"),
        )
        .select(
            "asset",
            "indicator",
            "normalized_value",
            F.inline(F.array("lowest", "highest")),
        )
    )

    indicators = list(ONCHAIN_MEASURES)
    edges_by_indicator = F.map_from_arrays(
        F.lit(indicators), F.lit([list(RULES[name].edges) for name in indicators])
    )
    is_above = measure >= F.col("edge")
    proximity_sort_key = F.struct(
        F.when(is_above, measure).otherwise(-measure), "event_time"
    )
    return (
        candidates_df.withColumn(
            "edge", F.explode(edges_by_indicator[F.col("indicator")])
        )
        .groupBy(
            "asset",
            "indicator",
            "edge",
            F.when(is_above, "at_or_above").otherwise("below").alias("side"),
        )
        .agg(
            F.min_by(
                F.struct("event_time", "measure", "normalized_value"),
                proximity_sort_key,
            ).alias("nearest")
        )
        .select(
            "asset",
            "indicator",
            F.col("edge").cast("decimal(9, 2)"),
            "side",
            "nearest.*",
        )
    )


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each indicator's rows by band and signal, per year. Unscored rows form a separate band."""
    observations_df = read_observations(spark, data_dir)
    band_counts_df = (
        union_signals(build_indicators(observations_df))
        .groupBy(
            "asset", "indicator", F.year("event_date").alias("year"), "normalized_value"
        )
        .agg(F.count("*").alias("n_rows"))
        .withColumn("signal", score_to_signal(F.col("normalized_value")))
    )
    partition_cols = ["asset", "indicator", "year"]
    return band_counts_df.select(
        *partition_cols,
        F.col("normalized_value").cast("decimal(2, 1)"),
        "signal",
        "n_rows",
        (
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*partition_cols))
        ).alias("band_share"),
        F.sum("n_rows")
        .over(Window.partitionBy(*partition_cols, "signal"))
        .alias("signal_rows"),
    )


def signal_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each pair of cycle indicators gives different or opposite signals, per named period."""
    observations_df = read_observations(spark, data_dir)
    periods_df = spark.read.schema(MARKET_PERIODS).parquet(
        f"{data_dir}/market_periods.parquet"
    )
    indicators = sorted([*ONCHAIN_MEASURES, "btc_realized_price"])
    scores_df = union_measures(
        observations_df, dict.fromkeys(indicators, "normalized_value")
    )
    sign = F.signum("normalized_value")
    daily_signs_df = scores_df.groupBy(
        "asset", utc_date(F.col("event_time")).alias("day")
    ).agg(
        *[
            F.max_by(
                sign, F.when(F.col("indicator") == name, F.col("event_time"))
            ).alias(name)
            for name in indicators
        ]
    )

    # With the five signs pivoted into columns, all ten pairwise comparisons run in a single aggregation.
    comparisons = []
    for indicator_a, indicator_b in combinations(indicators, 2):
        sign_diff = F.abs(F.col(indicator_a) - F.col(indicator_b))
        comparisons.append(
            F.struct(
                F.lit(indicator_a).alias("indicator_a"),
                F.lit(indicator_b).alias("indicator_b"),
                F.count(sign_diff).alias("n_days"),
                F.avg((sign_diff > 0).cast("int")).alias("share_different"),
                F.avg((sign_diff == 2).cast("int")).alias("share_opposite"),
            )
        )
    return (
        join_periods(daily_signs_df, periods_df)
        .groupBy("asset", "period_name")
        .agg(F.array(*comparisons).alias("comparisons"))
        .select("asset", "period_name", F.inline("comparisons"))
        .filter(F.col("n_days") > 0)
    )


def indicator_history_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indicator's date range, first signal date, warm-up row count and null signals after warm-up."""
    observations_df = read_observations(spark, data_dir)
    signals_df = union_signals(build_indicators(observations_df), carried=["position"])
    first_scored_position = F.min(F.when(F.col("has_signal"), F.col("position")))
    warmup_rows = F.coalesce(first_scored_position - F.min("position"), F.count("*"))
    return (
        signals_df.withColumn("has_signal", F.col("signal").isNotNull())
        .groupBy("asset", "indicator")
        .agg(
            F.min("event_date").alias("history_from"),
            F.max("event_date").alias("history_to"),
            F.min(F.when(F.col("has_signal"), F.col("event_date"))).alias(
                "signal_from"
            ),
            F.count("*").alias("n_rows"),
            warmup_rows.alias("warmup_rows"),
            (F.count_if(~F.col("has_signal")) - warmup_rows).alias("later_null_rows"),
        )
    )
