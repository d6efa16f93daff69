"""The model build, from the observation table to the published layer tables, and the daily run that orchestrates it.

One revised observation can change every later day of a layer, so a build always does a full refresh of a table.
"""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.partitioning import repartition_by_keys
from tidegauge.operators import laws
from tidegauge.operators.checks import (
    DEFAULT_NOW,
    find_missing_indicators,
    duplicate_indicator_days,
    stale_yield_legs,
    grade_freshness,
    overdue_signals,
    run_data_tests,
)
from tidegauge.operators.indicators import FORMULAS, build_indicators, add_signal_labels
from tidegauge.operators.layers import (
    SCORE_COLUMNS,
    compute_layer_scores,
    layer_table,
    get_active_signals,
    union_signals,
)
from tidegauge.plans.loader_runs import (
    deduplicate_valid_loads,
    map_payloads_to_observations,
    validate,
)
from tidegauge.plans.refresh import refresh
from tidegauge.rules import LAYER_BY_INDICATOR, LAYERS, RULES
from tidegauge.schemas import LAYER_TABLES, LOADER_PAYLOADS, VOCABULARY
from tidegauge.sources.folders import (
    allocate_version_dir,
    create_scratch_dir,
    create_shared_dir,
    get_table_paths,
)
from tidegauge.sources.merge import (
    apply_changes,
    compute_change_set,
    event_period,
    collect_periods,
    transform_periods,
)
from tidegauge.sources.observations import read_observations

log = logging.getLogger(__name__)

# Maps each selectable model to the indicators it depends on.
MODELS = {
    **{f"indicator_{name}": [name] for name in FORMULAS},
    **{
        f"{layer}_signals": [member.indicator for member in members]
        for layer, members in LAYERS.items()
    },
    **{
        f"{layer}_layer": [member.indicator for member in members]
        for layer, members in LAYERS.items()
    },
}


def build_validated_layer_table(layer: str, signals_df: DataFrame) -> DataFrame:
    """Build a built-in layer's wide table. Raise ValueError if column names, types or order differ from its schema."""
    layer_df = layer_table(
        signals_df, MODELS[f"{layer}_layer"], with_data_age=layer == "onchain"
    )
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in LAYER_TABLES[layer]
    ]
    if layer_df.dtypes != expected_dtypes:
        schema_diff = (
            sorted(set(layer_df.dtypes) ^ set(expected_dtypes)) or "their order"
        )
        raise ValueError(
            f"The {layer} layer departs from its declared columns in {schema_diff}"
        )
    return layer_df


def publish_layer(
    spark: SparkSession, data_dir: str, target_dir: str | None, layer: str
) -> DataFrame:
    """Build one layer from the observation table, replace its table in the target, and return the published table."""
    target_dir = target_dir or create_shared_dir(spark, "build")
    observations = read_observations(spark, data_dir, target_dir)
    indicators = build_indicators(observations, MODELS[f"{layer}_layer"])
    layer_df = build_validated_layer_table(layer, union_signals(indicators))

    version_dir = allocate_version_dir(spark, f"{target_dir}/{layer}_layer")
    layer_df.sortWithinPartitions("asset", "signal_date").write.parquet(version_dir)
    return spark.read.schema(LAYER_TABLES[layer]).parquet(version_dir)


def macro_layer(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the daily macro table, combining ten rate, liquidity, equity and volatility indicators in one signal."""
    return publish_layer(spark, data_dir, target_dir, "macro")


def crypto_liquidity_layer(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the daily liquidity table. An asset with both fund and exchange flows needs both for a score."""
    return publish_layer(spark, data_dir, target_dir, "crypto_liquidity")


def onchain_layer(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the daily on-chain table: four cycle indicators, the data age of each, and their weighted signal."""
    return publish_layer(spark, data_dir, target_dir, "onchain")


def build_models(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    only: Sequence[str] = (),
    indicators: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Publish the three layer tables, or the models in `only`, from one snapshot of the observation table.

    These and all their upstream models are returned by name and registered as temporary views. All layer schemas
    are validated before anything is written. Pass already scored `indicators` to reuse them.
    """
    selected_models = list(dict.fromkeys(only)) or [
        f"{layer}_layer" for layer in LAYERS
    ]
    if unknown_models := set(selected_models) - set(MODELS):
        raise ValueError(f"No such model: {', '.join(sorted(unknown_models))}")

    observations = read_observations(spark, data_dir, target_dir)
    required_indicators = sorted(
        {name for model in selected_models for name in MODELS[model]}
    )
    indicators = indicators or build_indicators(observations, required_indicators)
    models = {
        f"indicator_{name}": add_signal_labels(scored_df, RULES[name])
        for name, scored_df in indicators.items()
    }
    for layer, members in LAYERS.items():
        if f"{layer}_signals" in selected_models or f"{layer}_layer" in selected_models:
            models[f"{layer}_signals"] = union_signals(indicators, {layer: members})
        if f"{layer}_layer" in selected_models:
            layer_df = build_validated_layer_table(layer, models[f"{layer}_signals"])
            models[f"{layer}_layer"] = layer_df.sortWithinPartitions(
                "asset", "signal_date"
            )

    def publish_model(name: str) -> DataFrame:
        version_dir = allocate_version_dir(spark, f"{target_dir}/{name}")
        models[name].write.parquet(version_dir)
        return spark.read.schema(models[name].schema).parquet(version_dir)

    # The tables are independent, so write them concurrently to improve cluster utilization.
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(publish_model), name)
            for name in selected_models
        }
    models.update({name: future.result() for name, future in futures.items()})

    for name, model in models.items():
        model.createOrReplaceTempView(name)
    return models


def published_scores(models: Mapping[str, DataFrame]) -> DataFrame:
    """Union the scores of the three wide layer tables into one long-format table."""
    score_dfs = [
        models[f"{layer}_layer"].select(
            "asset", F.lit(layer).alias("layer"), "signal_date", *SCORE_COLUMNS
        )
        for layer in LAYERS
    ]
    return reduce(DataFrame.unionByName, score_dfs)


def build_all_layers(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run the full model build and return the published scores, one row per asset, layer and day."""
    return published_scores(
        build_models(spark, data_dir, target_dir or create_shared_dir(spark, "build"))
    )


def find_blocking_violations(model_rows_df: DataFrame, days: DataFrame) -> DataFrame:
    """Return the violations that block publishing, each with its `asset`, `layer`, `check_name` and JSON `details`."""
    is_violation = ~F.col("holds")
    violations_by_check = {
        "check_stack_grain": duplicate_indicator_days(model_rows_df),
        "check_warmup": overdue_signals(model_rows_df),
        "check_trailing_imputation": stale_yield_legs(
            model_rows_df.filter(F.col("indicator") == "yield_curve")
        ).withColumn("indicator", F.lit("yield_curve")),
        "check_layer_complete": find_missing_indicators(model_rows_df),
        "check_model_invariants": laws.invariant_verdicts(model_rows_df, days).filter(
            is_violation
        ),
        "check_indicator_formulas": laws.formula_verdicts(model_rows_df).filter(
            is_violation
        ),
        "check_output_domains": laws.domain_verdicts(model_rows_df, days).filter(
            is_violation
        ),
        "check_model_columns": laws.key_verdicts(model_rows_df, days).filter(
            is_violation
        ),
    }
    layer_by_indicator = F.map_from_arrays(
        F.lit(list(LAYER_BY_INDICATOR)), F.lit(list(LAYER_BY_INDICATOR.values()))
    )
    violation_dfs = [
        check_df.select(
            "asset",
            (
                "layer"
                if "layer" in check_df.columns
                else layer_by_indicator[F.col("indicator")].alias("layer")
            ),
            F.lit(check_name).alias("check_name"),
            F.to_json(
                F.struct("*").dropFields("asset", "layer", "holds"), {"timeZone": "UTC"}
            ).alias("details"),
        )
        for check_name, check_df in violations_by_check.items()
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def publish_tested_layers(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stage and test the layers, then publish each asset's layer only if it has no violations (write-audit-publish).

    A blocked asset keeps its existing rows in that layer's table and does not block other assets. Violations are
    written to `layer_violations`. The decision per asset and layer is written to `layer_decisions` and returned.
    """
    target_dir = target_dir or create_shared_dir(spark, "tested-build")
    observations = read_observations(spark, data_dir, target_dir)

    staging_dir = create_scratch_dir(spark, "candidate")
    laws.model_rows(build_indicators(observations)).write.parquet(f"{staging_dir}/rows")
    model_rows_df = spark.read.parquet(f"{staging_dir}/rows")
    layer_dfs = [
        build_validated_layer_table(
            layer, model_rows_df.filter(F.col("layer") == layer)
        ).withColumn("layer", F.lit(layer))
        for layer in LAYERS
    ]
    daily_layers_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_dfs
    )
    daily_layers_df.write.parquet(f"{staging_dir}/days")
    daily_layers_df = spark.read.parquet(f"{staging_dir}/days")

    violations_dir = allocate_version_dir(spark, f"{target_dir}/layer_violations")
    find_blocking_violations(model_rows_df, daily_layers_df).write.parquet(
        violations_dir
    )

    decisions_dir = allocate_version_dir(spark, f"{target_dir}/layer_decisions")
    is_blocked = F.count("check_name") > 0
    # Collecting check names makes a task sort its entire input, so pre-aggregate to one count per check.
    (
        model_rows_df.select("asset", "layer")
        .unionByName(
            daily_layers_df.select("asset", "layer", "signal_date"),
            allowMissingColumns=True,
        )
        .unionByName(spark.read.parquet(violations_dir), allowMissingColumns=True)
        .groupBy("asset", "layer", "check_name")
        .agg(
            F.count("check_name").alias("n_violations"),
            F.count("signal_date").alias("n_days"),
        )
        .groupBy("asset", "layer")
        .agg(
            F.when(is_blocked, "held").otherwise("published").alias("status"),
            F.sum("n_violations").alias("n_violations"),
            F.when(
                is_blocked, F.array_join(F.sort_array(F.collect_set("check_name")), ",")
            ).alias("failed_checks"),
            F.sum("n_days").alias("days_built"),
            F.when(is_blocked, 0).otherwise(F.sum("n_days")).alias("days_published"),
        )
        .write.parquet(decisions_dir)
    )
    decisions_df = spark.read.parquet(decisions_dir)

    for layer, schema in LAYER_TABLES.items():
        table_dir = f"{target_dir}/{layer}_layer"
        is_current_layer = F.col("layer") == layer
        blocked_df = decisions_df.filter(
            is_current_layer & (F.col("status") == "held")
        ).select(F.col("asset").alias("held_asset"))
        join_condition = F.col("asset").eqNullSafe(F.col("held_asset"))
        passed_df = (
            daily_layers_df.filter(is_current_layer)
            .select(*schema.names)
            .join(blocked_df, join_condition, "left_anti")
        )
        existing_df = spark.read.schema(schema).parquet(
            *get_table_paths(spark, table_dir)
        )
        layer_df = repartition_by_keys(
            passed_df.unionByName(
                existing_df.join(blocked_df, join_condition, "left_semi")
            ),
            ["asset"],
        )
        layer_df.sortWithinPartitions("asset", "signal_date").write.parquet(
            allocate_version_dir(spark, table_dir)
        )
    return decisions_df


def rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily scores that ingesting the pending loader payloads would add, remove or change.

    A changed day appears twice, with `side` old and new. Neither build modifies the published tables.
    """
    stored_df = read_observations(spark, data_dir)
    payloads_df = spark.read.schema(LOADER_PAYLOADS).parquet(
        f"{data_dir}/loader_payloads.parquet"
    )
    vocabulary_df = spark.read.schema(VOCABULARY).parquet(
        f"{data_dir}/vocabulary.parquet"
    )

    batch_df = deduplicate_valid_loads(
        validate(map_payloads_to_observations(payloads_df), vocabulary_df)
    )
    pending_dir = create_scratch_dir(spark, "pending")
    batch_df.write.parquet(f"{pending_dir}/batch")
    batch_df = spark.read.schema(batch_df.schema).parquet(f"{pending_dir}/batch")

    # Only stored rows in the batch's periods can match, so exclude the rest of the history from the join.
    periods = collect_periods(batch_df)
    changes_df = compute_change_set(
        stored_df.filter(event_period().isin(periods)), batch_df
    )
    changes_df.write.parquet(f"{pending_dir}/changes")
    changes_df = spark.read.schema(changes_df.schema).parquet(f"{pending_dir}/changes")
    merged_df = transform_periods(
        stored_df, periods, partial(apply_changes, changes=changes_df)
    )

    def build_scores(side: str, observations: DataFrame) -> DataFrame:
        scores_df = compute_layer_scores(
            get_active_signals(union_signals(build_indicators(observations)))
        ).checkpoint()
        log.info(
            "Rows per layer in the %s build: %s",
            side,
            dict(scores_df.groupBy("layer").count().collect()),
        )
        return scores_df.withColumn("side", F.lit(side))

    with ThreadPoolExecutor() as pool:
        old_future = pool.submit(
            inheritable_thread_target(spark)(build_scores), "old", stored_df
        )
        new_future = pool.submit(
            inheritable_thread_target(spark)(build_scores), "new", merged_df
        )

    # Rows are unique within each build, so a row that occurs once in the union exists in only one build.
    comparison_columns = ["asset", "layer", "signal_date", *SCORE_COLUMNS]
    return (
        repartition_by_keys(
            old_future.result().unionByName(new_future.result()),
            ["asset", "signal_date"],
        )
        .groupBy(*comparison_columns)
        .agg(F.count("*").alias("n_builds"), F.min("side").alias("side"))
        .filter(F.col("n_builds") == 1)
        .select("side", *comparison_columns)
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run the daily pipeline: refresh, rebuild the layers, run the tests, then publish and return `newest_readings`.

    Failed loads, late feeds and failed checks are reported in `refresh_loads`, `source_freshness`, `data_tests`
    and `model_tests` without removing any rows. Every stage is idempotent, so an interrupted run can be retried.
    """
    target_dir = target_dir or create_shared_dir(spark, "daily-run")
    refresh(spark, data_dir, target_dir)
    observations = read_observations(spark, target_dir)
    indicators = build_indicators(observations)
    models = build_models(spark, data_dir, target_dir, indicators=indicators)

    freshness_df = grade_freshness(observations, now)
    freshness_dir = allocate_version_dir(spark, f"{target_dir}/source_freshness")
    freshness_df.write.parquet(freshness_dir)
    status_counts_df = (
        spark.read.schema(freshness_df.schema)
        .parquet(freshness_dir)
        .groupBy("status")
        .count()
    )
    log.info(
        "Source freshness: %s. The blocks are listed in %s",
        dict(status_counts_df.collect()),
        freshness_dir,
    )

    layers = {layer: models[f"{layer}_layer"] for layer in LAYERS}
    test_results_df = run_data_tests(
        spark, data_dir, target_dir, now=now, indicators=indicators, layers=layers
    )
    test_results_df.write.parquet(
        allocate_version_dir(spark, f"{target_dir}/data_tests")
    )

    layer_window = Window.partitionBy("asset", "layer").orderBy("signal_date")
    scored_date = F.when(F.col("layer_signal").isNotNull(), F.col("signal_date"))
    latest_df = (
        published_scores(models)
        .withColumn("previous_signal", F.lag("layer_signal").over(layer_window))
        .withColumn("last_scored_date", F.max(scored_date).over(layer_window))
        .withColumn("next_date", F.lead("signal_date").over(layer_window))
        .filter(F.col("next_date").isNull())
        .drop("next_date")
    )
    version_dir = allocate_version_dir(spark, f"{target_dir}/newest_readings")
    latest_df.write.parquet(version_dir)
    return spark.read.schema(latest_df.schema).parquet(version_dir)
