"""Tests that larger inputs produce more partitions rather than larger ones, without changing the results."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.tables import (
    assert_same_rows,
    make_daily_observations,
    make_observation,
    collect_rows,
    write_tables,
)
from tidegauge.functions import partitioning
from tidegauge.operators import checks, layers
from tidegauge.operators.indicators import build_indicators
from tidegauge.operators.layers import get_active_signals, union_signals
from tidegauge.plans.build import publish_tested_layers
from tidegauge.schemas import MARKET_METRICS, REFERENCE_POINTS


def max_partition_size(df) -> int:
    return df.rdd.glom().map(len).max()


@pytest.mark.parametrize("n_rows", [4_000, 16_000])
def test_aggregate_by_key_bounds_partition_size_with_skewed_key(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 500)
    skewed_df = spark.range(n_rows).select(
        (F.col("id") * (F.col("id") % 2)).alias("key"), F.lit(1).alias("n")
    )
    aggregated_df = partitioning.aggregate_by_key(skewed_df, ["key"], F.sum)
    assert dict(aggregated_df.collect()) == {0: n_rows // 2} | dict.fromkeys(
        range(1, n_rows, 2), 1
    )
    assert max_partition_size(aggregated_df) <= 2 * partitioning.ROWS_PER_TASK


def test_get_active_signals_bounds_partition_size_with_many_assets(spark, monkeypatch):
    stored = [
        row
        for n in range(200)
        for row in make_daily_observations(
            "btc_sopr", [0.9, ..., 1.1, None, 1.0, 1.2], asset=f"A{n}"
        )
    ]
    observations_df = spark.createDataFrame(stored, MARKET_METRICS)

    def build_active_signals():
        return get_active_signals(
            union_signals(build_indicators(observations_df, ["btc_sopr"]))
        )

    expected = collect_rows(build_active_signals())
    assert len(expected) == 1_200
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 50)
    active_signals_df = build_active_signals()
    assert_same_rows(active_signals_df, expected)
    assert max_partition_size(active_signals_df) <= 3 * partitioning.ROWS_PER_TASK


def test_publish_tested_layers_uses_hash_aggregate_and_bounds_file_size(
    spark, monkeypatch, tmp_path, written_plans
):
    metrics = ["btc_etf_net_flow", "btc_exchange_inflow", "btc_exchange_outflow"]
    stored = [
        row
        for n in range(200)
        for metric in metrics
        for row in make_daily_observations(metric, [1.0, 2.0, 3.0], asset=f"A{n}")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        market_metrics=stored
        + make_daily_observations(metrics[0], [1.0, 2.0], asset=None),
    )
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 400)

    # Read all of a table's files in one scan task, simulating a large table with many well-compressed files per task.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    decisions_df = publish_tested_layers(session, data_dir, str(tmp_path / "target"))

    assert {row.asset: row[2:] for row in decisions_df.collect()} == {
        None: ("held", 1, "check_layer_complete", 2, 0),
        **{f"A{n}": ("published", 0, None, 3, 3) for n in range(200)},
    }
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("target/crypto_liquidity_layer/*/*.parquet")
    ]
    assert sum(row_counts) == 600
    assert max(row_counts) <= partitioning.ROWS_PER_TASK
    (plan,) = [
        plan
        for path, plan in written_plans.items()
        if f"{tmp_path}/target/layer_decisions" in path
    ]
    assert (
        re.findall(r"^\(\d+\) (\w*Aggregate)", plan, re.MULTILINE)[0] == "HashAggregate"
    )


def test_overdue_signals_bounds_partition_size(spark, monkeypatch):
    assets = [None, *[f"A{n}" for n in range(199)]]
    stored = [
        row
        for asset in assets
        for row in make_daily_observations(
            "fed_liquidity", [1.0, None, 2.0, 3.0], asset=asset
        )
    ]
    indicators = build_indicators(
        spark.createDataFrame(stored, MARKET_METRICS), ["fed_balance_sheet"]
    )

    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    overdue_df = checks.overdue_signals(union_signals(indicators, carried=["position"]))
    expected = [
        {"asset": asset, "row_position": position}
        for asset in assets
        for position in (2, 3)
    ]
    assert_same_rows(overdue_df.select("asset", "row_position"), expected)
    assert max_partition_size(overdue_df) <= partitioning.ROWS_PER_TASK


def test_find_missing_indicators_uses_only_hash_aggregates(spark, capsys):
    rows = [
        (None, "btc_etf_net_flow"),
        ("A", "btc_etf_net_flow"),
        ("A", "btc_exchange_net_flow"),
        ("B", None),
    ] * 2
    missing_df = checks.find_missing_indicators(
        spark.createDataFrame(rows, "asset string, indicator string")
    )
    assert missing_df.collect() == [(None, "crypto_liquidity", "btc_exchange_net_flow")]
    missing_df.explain()
    assert set(re.findall(r"\w+Aggregate", capsys.readouterr().out)) == {
        "HashAggregate"
    }


def test_duplicate_timestamp_check_bounds_partition_size_with_skewed_key(
    spark, monkeypatch
):
    source_values = [
        ("Desk", 0.0),
        ("Desk", -0.0),
        ("Wire", 1.0),
        ("Wire", float("nan")),
    ]
    copies_by_asset = {None: 100} | {f"A{n}": 1 for n in range(300)}
    stored = [
        make_observation("vix", "2020-01-01", value, asset=asset, source=source)
        for asset, n in copies_by_asset.items()
        for source, value in source_values * n
    ]
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    duplicates_df = checks.repeated_instants(
        spark.createDataFrame(
            stored + make_daily_observations("vix", [1.0, 2.0]), MARKET_METRICS
        )
    )
    expected = [
        {"asset": asset, "n_rows": 4 * n, "n_sources": 2, "n_values": 2}
        for asset, n in copies_by_asset.items()
    ]
    assert_same_rows(duplicates_df.drop("metric", "event_time"), expected)
    assert max_partition_size(duplicates_df) <= partitioning.ROWS_PER_TASK


def test_find_reference_mismatches_bounds_partition_size(spark, monkeypatch):
    assets = [None, *[f"A{n}" for n in range(199)]]
    stored = [
        row
        for asset in assets
        for row in make_daily_observations("btc_sopr", [0.99, None], asset=asset)
    ]
    signals_df = union_signals(
        build_indicators(spark.createDataFrame(stored, MARKET_METRICS), ["btc_sopr"])
    )
    base_point = {
        "indicator_name": "btc_sopr",
        "expected_signal": "NEUTRAL",
        "expected_normalized_value": 0.0,
    }
    reference_points = [
        base_point
        | {"point_id": 3 * n + day, "asset": asset, "event_date": date(2020, 1, day)}
        for n, asset in enumerate(assets)
        for day in (1, 2, 3)
    ]

    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    mismatches_df = checks.find_reference_mismatches(
        signals_df,
        spark.createDataFrame(reference_points, REFERENCE_POINTS).coalesce(1),
    )
    expected = [
        {"asset": asset, "event_date": date(2020, 1, day), "problem": problem}
        for asset in assets
        for day, problem in [(2, "mismatch"), (3, "no_row")]
    ]
    assert_same_rows(mismatches_df.select("asset", "event_date", "problem"), expected)
    assert max_partition_size(mismatches_df) <= partitioning.ROWS_PER_TASK


SPARSE_ASSETS = [None, *[f"A{n}" for n in range(159)]]
CALENDAR_DAYS = 100


@pytest.fixture
def sparse_dir(tmp_path, monkeypatch) -> str:
    """Write synthetic sparse series that fit in one task but need sixteen once expanded to daily rows.

    Each series is bullish until its first observation expires after eleven days, and bearish on its last day.
    """
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1_000)
    values = [0.5, *[...] * (CALENDAR_DAYS - 2), 1.1]
    stored = [
        row
        for asset in SPARSE_ASSETS
        for row in make_daily_observations("btc_sopr", values, asset=asset)
    ]
    rule = {
        "rule_name": "any",
        "metric": "btc_sopr",
        "layer": "own",
        "weight": Decimal(1),
        "max_age_days": 10,
    }
    rules = [rule | {"thresholds": [{"normalized_value": 1}]}]
    return write_tables(tmp_path, market_metrics=stored, indicator_rules=rules)


def test_estimate_stack_size_counts_rows_and_calendar_days(spark):
    rows = [
        (None, "x", "a", 1),
        (None, "x", "a", 1),
        (None, "x", "b", 10),
        (None, "y", "c", 5),
        ("A", "x", "a", 20),
    ]
    signals_df = spark.createDataFrame(
        [(*series_key, date(2020, 1, day)) for *series_key, day in rows],
        "asset string, layer string, indicator string, event_date date",
    )
    assert layers.estimate_stack_size(signals_df) == (5, 22, 12)
    assert layers.estimate_stack_size(signals_df.limit(0)) == (0, 0, 0)


@pytest.mark.parametrize(
    "job", [layers.combined_cycle_signal, layers.rule_layer_scores]
)
def test_scoring_jobs_using_size_estimates_bound_partition_size_for_sparse_series(
    spark, sparse_dir, job
):
    scores_df = job(spark, sparse_dir)
    assert Counter(row.asset for row in scores_df.collect()) == dict.fromkeys(
        SPARSE_ASSETS, CALENDAR_DAYS
    )
    assert max_partition_size(scores_df) <= 3 * partitioning.ROWS_PER_TASK


def test_layer_leave_one_out_bounds_partition_size_for_sparse_series(spark, sparse_dir):
    report_df = layers.layer_leave_one_out(spark, sparse_dir).drop("indicator", "layer")
    expected_counts = {"scored_days": 12, "days_lost": 12, "days_changed": 0}
    assert_same_rows(
        report_df, [expected_counts | {"asset": asset} for asset in SPARSE_ASSETS]
    )
    assert (
        max_partition_size(report_df) * CALENDAR_DAYS <= 3 * partitioning.ROWS_PER_TASK
    )


def test_layer_calendars_bounds_partition_size_for_sparse_series(spark, sparse_dir):
    expected_counts = {
        "n_days": CALENDAR_DAYS,
        "bullish_days": 11,
        "neutral_days": 0,
        "bearish_days": 1,
    }
    calendars_df = layers.layer_calendars(spark, sparse_dir).select(
        "asset", *expected_counts
    )
    assert_same_rows(
        calendars_df, [expected_counts | {"asset": asset} for asset in SPARSE_ASSETS]
    )
    assert (
        max_partition_size(calendars_df) * CALENDAR_DAYS
        <= 3 * partitioning.ROWS_PER_TASK
    )
