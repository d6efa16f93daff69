"""Tests for signal forward-filling, layer scoring and publishing."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.tables import (
    parse_utc,
    make_daily_observations,
    make_observation,
    collect_rows,
    write_tables,
)
from tidegauge import schemas
from tidegauge.operators import layers
from tidegauge.plans import build
from tidegauge.rules import LayerMember
from tidegauge.sources.folders import get_table_paths


def build_layer_table(
    spark, scores_by_member: dict[LayerMember, dict[str, float | None]]
) -> list[dict]:
    """Build a layer table from each member's timestamped scores and return its rows in date order."""
    indicators = {
        member.indicator: spark.createDataFrame(
            [(None, parse_utc(time), score) for time, score in scores.items()],
            "asset string, event_time timestamp, normalized_value double",
        ).coalesce(1)
        for member, scores in scores_by_member.items()
    }
    signals_df = layers.union_signals(indicators, {"test": list(scores_by_member)})
    return collect_rows(
        layers.layer_table(signals_df, list(indicators), with_data_age=True),
        "signal_date",
    )


def test_weighted_mean_is_exact_and_ignores_indicators_without_rows(spark):
    (row,) = build_layer_table(
        spark,
        {
            LayerMember("yield_curve", 1.3, 3): {"2026-01-01": 1.0},
            LayerMember("dxy", 1.1, 3): {"2026-01-01": 0.6},
            LayerMember("vix", 0.9, 3): {"2026-01-01": -1.0},
            LayerMember("spx", 1.1, 3): {},
        },
    )
    assert (row["layer_score"], row["layer_coverage"], row["layer_signal"]) == (
        Decimal("0.321212121"),
        1,
        "BULLISH",
    )
    assert row["signal_spx"] is None


def test_score_and_coverage_thresholds_are_inclusive(spark):
    rows = build_layer_table(
        spark,
        {
            LayerMember("a", 7.7, 0): {
                "2026-01-01": 0.3,
                "2026-01-02": -0.3,
                "2026-01-03": -0.3001,
            },
            LayerMember("b", 3.3, 0): {"2026-01-05": 1.0},
        },
    )
    assert [row["layer_signal"] for row in rows] == [
        "BULLISH",
        "NEUTRAL",
        "BEARISH",
        None,
        None,
    ]
    assert [row["layer_coverage"] for row in rows] == [Decimal("0.7")] * 3 + [
        0,
        Decimal("0.3"),
    ]


def test_forward_fill_and_expiry(spark):
    rows = build_layer_table(
        spark,
        {
            LayerMember("expires", 1, 2): {"2026-01-02": 1.0},
            LayerMember("hidden", 1, 9): {
                "2026-01-03T08:00": -1.0,
                "2026-01-03T20:00": 0.0,
                "2026-01-05": None,
            },
            LayerMember("too_early", 1, 9): {"2026-01-01": None},
        },
    )
    assert [row["signal_date"].day for row in rows] == [2, 3, 4, 5]
    assert [row["signal_expires"] for row in rows] == [
        "BULLISH",
        "BULLISH",
        "BULLISH",
        None,
    ]
    assert [row["expires_data_age_days"] for row in rows] == [0, 1, 2, 3]
    assert [row["signal_hidden"] for row in rows] == [None, "NEUTRAL", "NEUTRAL", None]
    assert (rows[-1]["hidden_as_of"], rows[-1]["expires_as_of"]) == (
        date(2026, 1, 5),
        None,
    )
    assert [row["too_early_data_age_days"] for row in rows] == [None] * 4


def test_layer_without_signals_is_empty(spark):
    assert (
        build_layer_table(
            spark, {LayerMember("a", 1, 3): {"2026-01-01": None, "2026-01-05": None}}
        )
        == []
    )


@pytest.mark.parametrize(
    "weight, max_age_days",
    [(None, 3), ("1.1", 3), (True, 3), (float("nan"), 3), (1.1, None)],
)
def test_layer_member_rejects_invalid_weight_or_max_age(weight, max_age_days):
    with pytest.raises(ValueError):
        LayerMember("dxy", weight, max_age_days)


def test_threshold_rules_with_overlaps_gaps_and_null_entries(spark, tmp_path):
    def make_band(lower, upper, score):
        return {
            "min_inclusive": lower,
            "max_exclusive": upper,
            "normalized_value": score,
        }

    rule = {"layer": "own", "metric": "x", "weight": Decimal(1), "max_age_days": 0}
    data_dir = write_tables(
        tmp_path,
        market_metrics=[
            make_observation("x", f"2026-01-0{i + 1}", value)
            for i, value in enumerate([-9, 1, 2, 3, None])
        ],
        indicator_rules=[
            rule
            | {
                "rule_name": "a",
                "thresholds": [None, make_band(1, 3, 1), make_band(None, 2, -1)],
            },
            rule | {"rule_name": "b", "thresholds": [make_band(None, None, None)]},
            rule | {"rule_name": "c", "thresholds": None},
        ],
    )
    rows = collect_rows(
        layers.rule_band_signals(spark, data_dir), "rule_name", "event_time"
    )
    assert [row["band"] for row in rows] == [2, 1, 1, None, None] + [
        0,
        0,
        0,
        0,
        None,
    ] + [None] * 5
    assert [row["signal"] for row in rows] == ["BEARISH", "BULLISH", "BULLISH"] + [
        None
    ] * 12


def test_cycle_signal_averages_layers_and_flags_conflicts(spark, tmp_path):
    rows = [
        make_observation("btc_sopr", "2026-01-01", 0.5),
        make_observation("btc_sopr", "2026-01-06", 0.5),
    ]
    rows += [
        make_observation("btc_etf_net_flow", "2026-01-01", 500),
        make_observation("btc_etf_net_flow", "2026-01-02", -500),
    ]
    actual = collect_rows(
        layers.combined_cycle_signal(
            spark, write_tables(tmp_path, market_metrics=rows)
        ),
        "signal_date",
    )
    assert [
        (row["cycle_score"], row["cycle_signal"], row["layers_conflict"])
        for row in actual
    ] == [
        (1, "BULLISH", False),
        *[(0, "NEUTRAL", True)] * 4,
        (None, None, False),
    ]


def test_cycle_signal_keeps_nine_decimals_and_does_not_forward_fill_over_null_scores(
    spark, tmp_path
):
    rows = (
        make_daily_observations("btc_sopr", [0.5, None])
        + make_daily_observations("btc_rhodl_ratio", [2000, 2000])
        + make_daily_observations("btc_etf_net_flow", [500])
    )
    rows += make_daily_observations(
        "btc_exchange_inflow", [3000]
    ) + make_daily_observations("btc_exchange_outflow", [0])
    cycle_df = layers.combined_cycle_signal(
        spark, write_tables(tmp_path, market_metrics=rows)
    )
    first, second = collect_rows(cycle_df, "signal_date")
    # The layer scores are 0.7 / 1.8 and 0.64 / 2.4.
    assert (first["onchain_score"], first["crypto_liquidity_score"]) == (
        Decimal("0.388888889"),
        Decimal("0.266666667"),
    )
    assert first["cycle_score"] == Decimal("0.327777778")
    assert (
        second["onchain_score"],
        second["cycle_coverage"],
        second["cycle_score"],
    ) == (None, Decimal("0.5"), None)


def test_schema_drift_or_build_failure_leaves_published_table_unchanged(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        market_metrics=[make_observation("btc_etf_net_flow", "2026-01-01", 500)],
    )
    target_dir = tmp_path / "target"
    published_rows = collect_rows(
        build.crypto_liquidity_layer(spark, data_dir, str(target_dir))
    )

    with monkeypatch.context() as patched, pytest.raises(
        ValueError, match="layer_signal"
    ):
        patched.setitem(
            schemas.LAYER_TABLES,
            "crypto_liquidity",
            StructType(schemas.CRYPTO_LIQUIDITY_LAYER.fields[:-1]),
        )
        build.crypto_liquidity_layer(spark, data_dir, str(target_dir))
    assert len(list(target_dir.glob("crypto_liquidity_layer/*"))) == 1

    def failing_layer_table(*args, **kwargs):
        return layers.layer_table(*args, **kwargs).withColumn(
            "layer_signal", F.raise_error("lost").cast("string")
        )

    monkeypatch.setattr(build, "layer_table", failing_layer_table)
    with pytest.raises(Exception, match="lost"):
        build.build_models(spark, data_dir, str(target_dir), ["crypto_liquidity_layer"])
    assert (
        collect_rows(
            spark.read.parquet(
                *get_table_paths(spark, f"{target_dir}/crypto_liquidity_layer")
            )
        )
        == published_rows
    )
