"""Tests for model invariants. Each violation below is synthetic and injected into an otherwise valid build."""

from datetime import date

import pyarrow as pa

from tests.tables import (
    make_daily_observations,
    make_observation,
    collect_rows,
    write_tables,
)
from tidegauge.plans import build
from tidegauge.sources.folders import get_table_paths


def make_onchain_year(asset="COIN", sopr=1.0):
    """Build one day of all on-chain metrics, plus the year of market cap history that the z-score requires."""
    rows = make_daily_observations(
        "btc_market_cap", range(1, 366), "2023-01-01", asset=asset
    )
    metric_values = {"btc_mvrv": 2.0, "btc_sopr": sopr, "btc_rhodl_ratio": 100.0}
    return rows + [
        make_observation(metric, "2023-12-31", value, asset)
        for metric, value in metric_values.items()
    ]


# Each case is (model, column, invalid value, invariants expected to fail).
VIOLATION_CASES = [
    ("btc_nupl", "measure", 0.51, {"formula"}),
    ("btc_nupl", "measure", 1.0, {"formula", "nupl_below_one"}),
    ("btc_nupl", "mvrv", None, {"null_mask", "formula"}),
    ("btc_nupl", "measure", None, {"null_mask", "signal_mask", "score_needs_measure"}),
    ("btc_nupl", "own_signal", "bullish", {"signal_accepted"}),
    ("btc_nupl", "btc_bias", "good", {"bias_accepted"}),
    ("btc_mvrv_zscore", "n_obs", 364, {"null_mask"}),
    ("btc_mvrv_zscore", "market_cap_std", 0.0, {"null_mask", "formula"}),
    (
        "btc_mvrv_zscore",
        "realized_cap",
        -1.0,
        {"formula", "realized_cap_formula", "realized_cap_positive"},
    ),
    ("btc_sopr", "measure", 0.0, {"measure_positive"}),
    ("btc_sopr", "normalized_value", -1.0, {"score_is_accepted"}),
    ("btc_sopr", "layer", "macro", {"stack_member"}),
    ("btc_sopr", "max_age_days", 14, {"stack_expiry"}),
    ("btc_sopr", "weight", None, {"stack_weight"}),
    ("btc_sopr", "event_time", None, {"time_is_present"}),
    ("vix", "normalized_value", -0.3, {"score_is_accepted", "score_needs_measure"}),
    ("vix", "measure", 3.1, {"measure_is_in_range", "score_needs_measure"}),
    ("onchain", "btc_sopr_data_age_days", -1, {"data_age", "btc_sopr_expires_on_time"}),
    ("onchain", "btc_nupl_data_age_days", 4, {"data_age", "btc_nupl_expires_on_time"}),
    ("onchain", "layer_coverage", None, {"coverage_is_present"}),
    ("onchain", "layer_coverage", 2, {"coverage_is_a_share"}),
    ("onchain", "layer_score", 2, {"score_in_range"}),
    ("onchain", "layer_signal", None, {"signal_needs_coverage"}),
    ("onchain", "layer_signal", "UP", {"layer_signal_is_accepted"}),
    ("onchain", "signal_date", date(2022, 11, 25), {"onchain_start"}),
]


def test_failed_asset_keeps_published_rows_without_blocking_other_assets(
    spark, tmp_path
):
    target_dir = str(tmp_path / "target")
    valid_data_dir = write_tables(
        tmp_path / "sound",
        market_metrics=make_onchain_year(None) + make_onchain_year("B"),
    )
    build.onchain_layer(spark, valid_data_dir, target_dir)

    rows = make_onchain_year(None, sopr=0.5) + make_onchain_year("B", sopr=0.5)
    rows += [make_observation("btc_sopr", "2023-12-31T12:00", 0.5, None)]
    rows += [make_observation("btc_etf_net_flow", "2023-12-31", 1, "B")]
    decisions_df = build.publish_tested_layers(
        spark, write_tables(tmp_path / "flawed", market_metrics=rows), target_dir
    )
    assert [
        tuple(row.values()) for row in collect_rows(decisions_df, "asset", "layer")
    ] == [
        ("B", "crypto_liquidity", "held", 1, "check_layer_complete", 1, 0),
        ("B", "onchain", "published", 0, None, 1, 1),
        (None, "onchain", "held", 1, "check_stack_grain", 1, 0),
    ]
    published_df = spark.read.parquet(
        *get_table_paths(spark, f"{target_dir}/onchain_layer")
    )
    assert dict(published_df.select("asset", "signal_btc_sopr").collect()) == {
        None: "BEARISH",
        "B": "BULLISH",
    }
    assert spark.read.parquet(
        *get_table_paths(spark, f"{target_dir}/crypto_liquidity_layer")
    ).isEmpty()
