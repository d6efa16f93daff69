"""Test moving averages, distances and z-scores on simple series with closed-form expected values."""

from math import sqrt

import pytest

from tests.tables import (
    parse_utc,
    make_daily_observations,
    make_observation,
    collect_rows,
    write_tables,
)
from tidegauge.operators import checks, indicators, series


@pytest.fixture
def columns_of(spark, tmp_path):
    """Provide a helper that runs a job on observations and returns selected columns as tuples in event time order."""

    def run_job(job, market_metrics, *columns):
        result_df = job(spark, write_tables(tmp_path, market_metrics=market_metrics))
        return [
            tuple(row[name] for name in columns)
            for row in collect_rows(result_df, "event_time")
        ]

    return run_job


def test_high_dxy_is_bearish_after_50_row_warmup(columns_of):
    rows = make_daily_observations("dxy", [99.0] * 49 + [149.0, 49.0, None])
    scored = columns_of(
        indicators.indicator_dxy, rows, "ma50", "distance", "normalized_value"
    )
    assert scored[:49] == [(99.0, None, None)] * 49
    # 49 * 99 + 149 = 5000, then 49 replaces a 99 in the window. The last mean covers 49 non-null values.
    assert scored[49:] == [
        (100.0, pytest.approx(0.49), -1.0),
        (99.0, pytest.approx(-50 / 99), 1.0),
        (99.0, None, None),
    ]


def test_spx_is_scored_against_200_row_moving_average(columns_of):
    rows = make_daily_observations(
        "spx", [float(level) for level in range(1901, 2101)] + [1901.0]
    )
    scored = columns_of(
        indicators.indicator_spx, rows, "ma200", "distance", "normalized_value"
    )
    assert scored[198] == (2000.0, None, None)
    # The last value equals the one leaving the window, so the mean is unchanged.
    assert scored[199] == (2000.5, pytest.approx(99.5 / 2000.5), 0.6)
    assert scored[200] == (2000.5, pytest.approx(-99.5 / 2000.5), -0.6)


def test_daily_change_spans_gaps_and_is_null_after_zero(columns_of):
    rows = make_daily_observations(
        "ndx", [0.0, 200.0, ..., 50.0, 150.0] + [100.0] * 195 + [300.0]
    )
    columns = "daily_change_pct", "distance_to_ma200", "normalized_value"
    scored = columns_of(indicators.indicator_nasdaq_tech_risk, rows, *columns)
    assert scored[:4] == [
        (None, None, None),
        (None, None, None),
        (-0.75, None, None),
        (2.0, None, None),
    ]
    # The 200 closing prices sum to 400 + 19,500 + 300.
    assert scored[199] == (2.0, pytest.approx(300 / 101 - 1), 1.0)


@pytest.mark.parametrize(
    ("job", "metric", "smoothing", "history"),
    [
        (indicators.indicator_vix, "vix", 20, 750),
        (indicators.indicator_move, "move", 30, 1000),
    ],
)
def test_volatility_zscore_for_linear_rise_then_sharp_drop(
    columns_of, job, metric, smoothing, history
):
    n_rows = smoothing + history - 1
    rows = make_daily_observations(
        metric, [float(level) for level in range(1, n_rows + 1)] + [-1e6]
    )
    scored = columns_of(
        job, rows, f"{metric}_ma{smoothing}", "zscore", "normalized_value"
    )
    assert scored[smoothing - 2 : smoothing] == [
        (None, None, None),
        ((smoothing + 1) / 2, None, None),
    ]
    assert scored[-3][1:] == (None, None)
    # For n moving averages rising by 1, the last is (n - 1) / 2 above their mean and the variance is n (n + 1) / 12.
    assert scored[-2][1:] == (
        pytest.approx((history - 1) / 2 / sqrt(history * (history + 1) / 12)),
        -1.0,
    )
    assert scored[-1][1:] == (-3.0, 1.0)


def test_trend_screen_forward_fills_nulls_but_computes_no_metrics_across_them(
    columns_of,
):
    rows = make_daily_observations(
        "mags", [float(level) for level in range(1, 201)] + [None, 50.0]
    )
    columns = "filled_value", "delta", "pct_change", "ma200", "distance"
    screened = columns_of(series.series_trend_screen, rows, *columns)
    assert screened[:3] == [
        (1.0, None, None, None, None),
        (2.0, 1.0, 1.0, None, None),
        (3.0, 1.0, 0.5, None, None),
    ]
    assert screened[199] == pytest.approx((200.0, 1.0, 1 / 199, 100.5, 99.5 / 100.5))
    assert screened[200:] == [
        (200.0, None, None, None, None),
        (50.0, None, None, None, None),
    ]


def test_realized_price_is_spot_price_divided_by_mvrv(columns_of):
    rows = make_daily_observations("btc_mvrv", [2.0, 0.5, 0.8, 1.0, 1.25, 0.0, 2.0])
    rows += make_daily_observations(
        "btc_market_cap", [1000.0] * 7
    ) + make_daily_observations("btc_supply", [10.0] * 6 + [0.0])
    columns = "realized_price", "spot_price", "distance", "normalized_value"
    assert columns_of(indicators.indicator_btc_realized_price, rows, *columns) == [
        (50.0, 100.0, 1.0, -0.6),
        (200.0, 100.0, -0.5, 1.0),
        (125.0, 100.0, pytest.approx(-0.2), 0.6),
        (100.0, 100.0, 0.0, 0.0),
        (80.0, 100.0, 0.25, 0.6),
        (None, None, None, None),
        (None, None, 1.0, -0.6),
    ]


def test_accepted_values_check_is_per_field_and_case_sensitive(spark, tmp_path):
    allowed = {
        "source": "Desk",
        "market_type": "crypto",
        "metric_family": "price",
        "unit": "usd",
        "timeframe": "1d",
    }
    rows = [
        make_observation("spx", "2020-01-01", 1.0, timeframe=None),
        make_observation(
            "spx", "2020-01-02", 1.0, ingested_at="2020-01-03", unit="USD"
        ),
        make_observation(
            "vix",
            "2020-01-02",
            1.0,
            ingested_at="2020-01-09",
            unit="USD",
            market_type="price",
        ),
    ]
    vocabulary = [
        {"field_name": field, "term": term} for field, term in allowed.items()
    ]
    violations_df = checks.check_accepted_values(
        spark, write_tables(tmp_path, market_metrics=rows, vocabulary=vocabulary)
    )
    assert [
        tuple(row.values()) for row in collect_rows(violations_df, "field_name")
    ] == [
        ("market_type", "price", 1, parse_utc("2020-01-09"), parse_utc("2020-01-09")),
        ("unit", "USD", 2, parse_utc("2020-01-03"), parse_utc("2020-01-09")),
    ]
