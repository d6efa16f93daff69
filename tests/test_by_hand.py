"""Tests for audits, checks and diagnostics on small tables with hand-computed expected results."""

from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest

from tests.tables import (
    parse_utc,
    make_daily_observations,
    make_observation,
    collect_rows,
    write_tables,
)
from tidegauge.operators import audits, checks, layers, series
from tidegauge.plans import repair
from tidegauge.sources.folders import get_table_paths

# Values of btc_sopr that score 1, 0.6, 0 and -0.6.
VERY_LOW, LOW, LEVEL, HIGH = 0.5, 0.95, 0.99, 2.0


@pytest.fixture
def result_of(spark, tmp_path):
    """Run a job on the given tables and return its sorted rows as tuples, without the asset column."""

    def run_job(job, market_metrics, *order_by, **tables):
        result_df = job(
            spark, write_tables(tmp_path, market_metrics=market_metrics, **tables)
        )
        return [
            tuple(row.values())
            for row in collect_rows(result_df.drop("asset"), *order_by)
        ]

    return run_job


def day(day_num):
    return date(2020, 1, day_num)


def test_continuity_profile(result_of):
    rows = (
        make_daily_observations("x", [1, nan, ..., ..., 1, ..., None])
        + make_daily_observations("x", [2])
        + [make_observation("x", "2020-01-02T06:00", 1)]
    )
    assert result_of(audits.continuity_profile, rows) == [
        ("x", 6, 4, 1, 1, 2, day(1), day(7), 3, 2)
    ]


def test_revision_delays(result_of):
    rows = make_daily_observations(
        "x", [4, 4, 4], ingested_at="2020-01-04"
    ) + make_daily_observations("x", [5, 9], ingested_at="2020-02-10")
    rows += make_daily_observations("x", [5, 4], ingested_at="2020-03-01")
    assert result_of(audits.revision_delays, rows) == [("Desk", "x", 3, 1, 1, 40, 0.25)]


def test_period_extremes(result_of):
    periods = [
        {"period_name": "closed", "start_date": day(1), "end_date": day(4)},
        {"period_name": "open", "start_date": day(3), "end_date": None},
        {"period_name": "reversed", "start_date": day(4), "end_date": day(1)},
    ]
    rows = make_daily_observations("x", [9, 1, 9, 3, inf, 0])
    assert result_of(
        audits.period_extremes, rows, "period_name", market_periods=periods
    ) == [
        (
            "x",
            "closed",
            4,
            1,
            parse_utc("2020-01-02"),
            9,
            parse_utc("2020-01-01"),
            6,
            5.5,
        ),
        ("x", "open", 3, 0, parse_utc("2020-01-06"), 9, parse_utc("2020-01-03"), 3, 4),
    ]


def test_audit_payloads(result_of):
    # The payloads are synthetic, and two are intentionally malformed.
    payloads = [
        None,
        '{"value": 2',
        "[2]",
        '{"x": "2", "value": 7}',
        '{"value": 7, "value": 2}',
        '{"Close": 2.1}',
    ]
    payloads += [
        '{"total": 2, "etfs": {"A": 1.9, "B": null}}',
        '{"value": "n/a", "total": 2}',
    ]
    rows = [
        make_observation("x", "2020-01-01", 2.0, payload=payload)
        for payload in payloads
    ]
    assert result_of(audits.audit_payloads, rows) == [("x", 8, 1, 2, 4, 1, 1)]


def test_reconcile_provider_series(result_of):
    rows = make_daily_observations("btc_mvrv", [1, 2, 4, 8]) + make_daily_observations(
        "btc_nupl", [0.125, 0.625, 0.875]
    )
    assert result_of(audits.reconcile_provider_series, rows) == [
        ("btc_nupl", 3, 0.125, 0.25, pytest.approx(1), 1)
    ]


def test_provider_date_shift(result_of):
    rows = make_daily_observations(
        "btc_mvrv", [1, 2] * 15 + [1]
    ) + make_daily_observations("btc_nupl", [0, 0.5] * 15 + [0], start="2020-01-08")
    expected = [(6, 30, 0.5, False), (7, 31, 0, True), (8, 30, 0.5, False)]
    assert result_of(audits.provider_date_shift, rows, "shift_days") == expected


def test_nearest_to_band_edges(result_of):
    actual = result_of(
        audits.nearest_to_band_edges,
        make_daily_observations("btc_rhodl_ratio", [400, 1000, 999, 1000]),
        "edge",
        "side",
    )
    assert [
        (edge, side, time.day, measure, score)
        for _, edge, side, time, measure, score in actual
    ] == [
        (350, "at_or_above", 1, 400, 0.6),
        (1000, "at_or_above", 2, 1000, 0),
        (1000, "below", 3, 999, 0.6),
        (5000, "below", 2, 1000, 0),
        (22000, "below", 2, 1000, 0),
    ]


def test_signal_distribution(result_of):
    rows = make_daily_observations(
        "btc_sopr", [HIGH, LOW, LOW, VERY_LOW, None], start="2019-12-31"
    )
    assert result_of(audits.signal_distribution, rows, "year", "normalized_value") == [
        ("btc_sopr", 2019, Decimal("-0.6"), "BEARISH", 1, 1, 1),
        ("btc_sopr", 2020, Decimal("0.6"), "BULLISH", 2, 0.5, 3),
        ("btc_sopr", 2020, 1, "BULLISH", 1, 0.25, 3),
        ("btc_sopr", 2020, None, None, 1, 0.25, 1),
    ]


def test_signal_agreement(result_of):
    rows = make_daily_observations(
        "btc_sopr", [LOW, LEVEL, HIGH, HIGH, LOW]
    ) + make_daily_observations("btc_rhodl_ratio", [100, 100, 100, 100])
    rows.append(make_observation("btc_sopr", "2020-01-04T12:00", VERY_LOW))
    actual = result_of(
        audits.signal_agreement,
        rows,
        market_periods=[{"period_name": "all", "start_date": day(1)}],
    )
    assert actual == [("all", "btc_rhodl_ratio", "btc_sopr", 4, 0.5, 0.25)]


def test_indicator_history_span(result_of):
    rows = make_daily_observations(
        "fed_liquidity", [1, 2, None, 3, 4]
    ) + make_daily_observations("btc_sopr", [0, -1])
    assert result_of(audits.indicator_history_span, rows, "indicator") == [
        ("btc_sopr", day(1), day(2), None, 2, 2, 0),
        ("fed_balance_sheet", day(1), day(5), day(2), 5, 1, 2),
    ]


def test_check_warmup(result_of):
    rows = make_daily_observations(
        "fed_liquidity", [1] * 800, asset=None
    ) + make_daily_observations("fed_liquidity", [1] * 700 + [None, 1, 1])
    rows += make_daily_observations("ndx", [None] * 199)
    actual = result_of(checks.check_warmup, rows, "row_position")
    assert [(name, position) for name, _, position in actual] == [
        ("fed_balance_sheet", 701),
        ("fed_balance_sheet", 702),
    ]


def test_check_trailing_imputation(result_of):
    rows = make_daily_observations("yield_10y", [1] * 7) + make_daily_observations(
        "yield_2y", [1, nan]
    )
    rows += make_daily_observations(
        "yield_10y", [1] * 6, asset=None
    ) + make_daily_observations("yield_2y", [1], asset=None)
    rows += make_daily_observations("yield_2y", [1] * 8, asset="NEVER")
    assert result_of(checks.check_trailing_imputation, rows, "dgs2_trailing_rows") == [
        (0, 8),
        (6, 0),
    ]


def test_check_layer_complete(result_of):
    rows = (
        make_daily_observations("btc_mvrv", [None])
        + make_daily_observations("btc_sopr", [1])
        + make_daily_observations("btc_etf_net_flow", [0])
    )
    assert result_of(checks.check_layer_complete, rows) == [
        ("onchain", "btc_rhodl_ratio")
    ]


def test_check_reference_points(result_of):
    cases = [
        (None, 1, 1.0),
        (None, 1, 0.6),
        (None, 2, 1.0),
        (None, 3, 1.0),
        ("COIN", 1, 1.0),
    ]
    points = [
        {
            "point_id": point_id,
            "asset": asset,
            "indicator_name": "btc_rhodl_ratio",
            "event_date": day(event_day),
        }
        | {"expected_signal": "BULLISH", "expected_normalized_value": score}
        for point_id, (asset, event_day, score) in enumerate(cases)
    ]
    rows = make_daily_observations("btc_rhodl_ratio", [100, 0], asset=None)
    actual = result_of(
        checks.check_reference_points, rows, "point_id", reference_points=points
    )
    expected = [
        (1, 1.0, "mismatch"),
        (2, None, "mismatch"),
        (3, None, "no_row"),
        (4, None, "no_row"),
    ]
    assert [(row[0], *row[-2:]) for row in actual] == expected


def test_check_stack_grain(result_of):
    rows = make_daily_observations("btc_sopr", [LOW, LOW]) * 2
    intraday_values = [VERY_LOW, HIGH, 0]
    rows += [
        make_observation("btc_sopr", f"2020-01-02T0{hour}:00", value)
        for hour, value in enumerate(intraday_values, 1)
    ]
    assert result_of(checks.check_stack_grain, rows) == [("btc_sopr", day(2), 4, 2)]


def test_layer_leave_one_out(result_of):
    # The weights are 0.9, 1.1, 0.7 and 1.1. The z-score is still in its warm-up period, so coverage is 71%.
    rows = (
        make_daily_observations("btc_mvrv", [2])
        + make_daily_observations("btc_sopr", [VERY_LOW])
        + make_daily_observations("btc_rhodl_ratio", [100])
    )
    # After a year, all four indicators have a signal. The weighted mean of 0.6, 0.6, 1 and -0.6 is 0.326.
    rows += make_daily_observations(
        "btc_market_cap", range(1, 366), "2019-01-02", asset="RIPE"
    ) + make_daily_observations("btc_mvrv", [1], asset="RIPE")
    rows += make_daily_observations(
        "btc_sopr", [VERY_LOW], asset="RIPE"
    ) + make_daily_observations("btc_rhodl_ratio", [9000], asset="RIPE")
    assert sorted(result_of(layers.layer_leave_one_out, rows)) == [
        ("btc_mvrv_zscore", "onchain", 1, 0, 0),
        ("btc_mvrv_zscore", "onchain", 1, 0, 1),
        ("btc_nupl", "onchain", 1, 0, 1),
        ("btc_nupl", "onchain", 1, 1, 0),
        ("btc_rhodl_ratio", "onchain", 1, 0, 0),
        ("btc_rhodl_ratio", "onchain", 1, 1, 0),
        ("btc_sopr", "onchain", 1, 0, 1),
        ("btc_sopr", "onchain", 1, 1, 0),
    ]


def test_layer_regime_runs(result_of):
    rows = make_daily_observations("btc_sopr", [LOW, ..., VERY_LOW, None, LOW, HIGH])
    bullish_score = Decimal("0.6")
    bearish_score = Decimal("-0.6")
    assert result_of(layers.layer_regime_runs, rows, "start_date") == [
        ("onchain", day(1), day(3), "BULLISH", 3, bullish_score, 1, None, False),
        (
            "onchain",
            day(5),
            day(5),
            "BULLISH",
            1,
            bullish_score,
            bullish_score,
            "BULLISH",
            False,
        ),
        (
            "onchain",
            day(6),
            day(6),
            "BEARISH",
            1,
            bearish_score,
            bearish_score,
            "BULLISH",
            True,
        ),
    ]


def test_layer_score_breakdown(result_of):
    rows = make_daily_observations("btc_rhodl_ratio", [100]) + make_daily_observations(
        "btc_sopr", [HIGH, ..., ..., ..., LOW]
    )
    assert result_of(layers.layer_score_breakdown, rows, "indicator") == [
        ("btc_rhodl_ratio", "onchain", day(5), None, 4, None, Decimal("1.1"), None),
        (
            "btc_sopr",
            "onchain",
            day(5),
            day(5),
            0,
            0.6,
            Decimal("0.7"),
            Decimal("0.42"),
        ),
    ]


def test_point_in_time_monthly(result_of):
    versions = [
        ("2026-01-01", 1, "2026-02-15"),
        ("2026-01-01", 2, "2026-02-17"),
        ("2026-02-01", 3, "2026-02-18"),
    ]
    rows = [
        make_observation("m", time, value, ingested_at=ingested_at, timeframe="1mo")
        for time, value, ingested_at in versions
    ]
    actual = result_of(series.point_in_time_monthly, rows, "as_of_date")
    assert [
        (as_of.day, latest.month, known.month, value, lookahead)
        for _, as_of, latest, known, value, lookahead in actual
    ] == [
        (15, 2, 1, 1, True),
        (16, 2, 1, 1, True),
        (17, 2, 1, 2, True),
        (18, 2, 2, 3, False),
    ]


def test_point_in_time_layers(result_of):
    # Day 2's observation arrives after day 3's, and the last one arrives after the end of the date range.
    versions = [(1, 100, 2), (2, 100, 5), (3, 9000, 4), (7, 9000, 9)]
    rows = [
        make_observation(
            "btc_rhodl_ratio", str(day(event_day)), value, None, str(day(ingest_day))
        )
        for event_day, value, ingest_day in versions
    ]
    assert [
        row[2:] for row in result_of(layers.point_in_time_layers, rows, "signal_date")
    ] == [
        (None, 0, None, "BULLISH", True),
        (1, 1, "BULLISH", "BULLISH", False),
        (1, 1, "BULLISH", "BEARISH", True),
        *[(Decimal("-0.6"), 1, "BEARISH", "BEARISH", False)] * 3,
        (None, 0, None, "BEARISH", True),
    ]


def test_fund_flow_breakdown(result_of):
    payloads = [
        '{"etfs": {"A": 9, "B": 2, "C": 1, "A": 2}}',
        '{"etfs": {"A": -5, "B": null}}',
        '{"etfs": [1]}',
    ]
    rows = [
        make_observation("btc_etf_net_flow", str(day(event_day)), 1, payload=text)
        for event_day, text in enumerate(payloads, 1)
    ]
    actual = result_of(series.fund_flow_breakdown, rows, "event_time", "fund")
    assert [row[1:] for row in actual] == [
        ("A", 2, 2, 1),
        ("B", 2, 2, 1),
        ("C", 1, 1, 3),
        ("A", -5, -3, 1),
    ]


def test_repair_keeps_latest_value_change_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    labels = {
        "source": "Desk",
        "market_type": "crypto",
        "metric_family": "price",
        "unit": "usd",
        "timeframe": "1d",
    }
    history = [(1, 1.0), (2, 2.0), (3, 1.0), (3, 1.0), (4, 1.0), (5, nan)]
    rows = [
        make_observation(
            "x",
            "2020-01-01",
            value,
            "" if ingest_day % 2 else None,
            str(day(ingest_day)),
        )
        for ingest_day, value in history
    ]
    rows += [
        make_observation("y", "2020-01-01", 1.0),
        make_observation("Y", "2020-01-01", 1.0),
    ]
    vocabulary = [{"field_name": field, "term": term} for field, term in labels.items()]
    data_dir = write_tables(tmp_path, market_metrics=rows, vocabulary=vocabulary)

    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(repair, "write_by_period", None)
        repair.repair_market_metrics(spark, data_dir, data_dir)
    report = dict(
        spark.read.parquet(
            *get_table_paths(spark, f"{data_dir}/repair_report")
        ).collect()
    )
    assert report == {
        "kept": 2,
        "superseded": 2,
        "repeated": 2,
        "invalid value": 1,
        "invalid metric": 1,
    }

    for _ in range(2):
        repaired_df = repair.repair_market_metrics(spark, data_dir, data_dir)
        assert collect_rows(repaired_df, "metric") == [
            rows[2] | {"asset": None},
            rows[6],
        ]
        assert (
            spark.read.parquet(
                *get_table_paths(spark, f"{data_dir}/quarantine")
            ).count()
            == 6
        )
