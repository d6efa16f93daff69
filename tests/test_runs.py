"""Tests for multi-stage pipeline runs and the CLI that launches them."""

from datetime import date

import pytest

from tests import plain_loads
from tests.tables import (
    assert_matches_sql,
    parse_utc,
    connect,
    make_observation,
    read_table,
    collect_rows,
    write_tables,
)
from tests.test_loads import VOCABULARY, make_payloads
from tidegauge.__main__ import main
from tidegauge.operators import audits, checks
from tidegauge.operators import crosscheck_sql as sql
from tidegauge.plans import build
from tidegauge.schemas import LAYER_TABLES
from tidegauge.sources.folders import get_observation_paths, get_table_paths
from tidegauge.sources.observations import read_observations


@pytest.fixture
def command_line(spark):
    """Yield a CLI runner that uses the test Spark session, and restore the config it changes on teardown."""
    original_conf = {
        name: spark.conf.get(name)
        for name in (
            "spark.sql.session.timeZone",
            "spark.sql.parquet.outputTimestampType",
        )
    }
    yield lambda *args: main([str(arg) for arg in args])
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_daily_run_reports_on_merged_table_after_failures_between_stages(
    spark, sample_dir, tmp_path, monkeypatch
):
    merged, _ = plain_loads.upsert_rows(
        read_table(sample_dir, "market_metrics"), plain_loads.refresh(sample_dir)[1]
    )
    lookup_tables = {
        name: read_table(sample_dir, name)
        for name in ("vocabulary", "reference_points")
    }
    expected_db = connect(
        write_tables(tmp_path / "expected", market_metrics=merged, **lookup_tables)
    )
    target = tmp_path / "target"

    def fail_stage(*args, **kwargs):
        raise RuntimeError("stopped")

    for next_stage in ("build_indicators", "run_data_tests", "published_scores"):
        with monkeypatch.context() as patched, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patched.setattr(build, next_stage, fail_stage)
            build.daily_run(spark, sample_dir, str(target))

    latest_scores_sql = f"""
        SELECT *, lag(layer_signal) OVER days AS previous_signal,
            max(signal_date) FILTER (layer_signal IS NOT NULL) OVER days AS last_scored_date
        FROM ({sql.LAYER_SCORES})
        WINDOW days AS (PARTITION BY asset, layer ORDER BY signal_date)
        QUALIFY signal_date = max(signal_date) OVER (PARTITION BY asset, layer)
    """
    assert assert_matches_sql(
        build.daily_run(spark, sample_dir, str(target)), expected_db, latest_scores_sql
    )
    for table, query in [
        ("data_tests", sql.DATA_TEST_RESULTS),
        ("source_freshness", sql.SOURCE_FRESHNESS),
    ]:
        assert_matches_sql(
            spark.read.parquet(*get_table_paths(spark, f"{target}/{table}")),
            expected_db,
            query,
        )
    model_tests_df = spark.read.parquet(
        *get_table_paths(spark, f"{target}/model_tests")
    ).dropna()
    assert sorted(row.check_name for row in model_tests_df.collect()) == sorted(
        checks.LAW_CHECKS
    )
    assert_matches_sql(spark.table("indicator_btc_sopr"), expected_db, sql.BTC_SOPR)
    assert_matches_sql(
        spark.table("onchain_signals"),
        expected_db,
        f"FROM ({sql.STACKED_SIGNALS}) WHERE layer = 'onchain'",
    )


def test_rebuild_diff_returns_symmetric_difference(spark, sample_dir, tmp_path):
    merged, _ = plain_loads.upsert_rows(
        read_table(sample_dir, "market_metrics"),
        plain_loads.load_valid_payloads(sample_dir),
    )
    diff_sql = f"""
        WITH old AS (WITH market_metrics AS (FROM '{sample_dir}/market_metrics.parquet/*.parquet') {sql.LAYER_SCORES}),
            new AS ({sql.LAYER_SCORES})
        SELECT 'old' AS side, * FROM (FROM old EXCEPT FROM new)
        UNION ALL SELECT 'new', * FROM (FROM new EXCEPT FROM old)
    """
    expected_db = connect(write_tables(tmp_path, market_metrics=merged))
    assert assert_matches_sql(
        build.rebuild_diff(spark, sample_dir), expected_db, diff_sql
    )


def test_refresh_defaults_to_dry_run_and_persists_before_failing(
    spark, sample_dir, tmp_path, command_line, capsys
):
    labels = {
        "provider": "observation_json",
        "remote_key": "k",
        "metric_family_code": "rates",
        "unit": "percent",
    }
    bodies = {
        "good": '{"observations": [{"date": "2026-02-18", "value": 4}]}',
        "broken": None,
    }
    data_dir = write_tables(
        tmp_path / "data",
        vocabulary=read_table(sample_dir, "vocabulary"),
        provider_defaults=read_table(sample_dir, "provider_defaults"),
        series_catalog=[{"series": name} | labels for name in bodies],
        provider_responses=[
            {
                "response_id": i,
                "series": name,
                "url": "u",
                "fetched_at": parse_utc("2026-02-19"),
                "body": bodies[name],
            }
            for i, name in enumerate(bodies)
        ],
    )
    target = tmp_path / "target"

    assert (
        command_line(
            "refresh", "--data", data_dir, "--target", target, "--series", "good"
        )
        == 0
    )
    assert "1 rows would be merged" in capsys.readouterr().out and not target.exists()

    assert (
        command_line("refresh", "--data", data_dir, "--target", target, "--persist")
        == 1
    )
    assert command_line("report", "latest_observation", "--data", target) == 0
    assert "good" in capsys.readouterr().out

    with pytest.raises(SystemExit, match="2"):
        command_line("refresh", "--data", data_dir, "--backfill", "--days", 5)


@pytest.mark.parametrize("command", ["land", "catch-up", "load-json"])
def test_rejected_input_fails_run_and_leaves_table_unchanged(
    spark, tmp_path, command_line, command
):
    # The unlabelled payload and the truncated JSON line are deliberately invalid.
    stored = [make_observation("vix", "2026-02-10", 20.0)]
    data_dir = write_tables(
        tmp_path,
        market_metrics=stored,
        loader_payloads=[
            {"payload_id": 1, "series": "s", "fetched_at": parse_utc("2026-02-19")}
        ],
        metric_lines=[
            {"line_id": 1, "file_name": "a.jsonl", "line_text": '{"metric":'}
        ],
    )
    assert command_line(command, "--data", data_dir, "--target", data_dir) == 1
    assert (
        collect_rows(spark.read.parquet(*get_observation_paths(spark, data_dir)))
        == stored
    )


def test_build_publishes_only_selected_models(spark, tmp_path, command_line):
    data_dir = write_tables(
        tmp_path / "data",
        market_metrics=[make_observation("btc_sopr", "2026-02-10", 0.5)],
    )
    target = tmp_path / "target"
    assert (
        command_line(
            "build",
            "--data",
            data_dir,
            "--target",
            target,
            "--models",
            "indicator_btc_sopr",
        )
        == 0
    )
    assert [path.name for path in target.iterdir()] == ["indicator_btc_sopr"]
    assert [
        row["signal"] for row in collect_rows(spark.table("indicator_btc_sopr"))
    ] == ["BULLISH"]


def test_history_retains_superseded_value_removed_by_compaction(
    spark, tmp_path, command_line
):
    stored = [make_observation("price", "2026-02-10", 0.5)]
    payloads = make_payloads({"obs_value": 2.0})
    data_dir = write_tables(
        tmp_path, market_metrics=stored, loader_payloads=payloads, vocabulary=VOCABULARY
    )
    for command in ("history", "land", "history", "compact"):
        assert command_line(command, "--data", data_dir, "--target", data_dir) == 0

    versions = collect_rows(
        spark.read.parquet(*get_table_paths(spark, f"{data_dir}/observation_history"))
    )
    assert sorted(
        (row["version"], row["value"], row["valid_to"] is None) for row in versions
    ) == [
        (1, 0.5, False),
        (2, 2.0, True),
    ]
    assert [
        row["value"] for row in collect_rows(read_observations(spark, data_dir))
    ] == [2.0]
    assert all("-compacted/" in path for path in get_observation_paths(spark, data_dir))


def test_bars_publishes_revised_daily_bars_with_weekly_and_monthly_rollups(
    spark, tmp_path, command_line
):
    friday = date(2026, 1, 30)
    saturday = date(2026, 1, 31)
    sunday = date(2026, 2, 1)
    closes = [(friday, 10.0), (saturday, 11.0), (sunday, 12.0), (saturday, 9.0)]
    raw_bars = [
        {
            "bar_id": bar_id,
            "ticker": "T",
            "bar_date": day,
            "close_px": close,
            "fetched_at": parse_utc("2026-02-02"),
        }
        for bar_id, (day, close) in enumerate(closes)
    ]
    assert (
        command_line(
            "bars",
            "--data",
            write_tables(tmp_path, price_bars=raw_bars),
            "--target",
            tmp_path,
        )
        == 0
    )

    bars_df = spark.read.parquet(*get_table_paths(spark, f"{tmp_path}/bar_table"))
    assert set(
        map(
            tuple,
            bars_df.select("timeframe", "period_start", "close_px", "n_bars").collect(),
        )
    ) == {
        ("1d", friday, 10.0, 1),
        ("1d", saturday, 9.0, 1),
        ("1d", sunday, 12.0, 1),
        ("1wk", date(2026, 1, 26), 12.0, 3),
        ("1mo", date(2026, 1, 1), 9.0, 2),
        ("1mo", sunday, 12.0, 1),
    }


def test_run_fails_only_on_error_severity_checks_and_blocking_staleness(
    spark, tmp_path, command_line
):
    rows = [make_observation("vix", "2026-02-10", None, ingested_at="2026-02-11")]
    path_args = [
        "--data",
        write_tables(tmp_path / "data", market_metrics=rows),
        "--target",
        tmp_path / "target",
    ]

    assert (
        command_line(
            "test", *path_args, "--checks", "check_stale_metrics", "check_value_ranges"
        )
        == 0
    )
    assert command_line("test", *path_args, "--checks", "check_required_columns") == 1
    violations_df = spark.read.parquet(
        *get_table_paths(spark, f"{tmp_path}/target/violations/check_required_columns")
    )
    assert [row["column_name"] for row in collect_rows(violations_df)] == ["value"]

    assert (
        command_line("freshness", *path_args, "--now", "2026-02-14T00:00:00.999") == 0
    )
    assert command_line("freshness", *path_args, "--now", "2026-02-14T00:00:01") == 1


def test_exception_in_one_check_does_not_abort_other_checks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        checks,
        "repeated_instants",
        lambda observations_df: observations_df.select("no_such_column"),
    )
    selected_checks = ["check_duplicate_observations", "check_value_ranges"]
    report = collect_rows(
        checks.run_data_tests(spark, write_tables(tmp_path), only=selected_checks),
        "check_name",
    )
    assert [(row["n_violations"], row["status"]) for row in report] == [
        (None, "fail"),
        (0, "pass"),
    ]


@pytest.mark.parametrize(
    "job", [checks.run_data_tests, checks.check_warmup, audits.indicator_history_span]
)
def test_series_are_sorted_once(spark, tmp_path, written_plans, job):
    written_plans.clear()
    job(
        spark,
        write_tables(
            tmp_path,
            market_metrics=[make_observation("fed_liquidity", "2026-02-10", 2.0)],
        ),
    )
    assert sum("rangepartitioning" in plan for plan in written_plans.values()) == 1


def test_rebuild_diff_joins_only_months_with_pending_payloads(
    spark, tmp_path, monkeypatch
):
    stored = [
        make_observation("price", day, 1.0) for day in ("2025-12-01", "2026-02-10")
    ]
    data_dir = write_tables(
        tmp_path,
        market_metrics=stored,
        loader_payloads=make_payloads({"obs_value": 2.0}),
        vocabulary=VOCABULARY,
    )
    captured_rows = []

    def capture_rows_and_abort(stored_df, changes_df):
        captured_rows.extend(collect_rows(stored_df))
        raise InterruptedError

    monkeypatch.setattr(build, "apply_changes", capture_rows_and_abort)
    with pytest.raises(InterruptedError):
        build.rebuild_diff(spark, data_dir)
    assert captured_rows == stored[1:]
