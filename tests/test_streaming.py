"""Streaming results must match the batch jobs regardless of arrival order, micro-batch size and restarts."""

import json
import random
import re
from pathlib import Path

import pytest

from tests import plain_loads
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    parse_utc,
    connect,
    make_observation,
    read_table,
    collect_rows,
    write_tables,
)
from tidegauge.schemas import MARKET_METRICS
from tidegauge.sources import merge
from tidegauge.sources.folders import get_observation_paths, get_table_paths
from tidegauge.sources.merge import upsert
from tidegauge.sources.observations import read_observations
from tidegauge.streaming import crosscheck_sql as sql
from tidegauge.streaming import loads, signals


def remove_last_commit(target_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        target_dir.glob("checkpoints/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


parametrize_signal_streams = pytest.mark.parametrize(
    "job, statement",
    [
        (signals.stream_series_status, sql.SERIES_STATUS),
        (signals.stream_exchange_flow_signal, sql.EXCHANGE_FLOW_SIGNAL),
        (signals.stream_onchain_layer, sql.ONCHAIN_SCORES),
    ],
    ids=["series_status", "exchange_flow_signal", "onchain_layer"],
)


@parametrize_signal_streams
def test_stream_matches_sql_after_late_data_and_batch_replay(
    spark, sample_dir, tmp_path, job, statement
):
    rows = read_table(sample_dir, "market_metrics")
    random.Random(3).shuffle(rows)
    late_rows = [
        row for row in rows[:400] if row["asset"] is None or row["timeframe"] == "1m"
    ]
    data_dir = write_tables(tmp_path / "data", market_metrics=rows[400:])
    target = tmp_path / "target"
    assert assert_matches_sql(
        job(spark, data_dir, str(target)), connect(data_dir), statement
    )

    remove_last_commit(target)
    write_tables(tmp_path / "data", market_metrics=late_rows)
    assert_matches_sql(job(spark, data_dir, str(target)), connect(data_dir), statement)


@parametrize_signal_streams
def test_stream_picks_up_upserts_to_live_dir(spark, tmp_path, job, statement):
    def make_rows(day, value, ingested_at):
        metrics = {
            "btc_exchange_inflow": value,
            "btc_exchange_outflow": 3000 * value,
            "btc_sopr": value,
        }
        return [
            make_observation(metric, day, val, ingested_at=ingested_at)
            for metric, val in metrics.items()
        ]

    initial = make_rows("2026-01-30", 1.0, "2026-02-01")
    inserted = make_rows("2026-01-31", 1.0, "2026-02-02")
    appended = make_rows("2026-02-01", 1.0, "2026-02-03")
    revised = make_rows("2026-02-01", 0.5, "2026-02-02")
    live_dir = write_tables(tmp_path / "live", market_metrics=initial)
    job(spark, live_dir, live_dir)

    # The first revision has an earlier ingested_at than the rows it replaces; the second has a later one.
    second_revision = make_rows("2026-01-31", 2.0, "2026-02-04")
    steps = [
        (inserted, inserted),
        (appended, inserted + appended),
        (revised, inserted + revised),
    ]
    steps.append((second_revision, second_revision + revised))
    for step, (batch, loaded) in enumerate(steps):
        upsert(
            spark.createDataFrame(batch, MARKET_METRICS).coalesce(1), live_dir, live_dir
        )
        expected = connect(
            write_tables(tmp_path / f"after-{step}", market_metrics=initial + loaded)
        )
        assert assert_matches_sql(
            job(spark, live_dir, live_dir, files_per_batch=1), expected, statement
        )
    # The first load started a new checkpoint generation in one batch. The append and revisions ran incrementally.
    checkpoints = sorted((tmp_path / "live").glob("checkpoints/*"))
    assert [
        len(list(checkpoint.glob("commits/[0-9]*"))) for checkpoint in checkpoints
    ] == [1, 4]
    (last_batch,) = checkpoints[1].glob("sources/0/3")
    assert [
        json.loads(entry)["path"].split("/")[-3]
        for entry in last_batch.read_text().splitlines()[1:]
    ] == ["merge_changes"]
    assert not (tmp_path / "live" / "onchain_layer").exists()


def test_null_asset_revision_updates_series_with_empty_string_asset(spark, tmp_path):
    live_dir = write_tables(
        tmp_path,
        market_metrics=[make_observation("price", "2026-01-01", 1.0, "", "2026-01-02")],
    )
    for value, day in ((1.0, "2026-01-03"), (2.0, "2026-01-04")):
        incoming = make_observation("price", "2026-01-01", value, None, day)
        upsert(spark.createDataFrame([incoming], MARKET_METRICS), live_dir, live_dir)
    status_rows = collect_rows(signals.stream_series_status(spark, live_dir, live_dir))
    assert [
        (row["asset"], row["n_rows"], row["newest_value"]) for row in status_rows
    ] == [("", 1, 2.0)]


def test_single_asset_batch_rewrites_one_bucket_and_removes_scratch_dirs(
    spark, tmp_path, written_plans
):
    data = tmp_path / "data"
    target = tmp_path / "target"
    write_tables(
        data,
        market_metrics=[
            make_observation("btc_sopr", "2026-01-01", 1.0, asset) for asset in "ABCD"
        ],
    )
    signals.stream_onchain_layer(spark, str(data), str(target))
    written_plans.clear()

    write_tables(
        data,
        market_metrics=[
            make_observation("btc_sopr", f"2026-01-0{day}", 1.0, "A") for day in (1, 2)
        ],
    )
    assert signals.stream_onchain_layer(spark, str(data), str(target)).count() == 5
    for table in ("onchain_readings", "live_onchain_layer"):
        (bucket,) = target.glob(f"{table}/000002-*/asset_bucket=*")
        assert spark.read.parquet(str(bucket)).count() == 2
        assert set(
            re.findall(r"asset_bucket=\d+", " ".join(written_plans.values()))
        ) == {bucket.name}
    scratch_dirs = [
        Path(path.removeprefix("file:"))
        for path in written_plans
        if "/scratch-" in path
    ]
    assert scratch_dirs and not any(path.exists() for path in scratch_dirs)


@pytest.mark.parametrize("files_per_batch", [1, 10_000])
def test_stored_null_is_preserved_regardless_of_batch_size(
    spark, sample_dir, tmp_path, files_per_batch
):
    terms = {
        row["field_name"]: row["term"] for row in read_table(sample_dir, "vocabulary")
    }
    labels = {
        "source_name": terms["source"],
        "market_type": "crypto",
        "metric_family_code": "price",
    }
    series = {
        "provider": "observation_json",
        "remote_key": "k",
        "metric_code": "price",
        "frequency": "daily",
        **labels,
    }
    stored = make_observation(
        "price", "2026-02-18", None, asset=None, source=terms["source"]
    )

    def make_response(value, unit):
        body = json.dumps({"observations": [{"date": "2026-02-18", "value": value}]})
        return {
            "response_id": value,
            "series": unit,
            "url": "u",
            "fetched_at": parse_utc("2026-02-19"),
            "body": body,
        }

    write_tables(
        tmp_path,
        market_metrics=[stored],
        vocabulary=read_table(sample_dir, "vocabulary"),
        provider_defaults=[{"provider": "observation_json"}],
        series_catalog=[
            series | {"series": unit, "unit": unit} for unit in ("btc", "usd")
        ],
        provider_responses=[make_response(1, "btc")],
    )
    data_dir = write_tables(tmp_path, provider_responses=[make_response(2, "usd")])
    target = tmp_path / "target"
    assert collect_rows(
        loads.stream_refresh_responses(spark, data_dir, str(target), files_per_batch)
    ) == [stored]
    assert any(target.glob("market_metrics/*-before-*")) == (files_per_batch == 1)


def test_late_inflow_completes_streak_across_month_boundary(spark, tmp_path):
    days = ["2026-01-30", "2026-01-31", "2026-02-01", "2026-02-02"]
    initial = [make_observation("btc_exchange_outflow", day, 3000) for day in days]
    initial += [make_observation("btc_exchange_inflow", day, 0) for day in days[1:]]
    superseded = make_observation(
        "btc_exchange_outflow", days[3], 1, ingested_at="2026-02-03"
    )
    write_tables(tmp_path, market_metrics=initial)
    data_dir = write_tables(
        tmp_path,
        market_metrics=[
            make_observation("btc_exchange_inflow", days[0], 0),
            superseded,
        ],
    )

    signal_df = signals.stream_exchange_flow_signal(spark, data_dir, files_per_batch=1)
    assert [
        row["normalized_value"] for row in collect_rows(signal_df, "event_time")
    ] == [0.6, 0.6, 1.0, 1.0]


def test_null_revision_removes_published_days(spark, tmp_path):
    data = tmp_path / "data"
    target = str(tmp_path / "target")
    initial = [
        make_observation("btc_sopr", day, 1.0, asset, "2026-01-09")
        for day in ("2026-01-01", "2026-01-02")
        for asset in "ABC"
    ]
    assert (
        signals.stream_onchain_layer(
            spark, write_tables(data, market_metrics=initial), target
        ).count()
        == 6
    )

    null_rows = [
        make_observation("btc_sopr", f"2026-01-0{day}", None, asset)
        for asset, day in ("A1", "B1", "B2")
    ]
    rows = collect_rows(
        signals.stream_onchain_layer(
            spark, write_tables(data, market_metrics=null_rows), target
        )
    )
    assert sorted((row["asset"], row["signal_date"].day) for row in rows) == [
        ("A", 2),
        ("C", 1),
        ("C", 2),
    ]


def test_late_arriving_responses_do_not_overwrite_newer_data(
    spark, sample_dir, tmp_path
):
    responses = sorted(
        read_table(sample_dir, "provider_responses"),
        key=lambda response: response["fetched_at"],
    )
    older = responses[: len(responses) // 2]
    newer = responses[len(responses) // 2 :]
    tables = {
        name: read_table(sample_dir, name)
        for name in (
            "market_metrics",
            "series_catalog",
            "provider_defaults",
            "vocabulary",
        )
    }
    data = tmp_path / "data"
    target = tmp_path / "target"

    loads.stream_refresh_responses(
        spark, write_tables(data, provider_responses=newer, **tables), str(target)
    )
    remove_last_commit(target)
    metrics_df = loads.stream_refresh_responses(
        spark, write_tables(data, provider_responses=older), str(target)
    )

    report, rows = plain_loads.refresh(sample_dir, per_response=True)
    assert_same_rows(
        metrics_df,
        plain_loads.upsert_rows(tables["market_metrics"], rows)[0],
        ignore=("ingested_at", "payload"),
    )
    failed_df = spark.read.parquet(
        *get_table_paths(spark, f"{target}/failed_responses")
    )
    assert_same_rows(
        failed_df,
        [load for load in report if load["status"] != "ok"],
        ignore=("fetched_at",),
    )


def test_json_lines_are_reported_and_loaded_exactly_once(spark, sample_dir, tmp_path):
    loads.stream_load_json_lines(spark, sample_dir, str(tmp_path))
    remove_last_commit(tmp_path)
    report, rows = plain_loads.read_json_files(sample_dir)
    assert_same_rows(
        loads.stream_load_json_lines(spark, sample_dir, str(tmp_path)), report
    )
    metrics_df = spark.read.schema(MARKET_METRICS).parquet(
        *get_observation_paths(spark, sample_dir, str(tmp_path))
    )
    assert_same_rows(metrics_df, read_table(sample_dir, "market_metrics") + rows)


def test_new_files_are_loaded_incrementally(spark, sample_dir, tmp_path):
    valid_line = next(
        line["line_text"]
        for line in read_table(sample_dir, "metric_lines")
        if plain_loads.parse_json_line(line["line_text"])
    )
    input_dir = tmp_path / "files"
    target = str(tmp_path / "target")
    (input_dir / "today").mkdir(parents=True)

    (input_dir / "today" / "a.jsonl").write_text(f"{valid_line}\n\n{valid_line}\n")
    loads.stream_load_json_lines(spark, sample_dir, target, str(input_dir))
    # The second line of this file is intentionally truncated.
    (input_dir / "today" / "b.jsonl").write_text(f"{valid_line}\n{valid_line[:50]}")
    report = collect_rows(
        loads.stream_load_json_lines(spark, sample_dir, target, str(input_dir)),
        "file_name",
    )
    assert [(row["n_lines"], row["n_bad"], row["rows_loaded"]) for row in report] == [
        (2, 0, 2),
        (2, 1, 0),
    ]


def test_first_upsert_joins_only_months_with_updates(spark, tmp_path, monkeypatch):
    stored = [
        make_observation("price", day, 1.0)
        for day in (None, "2025-12-01", "2026-01-01", "2026-02-01")
    ]
    batch = [
        make_observation("price", day, 2.0) for day in ("2025-12-02", "2026-02-01")
    ]
    joined_rows = []
    apply_changes = merge.apply_changes

    def spy_apply_changes(df, changes_df):
        joined_rows.extend(collect_rows(df))
        return apply_changes(df, changes_df)

    monkeypatch.setattr(merge, "apply_changes", spy_apply_changes)
    data_dir = write_tables(tmp_path, market_metrics=stored)
    target = str(tmp_path / "target")
    upsert(spark.createDataFrame(batch, MARKET_METRICS), data_dir, target)
    assert joined_rows == stored[3:]
    assert_same_rows(read_observations(spark, data_dir, target), stored[:3] + batch)
