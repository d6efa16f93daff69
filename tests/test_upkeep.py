"""Tests for input type casting, observation revision history and compaction."""

from collections import defaultdict
from itertools import groupby
from math import isfinite

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import plain_loads
from tests.tables import (
    assert_same_rows,
    parse_utc,
    collect_column,
    make_observation,
    read_table,
    collect_rows,
    write_tables,
)
from tests.test_loads import (
    VOCABULARY,
    split_by_fetch_date,
    make_payloads,
    expected_table_after_batches,
)
from tidegauge.operators.indicators import indicator_btc_sopr
from tidegauge.operators.series import staged_series
from tidegauge.plans import compaction, history
from tidegauge.plans.loader_runs import ingest_daily_batches
from tidegauge.schemas import MARKET_METRICS, OBSERVATION_HISTORY, WRITE_KEY
from tidegauge.sources.folders import allocate_version_dir
from tidegauge.sources.merge import upsert, write_by_period
from tidegauge.sources.observations import read_observations
from tidegauge.streaming.signals import stream_series_status


def test_string_values_and_timestamps_are_cast_before_and_after_loads(spark, tmp_path):
    # Some of these values and timestamps are intentionally malformed.
    stored = {
        "2026-01-01": "0.5",
        "2026-01-02T00:00": "n/a",
        "2026-01-03 01:00:00+01:00": " 2 ",
        "soon": "3",
    }
    rows = [
        make_observation("btc_sopr", None, value) | {"event_time": ts}
        for ts, value in stored.items()
    ]
    raw_table = pa.Table.from_pylist([row | {"payload": ""} for row in rows])
    pq.write_table(raw_table, tmp_path / "market_metrics.parquet")
    live_dir = str(tmp_path)

    def assert_model_values(values):
        assert collect_column(staged_series(spark, live_dir), "value") == values
        assert collect_column(indicator_btc_sopr(spark, live_dir), "sopr") == values
        (status_row,) = collect_rows(stream_series_status(spark, live_dir, live_dir))
        assert (status_row["n_rows"], status_row["newest_value"]) == (
            len(values) + 1,
            values[-1],
        )

    assert_model_values([0.5, None, 2.0])
    appended_df = spark.createDataFrame(
        [make_observation("btc_sopr", "2026-01-04", 4.0)], MARKET_METRICS
    )
    write_by_period(
        appended_df, allocate_version_dir(spark, f"{live_dir}/market_metrics", "append")
    )
    assert_model_values([0.5, None, 2.0, 4.0])
    upsert(
        spark.createDataFrame(
            [make_observation("btc_sopr", "2026-01-03", 3.0)], MARKET_METRICS
        ),
        live_dir,
        live_dir,
    )
    assert_model_values([0.5, None, 3.0, 4.0])


def reference_history(rows):
    contents_by_key = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if row["metric"] is not None and row["event_time"]:
            row = row | {name: row[name] or None for name in ("asset", "timeframe")}
            row["value"] = (
                row["value"]
                if row["value"] is not None and isfinite(row["value"])
                else None
            )
            content = tuple(
                (row[name] is not None, row[name]) for name in history.CONTENT
            )
            contents_by_key[tuple(row[name] for name in WRITE_KEY)][
                row["ingested_at"]
            ].append(content)
    for key, by_time in contents_by_key.items():
        runs = [
            (content, next(times))
            for content, times in groupby(sorted(by_time), lambda ts: max(by_time[ts]))
        ]
        for version, ((content, start), (_, end)) in enumerate(
            zip(runs, [*runs[1:], (None, None)]), 1
        ):
            yield dict(
                zip(
                    OBSERVATION_HISTORY.names,
                    [*key, version, *(value for _, value in content), start, end],
                )
            )


def test_sample_history_matches_python_reference(spark, sample_dir):
    table = read_table(sample_dir, "market_metrics")
    history_records = list(table)
    for rows in split_by_fetch_date(plain_loads.load_valid_payloads(sample_dir)):
        table, changes = plain_loads.upsert_rows(table, rows)
        history_records += changes
    assert_same_rows(
        history.keep_observation_history(spark, sample_dir),
        list(reference_history(history_records)),
    )


def test_history_with_hot_key_resumes_after_failure_and_splits_version(
    spark, tmp_path, monkeypatch
):
    stored = [
        make_observation("price", "2026-02-10", 1.0, ingested_at=day)
        for day in ("2026-02-18", "2026-02-25")
    ]
    for n in range(3000):
        value = float(n // 900 + n % 2 * (n < 1500))
        stored.append(
            make_observation(
                "hot",
                "2026-01-01",
                value,
                ingested_at=parse_utc("2026-01-01").replace(microsecond=n),
            )
        )
    payloads = make_payloads(
        {"obs_value": 2.0}, {"obs_value": 2.0, "fetched_at": parse_utc("2026-02-20")}
    )
    data = tmp_path / "data"
    target = tmp_path / "target"
    data_dir = write_tables(
        data, market_metrics=stored, loader_payloads=payloads, vocabulary=VOCABULARY
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history, "record_changes", lambda *_: 1 / 0)
        history.keep_observation_history(spark, data_dir, str(target))

    expected = list(
        reference_history(
            [
                *stored,
                make_observation("price", "2026-02-10", 2.0, ingested_at="2026-02-19"),
            ]
        )
    )
    assert [row["value"] for row in expected if row["metric"] == "price"] == [
        1.0,
        2.0,
        1.0,
    ]
    assert_same_rows(
        history.keep_observation_history(spark, data_dir, str(target)), expected
    )
    # The second daily batch was a no-op, so it wrote no history.
    assert len(list(target.glob("observation_history/*"))) == 2


def test_compaction_preserves_all_rows_and_leaves_one_version(
    spark, sample_dir, tmp_path
):
    merged = expected_table_after_batches(
        sample_dir, *split_by_fetch_date(plain_loads.load_valid_payloads(sample_dir))
    )
    expected = merged + plain_loads.read_json_files(sample_dir)[1]
    for _ in range(2):
        assert_same_rows(
            compaction.compact_market_metrics(spark, sample_dir, str(tmp_path)),
            expected,
        )
        assert [path.name for path in tmp_path.glob("market_metrics/*")] == [
            "000005-full-compacted"
        ]
        assert (
            len(list(tmp_path.glob("merge_changes/*")))
            == len(list(tmp_path.glob("failed_loads/*")))
            == 1
        )


def test_compaction_rejects_invalid_rewrite_and_retains_versions_of_other_runs(
    spark, tmp_path, monkeypatch
):
    stored = [
        make_observation("price", "2026-02-10", 0.5),
        *[make_observation(None, None, None, "")] * 2,
    ]
    live_dir = write_tables(
        tmp_path,
        market_metrics=stored,
        loader_payloads=make_payloads({}),
        vocabulary=VOCABULARY,
    )
    ingest_daily_batches(spark, live_dir, live_dir)
    expected = [
        make_observation("price", "2026-02-10", 1.0, ingested_at="2026-02-19"),
        *stored[1:],
    ]

    def write_deduplicated(df, *args, **kwargs):
        write_by_period(df.distinct(), *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stays as it was"
    ):
        patch.setattr(compaction, "write_by_period", write_deduplicated)
        compaction.compact(spark, live_dir, live_dir)
    assert_same_rows(read_observations(spark, live_dir), expected)

    report = compaction.compact(spark, live_dir, live_dir).first()
    (run_version_dir,) = tmp_path.glob("market_metrics/*-run-*")
    assert (report.n_rows_before, report.n_rows_after, report.n_files_after) == (
        3,
        3,
        2,
    )
    assert str(run_version_dir) in report.left_to_expire

    revision = make_observation("price", "2026-02-10", 7.0, ingested_at="2026-02-22")
    upsert(spark.createDataFrame([revision], MARKET_METRICS), live_dir, live_dir)
    ingest_daily_batches(spark, live_dir, live_dir)
    assert_same_rows(read_observations(spark, live_dir), [revision, *stored[1:]])


def test_unskewed_history_matches_chunked_result_without_row_numbering(
    spark, monkeypatch
):
    times = [
        None,
        None,
        "2026-02-18",
        "2026-02-18",
        "2026-02-19",
        "2026-02-20",
        "2026-02-21",
        "2026-02-21",
    ]
    values = [1.0, 3.0, 2.0, None, 2.0, None, 1.0, 1.0]
    rows = [
        make_observation("price", "2026-02-10", value, asset, ts)
        for asset in ("COIN", None)
        for ts, value in zip(times, values)
    ]
    records_df = history.extract_history_records(
        spark.createDataFrame(rows, MARKET_METRICS)
    )
    expected = collect_rows(history._build_versions_chunked(records_df), "version")
    assert [row["value"] for row in expected if row["asset"]] == [3.0, 2.0, None, 1.0]

    monkeypatch.setattr(history, "number_rows", lambda *_: 1 / 0)
    assert_same_rows(history.build_version_history(records_df), expected)
