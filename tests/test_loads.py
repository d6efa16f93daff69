"""Tests for refresh, loader runs, bulk load and the underlying upsert. Malformed inputs are synthetic."""

import json
import re
from datetime import date
from math import nan

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_loads
from tests.tables import (
    assert_same_rows,
    parse_utc,
    make_observation,
    read_table,
    collect_rows,
    write_tables,
)
from tidegauge.plans import loader_runs
from tidegauge.schemas import MARKET_METRICS
from tidegauge.sources import merge
from tidegauge.sources.folders import (
    allocate_version_dir,
    get_observation_paths,
    get_table_paths,
    get_version_labels,
)
from tidegauge.sources.json_lines import parse_iso_timestamp, load_json_lines
from tidegauge.streaming.loads import stream_load_json_lines

VOCABULARY = [
    {"field_name": field, "term": term}
    for field, terms in {
        "source": ["Desk"],
        "market_type": ["crypto"],
        "metric_family": ["price"],
        "unit": ["usd", "btc"],
        "timeframe": ["1d"],
    }.items()
    for term in terms
]


def make_payloads(*overrides: dict) -> list[dict]:
    defaults = {
        "series": "s",
        "source_name": "Desk",
        "market_type": "crypto",
        "asset_code": "COIN",
        "metric_code": "price",
        "metric_family_code": "price",
        "unit": "usd",
        "timeframe_name": "1d",
        "obs_date": "2026-02-10",
        "obs_value": 1.0,
        "fetched_at": parse_utc("2026-02-19"),
    }
    return [
        defaults | {"payload_id": i} | override for i, override in enumerate(overrides)
    ]


def read_target_table(spark, target):
    return spark.read.schema(MARKET_METRICS).parquet(
        *get_observation_paths(spark, str(target))
    )


# Sample tables compared with the pure-Python reference implementation


def expected_table_after_batches(data_dir, *batches):
    table = read_table(data_dir, "market_metrics")
    for batch in batches:
        table, _ = plain_loads.upsert_rows(table, batch)
    return table


def split_by_fetch_date(rows):
    fetch_dates = sorted({row["fetched_at"].date() for row in rows})
    return [
        [row for row in rows if row["fetched_at"].date() == day] for day in fetch_dates
    ]


# Upsert


def test_upsert_updates_only_changed_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def old_row(day, value, **labels):
        return make_observation(
            "price", day, value, ingested_at="2026-01-31", payload="old", **labels
        )

    def new_row(day, value, **labels):
        return make_observation(
            "price", day, value, ingested_at="2026-02-19", payload="new", **labels
        )

    unchanged = [
        old_row("2025-06-01", 1.0),
        old_row(None, 1.0),
        old_row("2026-01-01", 1.0),
        old_row("2026-01-02", None),
        old_row("2026-01-04", 5.0),
    ]
    stored = [
        *unchanged,
        old_row("2026-01-03", nan),
        old_row("2026-01-04", 4.0),
        old_row("2026-01-04", 4.0),
        old_row("2026-01-05", None),
    ]
    stored.append(old_row("2026-01-06", 1.0, asset="", timeframe=""))
    batch = [
        new_row("2026-01-01", 1.0),
        new_row("2026-01-02", 2.0),
        new_row("2026-01-03", 3.0),
        new_row("2026-01-04", 5.0),
        new_row("2026-01-05", 6.0, unit="btc"),
        new_row("2026-01-06", 7.0, asset=None, timeframe=None),
        new_row("2026-02-01", 8.0),
    ]
    expected = [
        *unchanged,
        *batch[2:5],
        batch[3],
        new_row("2026-01-06", 7.0, asset="", timeframe=""),
        batch[6],
    ]
    data_dir = write_tables(tmp_path / "data", market_metrics=stored)
    target = tmp_path / "target"

    changes_df = merge.upsert(
        spark.createDataFrame(batch, MARKET_METRICS), data_dir, str(target)
    )
    assert [row["action"] for row in collect_rows(changes_df, "event_time")] == [
        "update"
    ] * 4 + ["insert"]
    assert_same_rows(read_target_table(spark, target), expected)

    assert merge.upsert(
        spark.createDataFrame([], MARKET_METRICS), data_dir, str(target)
    ).isEmpty()
    merge.upsert(
        spark.createDataFrame([*batch, new_row("2026-02-02", 9.0)], MARKET_METRICS),
        data_dir,
        str(target),
    )
    assert_same_rows(
        read_target_table(spark, target), [*expected, new_row("2026-02-02", 9.0)]
    )
    assert not list(target.glob("staged_batches/*"))

    # That batch was insert-only, so its version contains no existing rows. The next batch updates only January.
    (appended_partition,) = target.glob("market_metrics/000003-append/*=*")
    assert_same_rows(
        spark.read.parquet(str(appended_partition)), [new_row("2026-02-02", 9.0)]
    )
    updated_row = new_row("2026-01-01", 1.5)
    inserted_row = new_row("2026-02-03", 1.0)
    merge.upsert(
        spark.createDataFrame([updated_row, inserted_row], MARKET_METRICS),
        data_dir,
        str(target),
    )
    expected = [updated_row if row == unchanged[2] else row for row in expected]
    assert_same_rows(
        read_target_table(spark, target),
        [*expected, new_row("2026-02-02", 9.0), inserted_row],
    )
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in target.glob("market_metrics/*-patch/*=*")
    }
    assert row_counts == {"event_period=202601": 8, "event_period=202602": 1}


def test_upsert_pushes_down_time_range_filter_and_writes_parquet_statistics(
    spark, tmp_path, written_plans
):
    data_dir = write_tables(
        tmp_path, market_metrics=[make_observation("price", "1999-12-31", 1.0)]
    )
    batch_df = spark.newSession().createDataFrame(
        [make_observation("price", "2026-02-10", 2.0)], MARKET_METRICS
    )
    merge.upsert(batch_df, data_dir, data_dir)

    (merge_plan,) = [
        plan
        for path, plan in written_plans.items()
        if f"{data_dir}/merge_changes/" in path
    ]
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(event_time,.*LessThanOrEqual\(event_time,",
        merge_plan,
    )
    (old_file,) = tmp_path.glob("market_metrics/*/event_period=199912/*.parquet")
    assert (
        pq.read_metadata(old_file)
        .row_group(0)
        .column(MARKET_METRICS.names.index("event_time"))
        .is_stats_set
    )


def test_change_set_uses_skew_join_for_hot_key(spark, tmp_path, capsys):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "shuffle.partitions": 40,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    batch_df = session.createDataFrame(
        [make_observation("price", "2026-02-10", -1.0)], MARKET_METRICS
    )
    literals = {
        name: F.lit(value)
        for name, value in make_observation(
            "price", "2026-02-10", 0, payload=""
        ).items()
    }
    asset = F.when(F.col("id") % 3 == 0, "COIN").otherwise(F.col("id").cast("string"))
    stored_df = session.range(60_000, numPartitions=8).withColumns(
        literals | {"asset": asset, "value": F.sqrt("id")}
    )

    changes_df = merge.compute_change_set(stored_df, batch_df)
    assert [(row.action, row.changed_rows) for row in changes_df.collect()] == [
        ("update", 20_000)
    ]
    changes_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_readers_see_only_committed_versions(spark, tmp_path):
    table_dir = str(tmp_path / "table")

    def write_version(kind, rows, label="", replaces=()):
        version_dir = allocate_version_dir(spark, table_dir, kind, label, replaces)
        spark.createDataFrame(rows, "part int, n int").write.partitionBy(
            "part"
        ).parquet(version_dir, mode="append")

    def read_values():
        return sorted(
            row.n
            for row in spark.read.schema("n int")
            .parquet(*get_table_paths(spark, table_dir))
            .collect()
        )

    write_version("full", [(1, 1), (2, 2)])
    write_version("append", [(1, 3), (2, 4)], "batch-0")
    write_version("append", [(2, 5)], replaces=[2])
    assert read_values() == [1, 3, 5]

    uncommitted_dir = tmp_path / "table" / "000004-full-batch-1" / "part=1"
    uncommitted_dir.mkdir(parents=True)
    assert read_values() == [1, 3, 5]
    assert get_version_labels(spark, table_dir) == {"", "batch-0"}

    allocate_version_dir(spark, table_dir, "append", replaces=[1])
    assert read_values() == [1, 3, 5]
    write_version("append", [], replaces=[1])
    assert read_values() == [5]

    write_version("full", [(3, 6)])
    assert read_values() == [6]


# Loader runs


def test_validation_reports_first_invalid_field(spark, tmp_path):
    cases = [
        ({"asset_code": "", "timeframe_name": "", "metric_code": "größe 1"}, None),
        ({"source_name": "desk", "unit": None}, "source"),
        ({"market_type": None}, "market_type"),
        ({"metric_family_code": "usd"}, "metric_family"),
        ({"unit": "usd "}, "unit"),
        ({"timeframe_name": "1D", "metric_code": ""}, "timeframe"),
        ({"metric_code": "Émission", "obs_value": None}, "metric"),
        ({"obs_value": nan, "obs_date": None}, "value"),
        ({"obs_date": "2026-02-30T10:00:00Z"}, "event_time"),
    ]
    data_dir = write_tables(
        tmp_path,
        vocabulary=VOCABULARY,
        loader_payloads=make_payloads(*[case for case, _ in cases]),
    )
    actual = {
        row["payload_id"]: row["failed_field"]
        for row in collect_rows(loader_runs.validate_raw_rows(spark, data_dir))
    }
    assert [actual.get(i) for i in range(len(cases))] == [field for _, field in cases]


def test_payloads_are_normalized_to_compact_json_with_sorted_keys(spark, tmp_path):
    invalid_records = [
        "{ }",
        "[1]",
        '{"a": 1} x',
        '{"a":',
        '{"a": 01}',
        '{"a": 1, 2: 3}',
        None,
    ]
    records = [
        '{ "b": {"z": 19529714.0, "a": [-2, 1e-05, "3.0 \\" 4"]}, "a": null }',
        *invalid_records,
    ]
    payloads = make_payloads(
        *[
            {"raw_observation": text, "obs_date": "2026-02-10T23:30:00-05:00"}
            for text in records
        ]
    )
    rows = collect_rows(
        loader_runs.map_raw_rows(
            spark, write_tables(tmp_path, loader_payloads=payloads)
        ),
        "payload_id",
    )
    assert (
        rows[0]["payload"]
        == '{"a":null,"b":{"a":[-2,1e-05,"3.0 \\" 4"],"z":19529714.0}}'
    )
    assert [row["payload"] for row in rows[1:]] == [None] * len(invalid_records)
    assert rows[0]["event_time"] == parse_utc("2026-02-10")


def test_payloads_keep_last_duplicate_key_and_preserve_number_like_strings(
    spark, tmp_path
):
    record = r'{"a": 1, "b": ["\f12", "\u000C3", "\f\f4", "x\"\f5", "\\f6"], "\f7": 8, "a": 2.0}'
    data_dir = write_tables(
        tmp_path, loader_payloads=make_payloads({"raw_observation": record})
    )
    assert json.loads(
        loader_runs.map_raw_rows(spark, data_dir).first().payload
    ) == json.loads(record)


def test_catch_up_resumes_after_failure_and_preserves_first_ingestion_times(
    spark, tmp_path, monkeypatch
):
    values_by_day = {
        "2026-02-21": (1.0, 1.0),
        "2026-02-19": (1.0, 1.0),
        "2026-02-20": (1.0, 2.0),
    }
    overrides = [
        {"metric_code": metric, "obs_value": value, "fetched_at": parse_utc(day)}
        for day in values_by_day
        for metric, value in zip(["steady", "restored"], values_by_day[day])
    ]
    data_dir = write_tables(
        tmp_path / "data",
        vocabulary=VOCABULARY,
        loader_payloads=make_payloads(*overrides),
    )
    target = tmp_path / "target"
    write_by_period = merge.write_by_period

    def fail_on_second_day(df, version_dir):
        if "run-2026-02-20" in version_dir:
            raise RuntimeError("stopped")
        write_by_period(df, version_dir)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(merge, "write_by_period", fail_on_second_day)
        loader_runs.catch_up_missed_runs(spark, data_dir, str(target))
    assert [
        label[:14] for label in get_version_labels(spark, f"{target}/market_metrics")
    ] == ["run-2026-02-19"]
    assert len(list(target.glob("staged_batches/*"))) == 1

    rows = collect_rows(
        loader_runs.catch_up_missed_runs(spark, data_dir, str(target)), "metric"
    )
    assert [(row["metric"], row["value"], row["ingested_at"]) for row in rows] == [
        ("restored", 1.0, parse_utc("2026-02-21")),
        ("steady", 1.0, parse_utc("2026-02-19")),
    ]
    assert len(list(target.glob("market_metrics/*/_SUCCESS"))) == 3


def test_catch_up_with_late_payloads_for_completed_day_matches_fresh_run(
    spark, tmp_path
):
    def make_override(metric, value, fetched_at):
        return {
            "series": metric,
            "metric_code": metric,
            "obs_value": value,
            "fetched_at": parse_utc(fetched_at),
        }

    payloads = make_payloads(
        make_override("first", 1.0, "2026-02-18"),
        make_override("spoiled", 1.0, "2026-02-19") | {"obs_date": "2025-05-05"},
        make_override("steady", 2.0, "2026-02-20"),
        make_override("late", 3.0, "2026-02-19T22:00"),
        make_override("spoiled", None, "2026-02-19T22:00"),
        make_override("steady", 2.0, "2026-02-19T22:00"),
    )
    data_dir = write_tables(
        tmp_path, vocabulary=VOCABULARY, loader_payloads=payloads[:3]
    )
    assert loader_runs.catch_up_missed_runs(spark, data_dir, data_dir).count() == 3
    unrelated_batch_df = spark.createDataFrame(
        [make_observation("other", "2026-02-10", 9.0)], MARKET_METRICS
    )
    merge.upsert(unrelated_batch_df, data_dir, data_dir)

    write_tables(tmp_path, loader_payloads=payloads[3:])
    rows = collect_rows(
        loader_runs.catch_up_missed_runs(spark, data_dir, data_dir), "metric"
    )
    assert [(row["metric"], row["ingested_at"]) for row in rows] == [
        ("first", parse_utc("2026-02-18")),
        ("late", parse_utc("2026-02-19T22:00")),
        ("other", parse_utc("2026-02-18")),
        ("steady", parse_utc("2026-02-19T22:00")),
    ]
    versions = sorted(tmp_path.glob("market_metrics/*"))
    loader_runs.catch_up_missed_runs(spark, data_dir, data_dir)
    assert sorted(tmp_path.glob("market_metrics/*")) == versions


# Refresh date windows and options


@pytest.fixture
def delivered_dir(tmp_path):
    labels = {"remote_key": "k", "metric_family_code": "price", "unit": "usd"}
    days = ["2025-06-30", "2026-01-20", "2026-01-21", "2026-02-19", "2026-02-20"]
    daily_body = json.dumps(
        {"observations": [{"date": day, "value": 1} for day in days]}
    )
    bodies = [
        ("plain", daily_body),
        ("own_dates", daily_body),
        (
            "monthly",
            "TIME_PERIOD,OBS_VALUE\n2025-12,1\n2026-01,1\n2026-02-28,1\n2026-03,1",
        ),
        ("mislabelled", daily_body),
        ("mislabelled_but_empty", "{}"),
        ("half_broken", daily_body),
        ("half_broken", daily_body[:40]),
        ("keyless", daily_body),
        ("uncatalogued", daily_body),
    ]
    date_overrides = {
        "start_date": date(2026, 1, 20),
        "end_date": date(2026, 1, 21),
        "backfill_start_date": date(2025, 1, 1),
    }
    settings = {
        "plain": {},
        "own_dates": date_overrides,
        "monthly": {"provider": "period_csv"},
        "mislabelled": {"unit": "USD"},
        "mislabelled_but_empty": {"unit": "USD"},
        "half_broken": {},
        "keyless": {"remote_key": ""},
    }
    return write_tables(
        tmp_path / "data",
        vocabulary=VOCABULARY,
        provider_defaults=[
            {"provider": provider, "source_name": "Desk", "market_type": "crypto"}
            for provider in ("observation_json", "period_csv")
        ],
        series_catalog=[
            {"series": name, "provider": "observation_json"} | labels | override
            for name, override in settings.items()
        ],
        provider_responses=[
            {
                "response_id": i,
                "series": name,
                "url": "u",
                "fetched_at": parse_utc("2026-02-19T01:00"),
                "body": body,
            }
            for i, (name, body) in enumerate(bodies)
        ],
    )


# Bulk load


def make_json_line(*omitted_fields: str, **changes) -> str:
    row = make_observation("price", None, 1.5) | {
        "event_time": "2026-02-10T00:00:00",
        "ingested_at": "2026-02-19T06:00:00Z",
    }
    return json.dumps(
        {
            name: value
            for name, value in (row | changes).items()
            if name not in omitted_fields
        }
    )


def test_one_invalid_line_rejects_entire_file(spark, tmp_path):
    valid_lines = [
        make_json_line("asset", "payload", timeframe=None, value=2),
        make_json_line(event_time="2026-02-10T21:30:00.25-05:00"),
        make_json_line(event_time="2026-02-10T03:00+0530", unit="anything"),
        " ",
        "",
    ]
    invalid_lines = [
        *[make_json_line(value=value) for value in ["1.5", None, True, nan]],
        *[
            make_json_line(event_time=time)
            for time in [
                "2026-02-30T00:00:00",
                "2026-02-10",
                "2026-02-10T25:00:00",
                5,
                "",
            ]
        ],
        make_json_line("metric"),
        make_json_line(unit=7),
        make_json_line(payload={"a": 1}),
        make_json_line(Asset="COIN"),
        make_json_line()[:-1],
        make_json_line() * 2,
        f"[{make_json_line()}]",
    ]
    files_dir = tmp_path / "files"
    (files_dir / "nested").mkdir(parents=True)
    (files_dir / "nested" / "good.jsonl").write_text(
        "\n".join(valid_lines + valid_lines)
    )
    for i, line in enumerate(invalid_lines):
        (files_dir / f"bad-{i}.jsonl").write_text(f"{make_json_line()}\n{line}\n")

    loaded_df = load_json_lines(
        spark, write_tables(tmp_path / "data"), files_dir=str(files_dir)
    )
    expected_times = [
        parse_utc("2026-02-09T21:30"),
        parse_utc("2026-02-10"),
        parse_utc("2026-02-11T02:30:00.25"),
    ]
    assert [
        row["event_time"] for row in collect_rows(loaded_df, "event_time")
    ] == sorted(expected_times * 2)


def test_parses_all_iso_timestamp_formats(spark):
    expected = {
        "20260218T000000Z": parse_utc("2026-02-18"),
        "20260218T0130-0100": parse_utc("2026-02-18T02:30"),
        "2026-02-18T07": parse_utc("2026-02-18T07:00"),
        "2026-02-18T07:08:09,1234567+01": parse_utc("2026-02-18T06:08:09.123456"),
        "2026-W01-1T00:00": parse_utc("2025-12-29"),
        "2026W083T12Z": parse_utc("2026-02-18T12:00"),
        "2024-366T00:00:00": parse_utc("2024-12-31"),
        **dict.fromkeys(
            [
                "2026-366T00",
                "2025-W53-1T00",
                "2026-0218T00",
                "20260230T00",
                "20260218T00:0000",
                "x",
                None,
            ]
        ),
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    rows = collect_rows(
        input_df.withColumn("instant", parse_iso_timestamp(input_df.text))
    )
    assert {row["text"]: row["instant"] for row in rows} == expected


def test_json_line_with_duplicate_key_is_accepted(spark, tmp_path):
    line = '{"value": "none", ' + make_json_line(event_time="20260218T000000Z")[1:]
    data_dir = write_tables(
        tmp_path,
        metric_lines=[{"line_id": 1, "file_name": "a.jsonl", "line_text": line}],
    )
    (row,) = collect_rows(load_json_lines(spark, data_dir))
    assert (row["value"], row["event_time"]) == (1.5, parse_utc("2026-02-18"))
    assert stream_load_json_lines(spark.newSession(), data_dir).first().rows_loaded == 1


def test_bulk_load_modes(spark, tmp_path):
    lines = [{"line_id": 1, "file_name": "a.jsonl", "line_text": make_json_line()}]
    data_dir = write_tables(
        tmp_path / "data",
        market_metrics=[make_observation("price", "2026-02-01", 9.0)],
        metric_lines=lines,
    )
    target = str(tmp_path / "target")
    empty_dir = tmp_path / "none"
    empty_dir.mkdir()

    def load_values(**options):
        return [
            row["value"]
            for row in collect_rows(
                load_json_lines(spark, data_dir, target, **options), "value"
            )
        ]

    assert load_values(files_dir=str(empty_dir), mode="replace") == [9.0]
    assert load_values() == [1.5, 9.0]
    assert load_values() == [1.5, 1.5, 9.0]
    assert load_values(mode="replace") == [1.5]
    assert load_values(files_dir=str(empty_dir)) == [1.5]
