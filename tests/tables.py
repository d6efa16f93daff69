"""Helpers for building small input tables and comparing results regardless of row order."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tidegauge import schemas
from tidegauge.rules import RULES

TABLES = [
    "market_metrics",
    "series_catalog",
    "provider_defaults",
    "provider_responses",
    "price_bars",
    "loader_payloads",
    "metric_lines",
    "reference_points",
    "vocabulary",
    "indicator_rules",
    "market_periods",
]


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or datetime as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_observation(
    metric, event_time, value, asset="COIN", ingested_at="2026-02-18", **overrides
) -> dict:
    """Build an observation row, using default labels unless overridden."""
    return {
        "source": "Desk",
        "market_type": "crypto",
        "asset": asset,
        "metric": metric,
        "metric_family": "price",
        "value": value,
        "unit": "usd",
        "timeframe": "1d",
        "event_time": (
            parse_utc(event_time) if isinstance(event_time, str) else event_time
        ),
        "ingested_at": (
            parse_utc(ingested_at) if isinstance(ingested_at, str) else ingested_at
        ),
        "payload": None,
        **overrides,
    }


def make_daily_observations(metric, values, start="2020-01-01", **overrides):
    """Build one observation per day, skipping days whose value is an ellipsis."""
    days = [
        (parse_utc(start) + timedelta(days=i), value)
        for i, value in enumerate(values)
        if value is not ...
    ]
    return [make_observation(metric, day, value, **overrides) for day, value in days]


def make_edge_case_observations() -> list[dict]:
    """Generate synthetic observations with edge cases that the sample tables do not cover."""
    rng = random.Random(11)
    edge_values = [
        0.0,
        -0.0,
        0.9,
        0.98,
        1.0,
        1.05,
        2.5,
        -100.0,
        200.0,
        350.0,
        2000.0,
        5000.0,
        None,
        nan,
        inf,
        -inf,
    ]
    rows = []

    # Every metric gets band boundary values, multiple rows per day, and ties between versions.
    inputs = {metric for rule in RULES.values() for metric in rule.inputs.values()}
    for metric in sorted(inputs | {"btc_price", "btc_nupl", "btc_mvrv_zscore", ""}):
        for _ in range(120):
            time = parse_utc("2011-12-10") + timedelta(
                hours=12 * rng.randrange(90), microseconds=rng.choice([0, 0, -1])
            )
            ingested_at = rng.choice(
                ["2012-01-01", "2012-02-01T00:00:00.5", "2026-03-01T00:00:00.5"]
            )
            labels = {
                "timeframe": rng.choice(["1d", "1mo", "", None]),
                "source": rng.choice(["Desk", "Ledgerwyn"]),
            }
            rows.append(
                make_observation(
                    metric,
                    time,
                    rng.choice(edge_values),
                    "EDGES",
                    ingested_at,
                    **labels,
                )
            )

    # Series that stay constant for longer than the longest window and then move by one tick.
    for metric in ("vix", "move", "dxy", "btc_market_cap", "btc_mvrv"):
        rows += make_daily_observations(
            metric, [17.3] * 1040 + [17.4] * 5, start="2023-01-01", asset="FLAT"
        )
    rows += make_daily_observations(
        "spx", [0.0] * 205 + [3.0, -3.0] * 3, start="2025-01-01", asset="FLAT"
    )

    # A sub-second burst, hundreds of duplicates of one row, and outlier timestamps.
    start = parse_utc("2026-01-15")
    rows += [
        make_observation(
            "vix", start + timedelta(microseconds=i), rng.uniform(9, 60), "BURST"
        )
        for i in range(1500)
    ]
    rows += [make_observation("btc_sopr", start, 1.01, "BURST")] * 500
    rows += [
        make_observation("odd", time, 1.0, "")
        for time in ("1969-12-31T23:59:59.5", "1960-01-01", "2200-01-01", None)
    ]

    payloads = [
        '{"etfs": {"A": 1, "B": 1.0, "": -2e1, "C": "3", "D": null, "E": true}, "total": -18}',
        '{"etfs": {"A": 0}, "total": 0.06, "value": null}',
        '{"etfs": [1], "total": "1"}',
        '{"etfs": {"A": 1}} trailing',
        '[{"etfs": {"A": 1}}]',
        "",
    ]
    for day, payload in enumerate(payloads):
        rows.append(
            make_observation(
                "btc_etf_net_flow",
                start + timedelta(day),
                1.0,
                "BURST",
                payload=payload,
            )
        )
    return rows


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Append one Parquet file to each given input table. Any other missing tables are created empty."""
    for table in TABLES:
        table_dir = data_dir / f"{table}.parquet"
        if table in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(getattr(schemas, table.upper()))
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows_by_table.get(table, []), schema), part_file
            )
    return str(data_dir)


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB session in UTC with the input tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_column(df: DataFrame, name: str, order_by: str = "event_time") -> list:
    return [row[name] for row in collect_rows(df, order_by)]


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that columns, types and rows match the query, with a 1e-9 float tolerance, and return the row count."""
    actual, expected = df.toArrow(), pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-12, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    (name, left, right)
                    for left, right in pairs
                    if left[name] != right[name]
                )
            )
    return actual.num_rows


def assert_same_rows(
    df: DataFrame, expected_rows: list[dict], ignore: tuple[str, ...] = ()
) -> None:
    """Assert that a DataFrame has exactly the expected rows. Payloads are compared as JSON, and NaN equals NaN."""

    def normalize_row(row: dict) -> tuple:
        values = {
            name: "NaN" if row[name] != row[name] else row[name] for name in columns
        }
        if values.get("payload"):
            try:
                values["payload"] = json.dumps(
                    json.loads(values["payload"]), sort_keys=True
                )
            except ValueError:
                pass
        return tuple(values.items())

    columns = [name for name in df.columns if name not in ignore]
    actual = Counter(map(normalize_row, collect_rows(df)))
    expected = Counter(map(normalize_row, expected_rows))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}, {len(missing)} missing: {missing[:3]}"
