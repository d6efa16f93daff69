"""Row-by-row reference implementation of the loads, using plain Python and standard library parsers."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from html.parser import HTMLParser

from tests.tables import read_table

KEY_COLUMNS = ["source", "metric", "asset", "timeframe", "event_time"]
COMPARED_COLUMNS = ["value", "unit", "market_type", "metric_family"]
LABEL_COLUMNS = [
    "source",
    "market_type",
    "asset",
    "metric",
    "metric_family",
    "unit",
    "timeframe",
]
COLUMNS = [*LABEL_COLUMNS, "value", "event_time", "ingested_at", "payload"]
BAR_FIELD_NAMES = {
    "open_px": "Open",
    "high_px": "High",
    "low_px": "Low",
    "close_px": "Close",
    "adj_close_px": "Adj Close",
    "volume": "Volume",
}


def require(condition) -> None:
    if not condition:
        raise ValueError("unusable input")


def parse_strict_json(text, expected_type):
    require(text is not None)
    document = json.loads(text, parse_constant=lambda name: require(False))
    require(isinstance(document, expected_type))
    return document


def number(value):
    if isinstance(value, bool) or not set(str(value).strip()) <= set("0123456789.eE+-"):
        return None
    try:
        return float(value) if math.isfinite(float(value)) else None
    except ValueError:
        return None


def day(text: str) -> date:
    require(len(text) == 10 and text[4] == text[7] == "-")
    return date.fromisoformat(text)


def to_utc_midnight(obs_date: date) -> datetime:
    return datetime(obs_date.year, obs_date.month, obs_date.day, tzinfo=timezone.utc)


# Decoding


def decode_json_records(response, series):
    provider = series["provider"]
    body = response["body"]
    field = "value" if provider == "observation_json" else series["value_field"]
    if provider == "record_array":
        records, date_key = parse_strict_json(body, list), "d"
        require(
            not records
            or any(isinstance(record, dict) and field in record for record in records)
        )
    else:
        list_key, date_key = (
            ("data", "time") if provider == "paged_json" else ("observations", "date")
        )
        records = parse_strict_json(body, dict).get(list_key)
    for pos, record in enumerate(records if isinstance(records, list) else []):
        if (
            isinstance(record, dict)
            and record.get(date_key)
            and number(record.get(field)) is not None
        ):
            raw_date = str(record[date_key])
            extra = (
                {"series_id": series["remote_key"]}
                if provider == "observation_json"
                else {}
            )
            obs_date = day(
                raw_date[:10]
                if provider == "paged_json"
                else raw_date.partition("T")[0]
            )
            yield pos, obs_date, number(record[field]), record | extra


def decode_csv_records(response, series):
    require(response["body"] is not None)
    lines = [
        line for line in csv.reader(io.StringIO(response["body"], newline="")) if line
    ]
    for pos, line in enumerate(lines[1:]):
        cells = {
            name: dict(zip(lines[0], line)).get(name)
            for name in ("TIME_PERIOD", "OBS_VALUE")
        }
        period = cells["TIME_PERIOD"]
        value = number(cells["OBS_VALUE"])
        if period and value is not None:
            obs_date = day(period + "-01" if len(period) == 7 else period)
            yield pos, obs_date, value, cells | {"series_key": series["remote_key"]}


class EtfPageParser(HTMLParser):
    """Extract a page's visible text and the header and body cells of its first table with class "etf"."""

    def __init__(self, markup):
        super().__init__()
        self.pieces = []
        self.cells = {"thead": [], "tbody": []}
        self.table = "ahead"
        self.section = None
        self.in_cell = False
        self.nesting = 0
        self.feed(markup or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if (
            tag == "table"
            and self.table == "ahead"
            and "etf" in (dict(attrs).get("class") or "").split()
        ):
            self.table = "inside"
        elif self.table == "inside" and (tag == "table" or self.nesting):
            self.nesting += tag == "table"
        elif self.table == "inside" and tag in ("thead", "tbody", "tfoot", "tr"):
            self.section, self.in_cell = self.section if tag == "tr" else tag, False
        elif self.section in self.cells and tag in ("td", "th"):
            self.cells[self.section].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        if self.nesting:
            self.nesting -= tag == "table"
        elif self.table == "inside" and tag in (
            "td",
            "th",
            "tr",
            "thead",
            "tbody",
            "table",
        ):
            self.in_cell = False
            self.section = self.section if tag in ("td", "th", "tr") else None
            self.table = "behind" if tag == "table" else "inside"

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.pieces.append(data)
            if self.in_cell:
                self.cells[self.section][-1] += data


def parse_accounting_number(cell: str):
    if cell in ("", "-"):
        return None
    sign, digits = (-1, cell[1:-1]) if cell[0] + cell[-1] == "()" else (1, cell)
    value = number(digits.replace(",", ""))
    require(value is not None)
    return sign * value


def decode_flow_records(response, series):
    head, body = (
        [cell.strip() for cell in cells]
        for cells in EtfPageParser(response["body"]).cells.values()
    )
    require(head[:1] == ["Date"] and head[-1:] == ["Total"] and head[1:-1])
    records = []
    for pos, start in enumerate(range(0, len(body), len(head))):
        try:
            obs_date = datetime.strptime(body[start], "%d %b %Y").date()
        except ValueError:
            break
        require(start + len(head) <= len(body))
        *flows, total = map(
            parse_accounting_number, body[start + 1 : start + len(head)]
        )
        records.append(
            (
                pos,
                obs_date,
                total,
                {
                    "url": response["url"],
                    "total": total,
                    "etfs": dict(zip(head[1:], flows)),
                },
            )
        )
    records = [record for record in records if record[2] is not None]
    require(records)
    return records


def decode_summary_records(response, series):
    text = re.sub(r"\s+", " ", " ".join(EtfPageParser(response["body"]).pieces))
    amount_pattern = (
        rf"([0-9][0-9,]*(?:\.[0-9]+)?) {re.escape(series['value_field'])} in (\w+)"
    )
    verb_pattern = "increased|decreased|rose|fell|remained unchanged"
    match = re.search(
        rf"(?i)(?:{verb_pattern}) (?:to|at) {amount_pattern} from {amount_pattern}",
        text,
    )
    require(match)
    years = re.findall(rf"\bin {match[2]} ([0-9]{{4}})\b", text)
    require(years)
    current, previous = (
        datetime.strptime(f"{match[group]} {years[0]}", "%B %Y").date()
        for group in (2, 4)
    )
    payload = {"url": response["url"], "sentence": match[0]}
    yield 0, previous.replace(
        year=previous.year - (previous > current)
    ), parse_accounting_number(match[3]), payload
    yield 1, current, parse_accounting_number(match[1]), payload


DECODERS = {
    "observation_json": decode_json_records,
    "paged_json": decode_json_records,
    "record_array": decode_json_records,
    "period_csv": decode_csv_records,
    "flow_table": decode_flow_records,
    "summary_page": decode_summary_records,
}


def decode(response, series):
    """Return the observations in a response, or None if decoding fails."""
    try:
        records = list(DECODERS[series["provider"]](response, series))
    except ValueError:
        return None
    return [
        dict(pos=pos, obs_date=obs_date, value=value, payload=json.dumps(raw))
        for pos, obs_date, value, raw in records
    ]


def decode_bar(bar, series):
    values = {
        column: bar[column]
        for column in BAR_FIELD_NAMES
        if number(bar[column]) is not None
    }
    if series["value_field"] not in values:
        return []
    payload = {BAR_FIELD_NAMES[name]: values[name] for name in values}
    payload |= {"ticker": bar["ticker"], "date": str(bar["bar_date"])}
    return [
        dict(
            pos=0,
            obs_date=bar["bar_date"],
            value=values[series["value_field"]],
            payload=json.dumps(payload),
        )
    ]


def load_resolved_catalog(data_dir):
    providers = {
        row["provider"]: row for row in read_table(data_dir, "provider_defaults")
    }
    catalog = {}
    for entry in read_table(data_dir, "series_catalog"):
        defaults = providers.get(entry["provider"], {})
        row = {
            name: defaults.get(name) if value is None else value
            for name, value in entry.items()
        }
        timeframe = {"daily": "1d", "weekly": "1wk", "monthly": "1mo"}.get(
            (row["frequency"] or "").strip().lower()
        )
        needs_field = row["provider"] in (
            "paged_json",
            "record_array",
            "summary_page",
            "price_bars",
        )
        config_errors = {
            "unknown_provider": not defaults,
            "missing_key": not row["remote_key"],
            "missing_field": needs_field and not row["value_field"],
        }
        catalog[row["series"]] = row | {
            "source": row["source_name"],
            "asset": row["asset_code"] or None,
            "metric": row["metric_code"] or row["series"],
            "metric_family": row["metric_family_code"],
            "timeframe": timeframe or row["timeframe_name"] or None,
            "problem": next(
                (name for name, has_error in config_errors.items() if has_error), None
            ),
        }
    return catalog


def load_decoded_responses(data_dir, provider):
    catalog = load_resolved_catalog(data_dir)
    rows = []
    for response in read_table(data_dir, "provider_responses"):
        series = catalog.get(response["series"], {})
        has_field = series.get("value_field") or provider in (
            "observation_json",
            "period_csv",
            "flow_table",
        )
        if series.get("provider") == provider and has_field:
            records = decode(response, series)
            if records is None:
                rows.append(
                    dict(
                        response,
                        pos=-1,
                        obs_date=None,
                        value=None,
                        payload=None,
                        failed=True,
                    )
                )
            rows += [dict(response | record, failed=False) for record in records or []]
    return rows


def join_bars_to_series(data_dir):
    series_by_ticker = defaultdict(list)
    for series in load_resolved_catalog(data_dir).values():
        if series["provider"] == "price_bars":
            series_by_ticker[series["remote_key"]].append(series)
    return [
        (bar, series)
        for bar in read_table(data_dir, "price_bars")
        for series in series_by_ticker[bar["ticker"]]
    ]


# Validation and upserts


def failed_field(row, terms):
    rules = {
        name: (name, row[name]) in terms
        for name in ("source", "market_type", "metric_family", "unit")
    }
    rules["timeframe"] = (
        row["timeframe"] is None or ("timeframe", row["timeframe"]) in terms
    )
    rules["metric"] = row["metric"] and row["metric"] == row["metric"].lower()
    rules["value"] = row["value"] is not None
    rules["event_time"] = row["event_time"] is not None
    return next((name for name, is_valid in rules.items() if not is_valid), None)


def get_row_key(row):
    return tuple(
        row[name] or None if name in ("asset", "timeframe") else row[name]
        for name in KEY_COLUMNS
    )


def get_latest_per_key(rows):
    latest = {}
    for row in sorted(rows, key=lambda row: (row["ingested_at"], row["arrival"])):
        latest[get_row_key(row)] = row | {
            "n_occurrences": latest.get(get_row_key(row), {}).get("n_occurrences", 0)
            + 1
        }
    return latest


def upsert_rows(existing_rows, incoming_rows):
    """Return the table after the upsert and the batch rows that were inserted or updated."""
    batch = get_latest_per_key(incoming_rows)
    changes = {
        key: batch[key] | {"action": "insert"}
        for key in batch.keys() - set(map(get_row_key, existing_rows))
    }
    table = list(changes.values())
    for old in existing_rows:
        new = batch.get(get_row_key(old))
        if new and any(
            old[name] is not None and old[name] != new[name]
            for name in COMPARED_COLUMNS
        ):
            old = old | {
                name: new[name]
                for name in [*COMPARED_COLUMNS, "payload", "ingested_at"]
            }
            changes[get_row_key(old)] = new | {"action": "update"}
        table.append(old)
    return table, list(changes.values())


def refresh(
    data_dir, days=30, start=None, end=None, backfill=False, per_response=False
):
    """Return the load report and the rows from successful loads."""
    catalog = load_resolved_catalog(data_dir)
    terms = {tuple(row.values()) for row in read_table(data_dir, "vocabulary")}
    loads = defaultdict(list)
    for response in read_table(data_dir, "provider_responses"):
        series = catalog.get(response["series"], {})
        records = (
            decode(response, series)
            if series.get("provider") in DECODERS and not series["problem"]
            else []
        )
        key = (
            response["series"],
            response["fetched_at"].date(),
            response["response_id"] if per_response else None,
        )
        if series.get("provider") != "price_bars":
            loads[key].append(
                (response["response_id"], response["fetched_at"], records)
            )
    for bar, series in [] if per_response else join_bars_to_series(data_dir):
        batch = (bar["bar_id"], bar["fetched_at"], decode_bar(bar, series))
        loads[series["series"], bar["fetched_at"].date(), None].append(batch)

    report, valid_rows = [], []
    for (name, run_date, response_id), batches in loads.items():
        series, rows = catalog.get(name), []
        if series is None or series["problem"]:
            status = "bad_settings" if series else "unknown_series"
        elif any(records is None for _, _, records in batches):
            status = "decode_failed"
        else:
            default_start = date.min if backfill else run_date - timedelta(days - 1)
            start_date = (
                start
                or (backfill and series["backfill_start_date"])
                or series["start_date"]
                or default_start
            )
            end_date = end or series["end_date"] or run_date
            prefix_len = (
                7 if series["provider"] in ("period_csv", "summary_page") else 10
            )
            rows = [
                series
                | record
                | dict(
                    event_time=to_utc_midnight(record["obs_date"]),
                    ingested_at=fetched_at,
                    arrival=(id_, record["pos"]),
                )
                for id_, fetched_at, records in batches
                for record in records
                if str(start_date)[:prefix_len]
                <= str(record["obs_date"])[:prefix_len]
                <= str(end_date)[:prefix_len]
            ]
            status = (
                "invalid" if any(failed_field(row, terms) for row in rows) else "ok"
            )
        dates = [row["obs_date"] for row in rows if status == "ok"]
        valid_rows += rows if status == "ok" else []
        stats = dict(
            n_rows=len(dates),
            first_date=min(dates, default=None),
            last_date=max(dates, default=None),
        )
        report.append(
            dict(series=name, run_date=run_date, response_id=response_id, status=status)
            | stats
        )
    return report, valid_rows


def load_mapped_payloads(data_dir):
    terms = {tuple(row.values()) for row in read_table(data_dir, "vocabulary")}
    rows = []
    for raw in read_table(data_dir, "loader_payloads"):
        row = raw | {
            "source": raw["source_name"],
            "asset": raw["asset_code"] or None,
            "metric": raw["metric_code"],
            "metric_family": raw["metric_family_code"],
            "timeframe": raw["timeframe_name"] or None,
            "value": number(raw["obs_value"]),
            "ingested_at": raw["fetched_at"],
            "arrival": raw["payload_id"],
            "load": (raw["series"], raw["fetched_at"].date()),
        }
        try:
            row["event_time"] = to_utc_midnight(
                day((raw["obs_date"] or "").partition("T")[0])
            )
        except ValueError:
            row["event_time"] = None
        try:
            row["payload"] = (
                raw["raw_observation"]
                if parse_strict_json(raw["raw_observation"], dict)
                else None
            )
        except ValueError:
            row["payload"] = None
        rows.append(row | {"failed_field": failed_field(row, terms)})
    return rows


def load_valid_payloads(data_dir):
    rows = load_mapped_payloads(data_dir)
    failed_loads = {row["load"] for row in rows if row["failed_field"]}
    return [row for row in rows if row["load"] not in failed_loads]


# JSON lines


def parse_json_line(text):
    """Parse a JSON line into a row, or return None if it is invalid."""
    try:
        record = parse_strict_json(text, dict)
        require(record.keys() <= set(COLUMNS))
        row = {name: record.get(name) for name in COLUMNS}
        for name, value in row.items():
            is_allowed_null = value is None and name in (
                "asset",
                "timeframe",
                "payload",
            )
            require(
                is_allowed_null
                or type(value) in ((int, float) if name == "value" else (str,))
            )
        for name in ("event_time", "ingested_at"):
            require(row[name][10:11] == "T")
            timestamp = datetime.fromisoformat(row[name])
            row[name] = (
                timestamp
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=timezone.utc)
            )
        return row
    except ValueError:
        return None


def read_json_files(data_dir):
    """Return a per-file report and the rows from files with no invalid lines."""
    files = defaultdict(list)
    for line in read_table(data_dir, "metric_lines"):
        files[line["file_name"]] += (
            [parse_json_line(line["line_text"])]
            if (line["line_text"] or "").strip()
            else []
        )
    report, valid_rows = [], []
    for name, rows in files.items():
        loaded_rows = rows if all(rows) else []
        times = [row["event_time"] for row in loaded_rows]
        counts = dict(
            file_name=name,
            n_lines=len(rows),
            n_bad=rows.count(None),
            rows_loaded=len(loaded_rows),
        )
        time_range = dict(
            first_event_time=min(times, default=None),
            last_event_time=max(times, default=None),
        )
        report.append(counts | time_range)
        valid_rows += loaded_rows
    return report, valid_rows
