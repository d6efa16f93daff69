"""Command-line interface: `python -m tidegauge COMMAND --data FOLDER [--target FOLDER]`.

The exit code is 0 on success, 1 if the job finished but a load, check or feed failed, and 2 for invalid
arguments. A scheduler therefore treats a partial run as a failure, even though its successful output was saved.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidegauge.operators import (
    audits,
    checks,
    indicators,
    laws,
    layers,
    series,
    studies,
)
from tidegauge.plans import build, compaction, history, loader_runs, refresh, repair
from tidegauge.rules import REFRESH_WINDOW_DAYS
from tidegauge.sources import bars, decoders, json_lines
from tidegauge.sources.folders import allocate_version_dir, get_table_paths
from tidegauge.sources.observations import read_observations
from tidegauge.streaming import loads, signals

STREAMS = {
    "refresh_responses": loads.stream_refresh_responses,
    "load_json_lines": loads.stream_load_json_lines,
    "series_status": signals.stream_series_status,
    "exchange_flow_signal": signals.stream_exchange_flow_signal,
    "onchain_layer": signals.stream_onchain_layer,
}


def _is_report(job) -> bool:
    """Return whether `job` is a function that requires exactly `spark` and `data_dir` and takes no `target_dir`."""
    if not inspect.isfunction(job):
        return False
    parameters = inspect.signature(job).parameters
    required = [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and "target_dir" not in parameters


REPORTS = {
    name: job
    for module in (
        decoders,
        refresh,
        loader_runs,
        series,
        indicators,
        layers,
        checks,
        laws,
        audits,
        studies,
        build,
    )
    for name, job in inspect.getmembers(module, _is_report)
}


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def make_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidegauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, needs_target: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--target", required=needs_target, help="the folder to write tables to"
        )
        return subparser

    refresh_cmd = add_command(
        "refresh", "decode what providers delivered and merge it", needs_target=False
    )
    refresh_cmd.add_argument(
        "--persist",
        action="store_true",
        help="write the result; the default is a dry run",
    )
    refresh_cmd.add_argument(
        "--series", nargs="+", default=[], help="load only these catalogued series"
    )
    refresh_cmd.add_argument(
        "--days",
        type=int,
        help=f"the window's length, by default {REFRESH_WINDOW_DAYS}",
    )
    refresh_cmd.add_argument(
        "--start-date",
        type=date.fromisoformat,
        help="the window's first day, for every series",
    )
    refresh_cmd.add_argument(
        "--end-date",
        type=date.fromisoformat,
        help="the window's last day, for every series",
    )
    refresh_cmd.add_argument(
        "--backfill",
        action="store_true",
        help="load each series' whole delivered history",
    )

    add_command("land", "validate and merge the loaders' payloads as one batch")
    add_command("catch-up", "merge the loaders' pending days one by one")
    add_command(
        "repair",
        "rewrite the stored observations, and quarantine invalid, repeated and superseded rows",
    )
    add_command("compact", "fold the loads' versions of the observation table into one")
    add_command(
        "history",
        "start the history of revised values, or bring it up to date with the merges",
    )
    add_command("bars", "publish whole price bars by day, week and month")

    load_json_cmd = add_command("load-json", "bulk-load JSON-lines files")
    load_json_cmd.add_argument(
        "--files",
        help="the folder of the files; by default their lines come from metric_lines",
    )
    load_json_cmd.add_argument(
        "--mode", choices=["append", "replace"], default="append"
    )

    build_cmd = add_command("build", "publish the layer tables")
    build_cmd.add_argument(
        "--models",
        nargs="+",
        default=[],
        choices=build.MODELS,
        metavar="MODEL",
        help="only these",
    )
    add_command(
        "publish",
        "build and test the layers, and publish those of each asset that passes",
    )

    test_cmd = add_command("test", "run the data checks")
    check_names = checks.OBSERVATION_CHECKS + checks.MODEL_CHECKS + checks.LAW_CHECKS
    test_cmd.add_argument(
        "--checks",
        nargs="+",
        default=[],
        choices=check_names,
        metavar="CHECK",
        help="only these",
    )

    freshness_cmd = add_command(
        "freshness", "grade how recently each group of feeds loaded", needs_target=False
    )
    daily_cmd = add_command(
        "daily", "refresh, build and test, then show each layer's newest reading"
    )
    for subparser in (test_cmd, freshness_cmd, daily_cmd):
        subparser.add_argument(
            "--now",
            type=parse_utc_timestamp,
            default=datetime.now(timezone.utc),
            help="the clock",
        )

    stream_cmd = add_command(
        "stream", "process whatever has arrived since the last run"
    )
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--files", help="for load_json_lines, the folder in which the files appear"
    )

    report_cmd = add_command(
        "report", "show a report, or write it to the target", needs_target=False
    )
    report_cmd.add_argument(
        "name",
        choices=sorted(REPORTS),
        metavar="REPORT",
        help=", ".join(sorted(REPORTS)),
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the selected command and return True if it reported no failures."""
    status = F.col("status")
    match args.command:
        case "refresh":
            window = refresh.LoadWindow(
                args.days, args.start_date, args.end_date, args.backfill
            )
            if not args.persist:
                return (
                    refresh.preview_refresh(spark, args.data, window, args.series) == 0
                )
            if not args.target:
                raise ValueError("--persist needs a --target")
            report, _ = refresh.refresh(
                spark, args.data, args.target, window, args.series
            )
            return report.filter(status != "ok").isEmpty()
        case "land":
            return loader_runs.ingest_single_batch(spark, args.data, args.target) == 0
        case "catch-up":
            return loader_runs.ingest_daily_batches(spark, args.data, args.target) == 0
        case "load-json":
            json_lines.load_json_lines(
                spark, args.data, args.target, args.files, args.mode
            )
            report = spark.read.parquet(
                *get_table_paths(spark, f"{args.target}/json_line_files")
            )
            return report.filter(F.col("n_bad") > 0).isEmpty()
        case "repair":
            repair.repair_market_metrics(spark, args.data, args.target)
        case "compact":
            compaction.compact(spark, args.data, args.target).show(
                truncate=False, vertical=True
            )
        case "history":
            history.update_history(spark, args.data, args.target)
        case "bars":
            bars.build_bar_table(spark, args.data, args.target)
        case "publish":
            return (
                build.publish_tested_layers(spark, args.data, args.target)
                .filter(status == "held")
                .isEmpty()
            )
        case "build":
            build.build_models(spark, args.data, args.target, args.models)
        case "test":
            report = checks.run_data_tests(
                spark, args.data, args.target, args.checks, args.now
            )
            report = report.unionByName(
                spark.read.parquet(
                    *get_table_paths(spark, f"{args.target}/model_tests")
                )
            )
            report.show(truncate=False)
            return report.filter(status == "fail").isEmpty()
        case "freshness":
            observations = read_observations(spark, args.data, args.target)
            report = checks.grade_freshness(observations, args.now)
            if args.target:
                report.write.parquet(
                    allocate_version_dir(spark, f"{args.target}/source_freshness")
                )
            report.orderBy(F.desc("age_seconds")).show(truncate=False)
            return report.filter(status == "error").isEmpty()
        case "daily":
            build.daily_run(spark, args.data, args.target, args.now).orderBy(
                "asset", "layer"
            ).show(truncate=False)
            tables = ["refresh_loads", "source_freshness", "data_tests", "model_tests"]
            reports = [
                spark.read.parquet(*get_table_paths(spark, f"{args.target}/{table}"))
                for table in tables
            ]
            return all(
                report.filter(~status.isin("ok", "pass", "warn")).isEmpty()
                for report in reports
            )
        case "stream" if args.name == "load_json_lines":
            loads.stream_load_json_lines(spark, args.data, args.target, args.files)
        case "stream":
            STREAMS[args.name](spark, args.data, args.target)
        case "report" if args.target:
            REPORTS[args.name](spark, args.data).write.parquet(
                allocate_version_dir(spark, f"{args.target}/{args.name}")
            )
        case "report":
            REPORTS[args.name](spark, args.data).show()
    return True


def main(argv: Sequence[str] | None = None) -> int:
    parser = make_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tidegauge").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"tidegauge {args.command}")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )
    try:
        return 0 if run(spark, args) else 1
    except ValueError as exc:
        parser.error(str(exc))


if __name__ == "__main__":
    raise SystemExit(main())
