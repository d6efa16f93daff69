"""Bulk-load newline-delimited JSON files into the observation table.

Spark's JSON reader ignores unknown keys and coerces mismatched types, so a corrupt export would load
silently. This module validates each line against the table schema and rejects any file with an invalid line.
"""

import logging
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampType

from tidegauge.functions.expressions import (
    parse_iso_date,
    parse_json_document,
    extract_json_number,
)
from tidegauge.schemas import MARKET_METRICS, METRIC_LINES
from tidegauge.sources.folders import (
    get_completed_load_labels,
    allocate_version_dir,
    create_shared_dir,
    list_table_versions,
)
from tidegauge.sources.merge import write_by_period
from tidegauge.sources.observations import read_observations

log = logging.getLogger(__name__)

OPTIONAL_COLUMNS = ["asset", "timeframe", "payload"]

# An ISO 8601 datetime, with or without separators: year, date within the year, time and optional UTC offset.
ISO_DATETIME_PATTERN = (
    r"^((?!0000)\d{4})(-\d\d-\d\d|\d{4}|-W\d\d-[1-7]|W\d\d[1-7]|-?\d{3})"
    r"T(\d\d(?:(:?)\d\d(?:\4\d\d(?:[.,]\d+)?)?)?)(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 datetime into a timestamp, assuming UTC if it has no offset.

    Calendar dates, week dates and ordinal dates are supported.
    """

    def build_timestamp(parts: Column) -> Column:
        year, date_part, time_part, offset = (parts[index] for index in range(4))
        date_number = F.ltrim(date_part, F.lit("W")).cast("int")
        jan_4 = F.make_date(year, F.lit(1), F.lit(4))
        week = (date_number / 10).cast("int")
        week_date = F.date_add(
            jan_4, 7 * (week - 1) + date_number % 10 - 1 - F.weekday(jan_4)
        )
        ordinal_date = F.date_add(jan_4, date_number - 4)
        date = (
            F.when(
                date_part.startswith("W"),
                F.when(F.weekofyear(week_date) == week, week_date),
            )
            .when(
                F.length(date_part) == 3,
                F.when(F.dayofyear(ordinal_date) == date_number, ordinal_date),
            )
            .otherwise(
                parse_iso_date(
                    F.concat_ws(
                        "-",
                        year,
                        F.left(date_part, F.lit(2)),
                        F.right(date_part, F.lit(2)),
                    )
                )
            )
        )
        padded_time = F.regexp_replace(
            F.rpad(time_part, 12, "0"), r"(..)(..)(..)(.+)", "T$1:$2:$3.$4"
        )
        return F.concat(
            date.cast("string"), padded_time, F.regexp_replace(offset, "^$", "Z")
        ).try_cast("timestamp")

    year, date_part, time_part, offset = (
        F.regexp_extract(text, ISO_DATETIME_PATTERN, group) for group in (1, 2, 3, 5)
    )
    parts = F.array(
        year, F.translate(date_part, "-", ""), F.translate(time_part, ":.,", ""), offset
    )
    # Bind the parts to a lambda argument so they are extracted only once, however often they are referenced.
    return F.transform(
        F.array(parts), lambda groups: F.when(groups[0] != "", build_timestamp(groups))
    )[0]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into the table's columns, flagging blank lines (`is_blank`) and valid lines (`is_good`)."""
    json_fields = F.col("fields")
    columns = {}
    checks = [
        F.array_size(
            F.array_except(F.map_keys(json_fields), F.lit(MARKET_METRICS.names))
        )
        == 0
    ]
    for field in MARKET_METRICS:
        raw_value = json_fields[field.name]
        string_value = F.when(
            F.schema_of_variant(raw_value) == "STRING", raw_value.try_cast("string")
        )
        if field.dataType == DoubleType():
            columns[field.name] = extract_json_number(raw_value)
        elif field.dataType == TimestampType():
            columns[field.name] = parse_iso_timestamp(string_value)
        else:
            columns[field.name] = string_value

        is_parsed = F.col(field.name).isNotNull()
        is_missing = raw_value.isNull() | F.is_variant_null(raw_value)
        checks.append(
            is_parsed | is_missing if field.name in OPTIONAL_COLUMNS else is_parsed
        )

    document = parse_json_document(lines.sparkSession, F.col("line_text"))
    return (
        lines.withColumn("fields", document.try_cast("map<string, variant>"))
        .withColumns(columns)
        .select(
            "file_name",
            F.coalesce(~F.col("line_text").rlike(r"(?U)\S"), F.lit(True)).alias(
                "is_blank"
            ),
            F.coalesce(reduce(and_, checks), F.lit(False)).alias("is_good"),
            *MARKET_METRICS.names,
        )
    )


def build_file_report(parsed_lines: DataFrame) -> DataFrame:
    """Summarize each file: non-blank and invalid line counts, and the count and event time range of its loaded rows."""
    is_accepted = F.col("n_bad") == 0
    return (
        parsed_lines.groupBy("file_name")
        .agg(
            F.count_if(~F.col("is_blank")).alias("n_lines"),
            F.count_if(~F.col("is_blank") & ~F.col("is_good")).alias("n_bad"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        .select(
            "file_name",
            "n_lines",
            "n_bad",
            F.when(is_accepted, F.col("n_lines")).otherwise(0).alias("rows_loaded"),
            F.when(is_accepted, F.col("first_event_time")).alias("first_event_time"),
            F.when(is_accepted, F.col("last_event_time")).alias("last_event_time"),
        )
    )


def load_json_lines(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_dir: str | None = None,
    mode: Literal["append", "replace"] = "append",
    only_once: bool = False,
) -> DataFrame:
    """Append the valid files to the observation table, or replace it with them, and return the table.

    Input is read from `files_dir` if given, otherwise from the `metric_lines` landing table. Every file is
    reported in `json_line_files`. If there are no rows to load, the table is unchanged in both modes.
    This is a raw load: it neither validates labels nor deduplicates keys. With `only_once`, the load is skipped
    if an earlier `only_once` load already wrote the same batch of lines.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"The mode must be append or replace, not {mode!r}")
    target_dir = target_dir or create_shared_dir(spark, "load-json-lines")
    if files_dir:
        raw_lines = spark.read.text(files_dir, recursiveFileLookup=True)
        lines = raw_lines.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("value").alias("line_text"),
        )
    else:
        lines = spark.read.schema(METRIC_LINES).parquet(
            f"{data_dir}/metric_lines.parquet"
        )

    label = ""
    if only_once:
        checksum = F.sum(F.xxhash64("file_name", "line_text").cast("decimal(20,0)"))
        if (
            label := f"files-{lines.agg(checksum).first()[0]}"
        ) in get_completed_load_labels(spark, target_dir):
            return read_observations(spark, data_dir, target_dir)

    parsed_lines = parse_lines(lines).persist()
    try:
        report = build_file_report(parsed_lines)
        report_dir = allocate_version_dir(spark, f"{target_dir}/json_line_files")
        report.write.parquet(report_dir)
        report = spark.read.schema(report.schema).parquet(report_dir)
        n_rows, n_rejected = report.agg(
            F.sum("rows_loaded"), F.count_if(F.col("n_bad") > 0)
        ).first()

        if n_rows:
            rejected_files = report.filter(F.col("n_bad") > 0)
            rows = (
                parsed_lines.filter(F.col("is_good"))
                .join(rejected_files, "file_name", "left_anti")
                .select(*MARKET_METRICS.names)
            )
            table_dir = f"{target_dir}/market_metrics"
            if mode == "replace":
                write_by_period(
                    rows, allocate_version_dir(spark, table_dir, "full", label)
                )
            elif any(
                version.kind == "full"
                for version in list_table_versions(spark, table_dir)
            ):
                write_by_period(
                    rows, allocate_version_dir(spark, table_dir, "append", label)
                )
            else:
                stored = read_observations(spark, data_dir, target_dir)
                write_by_period(
                    stored.unionByName(rows),
                    allocate_version_dir(spark, table_dir, "full", label),
                )
    finally:
        parsed_lines.unpersist()

    log.info("Wrote %d rows", n_rows or 0)
    if n_rejected:
        log.warning(
            "%d files were rejected. They are listed in %s", n_rejected, report_dir
        )
    return read_observations(spark, data_dir, target_dir)
