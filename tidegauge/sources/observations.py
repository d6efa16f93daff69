"""The single read path for the observation table, used by every model, check and merge.

The table consists of the source files plus the versions written by later loads. Loads write the declared types,
but source files may store values or timestamps as strings. They are therefore read with their stored schema and then
cast, and values that cannot be cast become null instead of failing the job.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tidegauge.schemas import MARKET_METRICS
from tidegauge.sources.folders import (
    TableVersion,
    resolve_current_paths,
    list_observation_versions,
)

TIMESTAMP_COLUMNS = ("event_time", "ingested_at")


def infer_stored_schema(spark: SparkSession, source_path: str) -> StructType:
    """Return the declared schema, with the value and timestamp column types taken from the source files."""
    try:
        file_schema = spark.read.parquet(source_path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return MARKET_METRICS
    # TIMESTAMP_NTZ columns in Parquet are read as UTC without a cast, which preserves predicate pushdown.
    overrides = [
        field
        for field in file_schema
        if field.name in ("value", *TIMESTAMP_COLUMNS)
        and field.dataType != TimestampNTZType()
    ]
    types = {field.name: field.dataType for field in [*MARKET_METRICS, *overrides]}
    return reduce(
        lambda schema, name: schema.add(name, types[name]), types, StructType()
    )


def cast_to_timestamp(column: Column) -> Column:
    """Cast any column to a timestamp. Dates and times without an offset are UTC regardless of the session time zone."""
    utc_candidates = [
        F.concat(column.cast("string"), F.lit(suffix))
        for suffix in ("Z", ":00Z", "T00:00:00Z")
    ]
    return F.coalesce(
        *[candidate.try_cast("timestamp") for candidate in utc_candidates],
        column.try_cast("timestamp")
    )


def cast_to_declared_schema(stored: DataFrame) -> DataFrame:
    """Cast the value and timestamp columns to their declared types. Columns that already match are unchanged."""
    types = dict(stored.dtypes)
    casts = {
        name: cast_to_timestamp(F.col(name))
        for name in TIMESTAMP_COLUMNS
        if types[name] != "timestamp"
    }
    return stored.withColumns(casts | {"value": F.col("value").try_cast("double")})


def read_versions(
    spark: SparkSession,
    versions: list[TableVersion],
    periods: Collection[int] | None = None,
) -> DataFrame:
    """Read the snapshot produced by the given versions, pruning partitions outside `periods` if it is set.

    If most of a version's partitions are needed, it is read from its root with a partition filter. Otherwise only the
    selected directories are listed, so a daily merge does not list the whole history.
    """
    current_paths = set(resolve_current_paths(versions))
    dfs = []
    leaf_paths = []
    for version in versions:
        selected = {
            period: path
            for period, path in version.folders.items()
            if path in current_paths
        }
        if periods is not None:
            selected = {
                period: path
                for period, path in selected.items()
                if not period or int(period) in periods
            }
        if selected and version.label == "delivered":
            dfs.append(
                cast_to_declared_schema(
                    spark.read.schema(infer_stored_schema(spark, selected[""])).parquet(
                        selected[""]
                    )
                )
            )
        elif len(selected) > max(1, len(version.folders) / 2):
            rows = spark.read.schema(MARKET_METRICS).parquet(
                min(selected.values()).rpartition("/")[0]
            )
            excluded_periods = [
                int(period) for period in version.folders.keys() - selected.keys()
            ]
            dfs.append(
                rows.filter(~F.col("event_period").isin(excluded_periods)).drop(
                    "event_period"
                )
            )
        else:
            leaf_paths += selected.values()
    if leaf_paths or not dfs:
        dfs.append(spark.read.schema(MARKET_METRICS).parquet(*leaf_paths))
    return reduce(DataFrame.unionByName, dfs)


def read_observations(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    periods: Collection[int] | None = None,
) -> DataFrame:
    """Read the current observation table, including all committed loads into `data_dir` and `target_dir`."""
    return read_versions(
        spark, list_observation_versions(spark, data_dir, target_dir), periods
    )
