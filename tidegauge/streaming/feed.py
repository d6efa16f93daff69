"""Change feed for the observation table: an initial snapshot, followed by the changes from each load.

Bulk loads are streamed from their appended rows and merges from their change sets, so updating one row makes a stream
process only that row. Only a load that rewrites rows without a change set, such as a repair, replacement or compaction,
starts a new generation, which the streams read from a new snapshot.
"""

from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.schemas import CHANGE_FIELDS, MARKET_METRICS
from tidegauge.sources.folders import (
    resolve_current_paths,
    list_observation_versions,
    list_table_versions,
)
from tidegauge.sources.merge import event_period
from tidegauge.sources.observations import (
    cast_to_declared_schema,
    read_observations,
    infer_stored_schema,
)

READING_COLUMNS = ["asset", "metric", "event_time", "value", "ingested_at"]


def read_observation_stream(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    table_dir: str,
    files_per_batch: int,
) -> tuple[DataFrame, str]:
    """Return the stream of readings and its generation name for the job that writes `table_dir`.

    `is_new` is true unless the reading updates stored rows. `is_backdated` is true if one of those rows was ingested at
    the same time or later. Only then does `ingested_at` not identify the current value, so the job must read the table.

    A job with output from an earlier generation processes the new snapshot in a single batch, so it never replaces
    a complete result with a partial one.
    """
    versions = list_observation_versions(spark, data_dir, target_dir)
    is_rewrite = [
        version.kind == "full" or (version.kind == "patch" and not version.changes)
        for version in versions
    ]
    n_snapshot_versions = len(versions) - is_rewrite[::-1].index(True)
    last_rewrite = versions[n_snapshot_versions - 1]
    is_in_target = min(last_rewrite.folders.values()).startswith(
        f"{target_dir.rstrip('/')}/market_metrics/"
    )
    generation = f"{'target' if is_in_target else 'data'}-{last_rewrite.number}"

    paths = resolve_current_paths(versions[:n_snapshot_versions])
    for version in versions[n_snapshot_versions:]:
        paths += [version.changes] if version.changes else version.folders.values()
    needs_rebuild = list_table_versions(
        spark, table_dir
    ) and not get_stream_output_paths(spark, table_dir, generation)

    def read_file_stream(schema: StructType, paths: list[str]) -> DataFrame:
        # Snapshot and append files have no change fields, so those are read as null.
        # Raise maxFileAge because by default Spark ignores files more than a week older than the newest.
        reader = spark.readStream.schema(StructType([*schema, *CHANGE_FIELDS])).option(
            "maxFileAge", "36500d"
        )
        if not needs_rebuild:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream accepts only one path, so use a brace glob to match multiple files and directories.
        root = commonprefix(
            [f"{path.rpartition('/')[0]}/" for path in paths]
        ).rpartition("/")[0]
        return reader.parquet(
            f"{root}/{{{','.join(path.removeprefix(f'{root}/') for path in paths)}}}"
        )

    source_path = versions[0].folders[""]
    if (
        source_path in paths
        and (schema := infer_stored_schema(spark, source_path)) != MARKET_METRICS
    ):
        load_paths = [path for path in paths if path != source_path] or [
            f"{target_dir}/market_metrics/none-yet"
        ]
        rows = cast_to_declared_schema(
            read_file_stream(schema, [source_path])
        ).unionByName(read_file_stream(MARKET_METRICS, load_paths))
    else:
        rows = read_file_stream(MARKET_METRICS, paths)

    # Merges treat empty and null assets as equal, but readers do not. Emit an update for each stored asset it replaced.
    assets = F.when(
        F.col("action") == "update", F.col("revised_assets.asset")
    ).otherwise(F.array("asset"))
    is_backdated = F.coalesce(
        F.col("replaced_at") >= F.col("ingested_at"), F.lit(False)
    )
    is_new = ~F.col("action").eqNullSafe("update")
    readings = rows.withColumn("asset", F.explode(assets))
    return (
        readings.select(
            *READING_COLUMNS, is_new.alias("is_new"), is_backdated.alias("is_backdated")
        ),
        generation,
    )


def get_stream_output_paths(
    spark: SparkSession, table_dir: str, generation: str
) -> list[str]:
    """Return the paths of a stream's output table, or an empty list if it was written from an earlier generation."""
    versions = list_table_versions(spark, table_dir)
    return resolve_current_paths(
        [
            version
            for version in versions
            if f"{version.label}-".startswith(f"{generation}-")
        ]
    )


def collect_backdated_periods(batch: DataFrame) -> list[int]:
    """Collect the periods in which a batch has backdated updates. Usually there are none."""
    return [
        period
        for (period,) in batch.filter("is_backdated")
        .select(event_period())
        .distinct()
        .collect()
    ]


def reload_backdated_readings(
    readings: DataFrame,
    batch: DataFrame,
    periods: list[int],
    data_dir: str,
    target_dir: str,
) -> DataFrame:
    """Replace readings with the table's current rows for each key that has a backdated update in the batch."""
    if not periods:
        return readings
    join_key = F.struct("asset", "metric", "event_time").alias("instant")
    backdated_keys = batch.filter("is_backdated").select(join_key)
    stored = read_observations(
        readings.sparkSession, data_dir, target_dir, periods
    ).select(*READING_COLUMNS, join_key)
    unaffected_rows = readings.select(*READING_COLUMNS, join_key).join(
        backdated_keys, "instant", "left_anti"
    )
    return unaffected_rows.unionByName(
        stored.join(backdated_keys, "instant", "left_semi")
    ).drop("instant")
