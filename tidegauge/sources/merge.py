"""Shared load steps: label validation, batch deduplication and upsert.

The observation table is partitioned by the month of `event_time`. A merge reads only the partitions that its
batch covers, rewrites only those with updated rows and appends to the rest, so the cost of a daily load does
not grow with the table's history.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from operator import and_, or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.expressions import utc_date
from tidegauge.schemas import CONTROLLED_LABELS, MARKET_METRICS, WRITE_KEY
from tidegauge.sources.folders import allocate_version_dir, list_table_versions
from tidegauge.sources.observations import read_observations

log = logging.getLogger(__name__)

# Columns used for change detection. The payload is excluded because providers embed the request time in it,
# so comparing it would mean ingested_at no longer recorded when a value was first captured.
COMPARED = ["value", "unit", "market_type", "metric_family"]
REVISED = [*COMPARED, "payload", "ingested_at"]


def validate_labels(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `failed_field`: the first label not in the vocabulary, or `metric` if that is missing or not lowercase.

    Only `timeframe` is nullable. The vocabulary has a few dozen rows, so it can be broadcast to avoid a shuffle.
    """
    joined = rows
    failures = []
    for label in CONTROLLED_LABELS:
        term_col = f"{label}_term"
        allowed_terms = vocabulary.filter(F.col("field_name") == label).select(
            F.col("term").alias(term_col)
        )
        joined = joined.join(allowed_terms, F.col(label) == F.col(term_col), "left")
        is_required = F.col(label).isNotNull() if label == "timeframe" else F.lit(True)
        failures.append(F.when(is_required & F.col(term_col).isNull(), label))

    metric = F.col("metric")
    failures.append(
        F.when(metric.isNull() | (metric == "") | (metric != F.lower(metric)), "metric")
    )
    return joined.select(*rows.columns, F.coalesce(*failures).alias("failed_field"))


def deduplicate_by_write_key(rows: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Keep the latest row per write key, ordered by `ingested_at` and then `tie_breakers`, and add `n_occurrences`."""
    order_cols = ["ingested_at", *tie_breakers]
    value_cols = [
        name for name in MARKET_METRICS.names if name not in WRITE_KEY + order_cols
    ]
    return (
        rows.groupBy(*WRITE_KEY)
        .agg(
            F.max(F.struct(*order_cols, *value_cols)).alias("last"),
            F.count("*").alias("n_occurrences"),
        )
        .select(*WRITE_KEY, "last.*", "n_occurrences")
    )


def write_key() -> Column:
    """Return the write key as a struct for null-safe joins. An empty asset or timeframe is normalized to null."""
    key_cols = [
        (
            F.nullif(name, F.lit("")).alias(name)
            if name in ("asset", "timeframe")
            else name
        )
        for name in WRITE_KEY
    ]
    return F.struct(*key_cols).alias("write_key")


def _write_key_matches() -> Column:
    """Return the write key join condition for `stored` and `batch`. An empty asset or timeframe matches null."""
    conditions = []
    for name in WRITE_KEY:
        stored_col = F.col(f"stored.{name}")
        batch_col = F.col(f"batch.{name}")
        if name in ("asset", "timeframe"):
            stored_col = F.coalesce(stored_col, F.lit(""))
            batch_col = F.coalesce(batch_col, F.lit(""))
        conditions.append(stored_col == batch_col)
    return reduce(and_, conditions)


def _is_revision() -> Column:
    """Check whether a `batch` row updates a `stored` row. A comparison with null never counts as a change."""
    return reduce(
        or_, [F.col(f"stored.{name}") != F.col(f"batch.{name}") for name in COMPARED]
    )


def compute_change_set(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Tag each batch row with its merge `action`: insert, update or unchanged.

    Keys must be unique within the batch. Matches are counted over an inner join, so Spark can split partitions
    that are skewed by a heavily duplicated stored key. Updates also carry `revised_assets`, the affected assets
    as stored, and `replaced_at`, the latest ingestion time of the rows they replace.
    """
    match_stats = (
        stored.alias("stored")
        .join(batch.alias("batch"), _write_key_matches())
        .groupBy(*[f"batch.{name}" for name in WRITE_KEY])
        .agg(
            F.count("*").alias("matched_rows"),
            F.count_if(_is_revision()).alias("changed_rows"),
            F.bool_or(_is_revision() & F.col("stored.asset").eqNullSafe("")).alias(
                "revises_blank"
            ),
            F.bool_or(_is_revision() & ~F.col("stored.asset").eqNullSafe("")).alias(
                "revises_named"
            ),
            F.max(F.when(_is_revision(), F.col("stored.ingested_at"))).alias(
                "replaced_at"
            ),
        )
    )
    asset_by_flag = {
        "revises_blank": F.lit(""),
        "revises_named": F.nullif("batch.asset", F.lit("")),
    }
    asset_structs = [
        F.when(F.col(flag), F.struct(asset.alias("asset")))
        for flag, asset in asset_by_flag.items()
    ]
    revised_assets = F.array_compact(F.array(asset_structs)).alias("revised_assets")
    action = F.when(F.col("matched_rows") == 0, "insert").when(
        F.col("changed_rows") > 0, "update"
    )
    return (
        batch.alias("batch")
        .join(match_stats.alias("stored"), _write_key_matches(), "left")
        .select(
            "batch.*", "matched_rows", "changed_rows", revised_assets, "replaced_at"
        )
        .fillna(0, ["matched_rows", "changed_rows"])
        .withColumn("action", action.otherwise("unchanged"))
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set's updates and inserts to the stored rows.

    Only the updates are joined. They are usually small enough to broadcast, which avoids shuffling the wide rows.
    """
    updates = changes.filter(F.col("action") == "update")
    inserts = changes.filter(F.col("action") == "insert").select(*MARKET_METRICS.names)

    is_revision = _is_revision()
    columns = {name: F.col(f"stored.{name}") for name in MARKET_METRICS.names}
    for name in REVISED:
        columns[name] = (
            F.when(is_revision, F.col(f"batch.{name}"))
            .otherwise(columns[name])
            .alias(name)
        )
    updated = (
        stored.alias("stored")
        .join(updates.alias("batch"), _write_key_matches(), "left")
        .select(*columns.values())
    )
    return updated.unionByName(inserts)


def event_period() -> Column:
    """Return a row's partition value: the UTC month of `event_time` as YYYYMM, or 0 if it is null."""
    event_date = utc_date(F.col("event_time"))
    return F.zeroifnull(F.year(event_date) * 100 + F.month(event_date))


def collect_periods(rows: DataFrame) -> list[int]:
    """Collect the distinct event periods of the given rows."""
    return [period for (period,) in rows.select(event_period()).distinct().collect()]


def transform_periods(
    stored: DataFrame,
    periods: Collection[int],
    rewrite: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `rewrite` to the stored rows in the given periods, and pass the rest through unchanged.

    This keeps a join in `rewrite` from shuffling and sorting the whole history for a few recent keys.
    """
    in_periods = event_period().isin(list(periods))
    return rewrite(stored.filter(in_periods)).unionByName(stored.filter(~in_periods))


def filter_paths_by_period(paths: Sequence[str], periods: Collection[int]) -> list[str]:
    """Prune partition paths to the given periods. Unpartitioned paths are always kept."""
    return [
        path
        for path in paths
        if "/event_period=" not in path or int(path.rsplit("=", 1)[1]) in periods
    ]


def write_by_period(
    rows: DataFrame,
    folder: str,
    sort_by: Sequence[str] = ("metric", "asset", "event_time"),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write rows in the layout that readers rely on: partitioned by period and sorted within each file.

    The rebalance splits large partitions across tasks and coalesces small ones. Sorting lets queries that filter
    on a metric skip unrelated row groups.
    """
    # Unlike Spark's default (INT96), this timestamp type has statistics, so time filters can skip row groups too.
    rows.sparkSession.conf.set(
        "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
    (
        rows.withColumn("event_period", event_period())
        .hint("rebalance", "event_period")
        .sortWithinPartitions("event_period", *sort_by)
        .write.options(**options or {})
        .partitionBy("event_period")
        .parquet(folder, mode="append")
    )


def _rewrite_periods(
    spark: SparkSession,
    rewrite: Callable[[DataFrame], DataFrame],
    periods: Collection[int],
    data_dir: str,
    target_dir: str,
    label: str,
    changes_dir: str = "",
) -> None:
    """Replace the given partitions with the result of applying `rewrite` to them, in a single commit.

    Output rows in other periods are appended. If the target has no full version yet, all periods are written.
    """
    table_dir = f"{target_dir}/market_metrics"
    is_patch = any(
        version.kind == "full" for version in list_table_versions(spark, table_dir)
    )
    stored = read_observations(
        spark, data_dir, target_dir, periods if is_patch else None
    )
    version_dir = allocate_version_dir(
        spark, table_dir, "append" if is_patch else "full", label, periods, changes_dir
    )
    write_by_period(
        rewrite(stored) if is_patch else transform_periods(stored, periods, rewrite),
        version_dir,
    )


def restore_keys(
    keys: DataFrame, snapshot: DataFrame, data_dir: str, target_dir: str, label: str
) -> None:
    """Roll back each `write_key` in `keys` to its rows in `snapshot`. Keys absent from the snapshot are deleted."""
    periods = collect_periods(keys.select("write_key.*"))
    restored_rows = snapshot.select("*", write_key()).join(
        keys, "write_key", "left_semi"
    )

    def restore(stored: DataFrame) -> DataFrame:
        unaffected_rows = stored.select("*", write_key()).join(
            keys, "write_key", "left_anti"
        )
        return unaffected_rows.unionByName(restored_rows).drop("write_key")

    _rewrite_periods(keys.sparkSession, restore, periods, data_dir, target_dir, label)


def upsert(
    batch: DataFrame, data_dir: str, target_dir: str, label: str = ""
) -> DataFrame:
    """Merge a batch into the observation table in `target_dir`, and return the inserts and updates.

    The first merge initializes that table from the one in `data_dir`. The merge is idempotent and never deletes
    rows. The batch is staged first; if the merge fails, the staged data is kept for inspection.
    """
    spark = batch.sparkSession
    staging_dir = f"{target_dir}/staged_batches/{uuid4().hex}"
    batch.select(
        *[F.col(field.name).cast(field.dataType) for field in MARKET_METRICS]
    ).write.parquet(staging_dir)
    staged = spark.read.schema(MARKET_METRICS).parquet(staging_dir)
    micros = F.unix_micros("event_time")
    n_staged, periods, min_micros, max_micros = staged.agg(
        F.count("*"),
        F.collect_set(event_period()),
        F.zeroifnull(F.min(micros)),
        F.zeroifnull(F.max(micros)),
    ).first()

    # Detect changes, reading only the key and compared columns of the periods that the batch covers. The range
    # filter is pushed down to the scan, so it also skips row groups in a table that is not yet partitioned by period.
    in_range = F.col("event_time").between(
        F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))
    )
    stored = read_observations(spark, data_dir, target_dir, periods).filter(
        in_range & event_period().isin(periods)
    )
    changes = compute_change_set(stored, staged).filter(F.col("action") != "unchanged")
    changes_dir = allocate_version_dir(
        spark, f"{target_dir}/merge_changes", label=label
    )
    changes.write.parquet(changes_dir)
    changes = spark.read.schema(changes.schema).parquet(changes_dir)
    n_affected, updated_periods = changes.agg(
        F.zeroifnull(F.sum(F.greatest("changed_rows", F.lit(1)))),
        F.collect_set(F.when(F.col("action") == "update", event_period())),
    ).first()
    _rewrite_periods(
        spark,
        partial(apply_changes, changes=changes),
        updated_periods,
        data_dir,
        target_dir,
        label,
        changes_dir,
    )

    staging_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
    staging_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        staging_path, True
    )
    log.info("Staged %d rows and touched %d", n_staged, n_affected)
    return changes
