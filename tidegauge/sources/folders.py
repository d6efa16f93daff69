"""Storage layout for jobs: scratch directories and versioned table directories.

A job never overwrites a table. It writes a new numbered directory alongside the earlier ones::

    market_metrics/000001-full/event_period=202512/...
    market_metrics/000002-patch/_changes-000002-full
    market_metrics/000002-patch/_replaces-202512
    market_metrics/000002-patch/event_period=202512/...
    market_metrics/000003-append/event_period=202602/...
    macro_layer/000001-full/...

Readers see only committed versions, which contain Spark's `_SUCCESS` marker. A failed or interrupted job
therefore leaves the table unchanged, and readers keep a consistent snapshot while a load is running.
Each table supports only one writer at a time.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_step_scratch_dirs: ContextVar[list] = ContextVar("scratch_of_step")
_run_version_dirs: ContextVar[list[str]] = ContextVar("versions_of_run")


class TableVersion(NamedTuple):
    """A committed table write, with its partition directories and the partitions it replaces."""

    number: int
    kind: str
    label: str
    folders: dict[str, str]
    replaces: set[str]
    root: str = ""
    # The change set directory, if a merge wrote this version.
    changes: str = ""


def create_shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir`, the storage that all executors share and that outlives them.

    Where that is unset it becomes a folder of the warehouse, unless that is on one machine of a cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse_dir.startswith("file:") and sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(f"{warehouse_dir}/checkpoints")
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a path for an intermediate table, inside a new shared directory that is deleted on application exit."""
    scratch_dir = create_shared_dir(spark, "scratch")
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _step_scratch_dirs.get([]).append((file_system, path))
    return f"{scratch_dir}/{purpose}"


@contextmanager
def cleanup_scratch_on_success() -> Iterator[None]:
    """Delete a step's scratch directories as soon as it succeeds. The step must write its results before exiting."""
    scratch_dirs = []
    token = _step_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _step_scratch_dirs.reset(token)
    for file_system, path in scratch_dirs:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def allocate_version_dir(
    spark: SparkSession,
    table_dir: str,
    kind: Literal["full", "append"] = "full",
    label: str = "",
    replaces: Collection[int] = (),
    changes: str = "",
) -> str:
    """Return the directory for a table's next version.

    A `full` version replaces the table, and an `append` adds rows. An append that `replaces` partitions is a patch.
    Its directory already contains their marker files, so it must be written in append mode. The label is the directory
    name's suffix, so one write both stores a run's output and marks the run complete. For a merge, another marker
    references the `changes` directory.
    """
    version_numbers = [
        int(path.split("/")[-1].split("-")[0])
        for path in _glob_paths(spark, f"{table_dir}/[0-9]*")
    ]
    is_patch = kind == "append" and len(replaces) > 0
    version_name = (
        f"{max(version_numbers, default=0) + 1:06d}-{'patch' if is_patch else kind}"
    )
    version_dir = (
        f"{table_dir}/{version_name}-{label}"
        if label
        else f"{table_dir}/{version_name}"
    )
    for partition in replaces if is_patch else ():
        _touch(spark, f"{version_dir}/_replaces-{partition}")
    if changes:
        _touch(spark, f"{version_dir}/_changes-{changes.rpartition('/')[2]}")
    _run_version_dirs.get([]).append(version_dir)
    return version_dir


def mark_complete(spark: SparkSession, version_dir: str) -> None:
    """Commit a version that was written without Spark's `_SUCCESS` marker."""
    _touch(spark, f"{version_dir}/_SUCCESS")


@contextmanager
def track_created_versions() -> Iterator[list[str]]:
    """Yield a list that collects the version directories allocated within this context."""
    created_dirs = []
    token = _run_version_dirs.set(created_dirs)
    try:
        yield created_dirs
    finally:
        _run_version_dirs.reset(token)


def remove_owned_dirs(
    spark: SparkSession, directories: Collection[str], owned_dirs: Collection[str]
) -> list[str]:
    """Delete the given directories that this run created (`owned_dirs`), and return the rest."""
    for directory in owned_dirs:
        if directory in directories:
            path = spark._jvm.org.apache.hadoop.fs.Path(directory)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return [directory for directory in directories if directory not in owned_dirs]


def get_file_count_and_size(
    spark: SparkSession, directories: Collection[str]
) -> tuple[int, int]:
    """Return the total file count and size in bytes of the given directories."""
    paths = [
        spark._jvm.org.apache.hadoop.fs.Path(directory) for directory in directories
    ]
    summaries = [
        path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path)
        for path in paths
    ]
    return sum(summary.getFileCount() for summary in summaries), sum(
        summary.getLength() for summary in summaries
    )


def list_table_versions(spark: SparkSession, table_dir: str) -> list[TableVersion]:
    """List a table's committed versions, oldest first, using a single glob."""
    entries_by_version = defaultdict(list)
    for path in _glob_paths(
        spark, f"{table_dir}/[0-9]*/{{_SUCCESS,_replaces-*,_changes-*,*=*}}"
    ):
        name, entry = path.split("/")[-2:]
        entries_by_version[name].append(entry)

    versions = []
    for name, entries in entries_by_version.items():
        if "_SUCCESS" in entries:
            number, kind, *label_parts = name.split("-")
            paths = {
                entry.split("=")[1]: f"{table_dir}/{name}/{entry}"
                for entry in entries
                if "=" in entry
            }
            replaces = {
                entry.removeprefix("_replaces-")
                for entry in entries
                if entry.startswith("_replaces-")
            }
            root, changes_dir = (
                f"{table_dir}/{name}",
                f"{table_dir.rpartition('/')[0]}/merge_changes/",
            )
            changes = "".join(
                entry.replace("_changes-", changes_dir, 1)
                for entry in entries
                if "_changes-" in entry
            )
            versions.append(
                TableVersion(
                    int(number),
                    kind,
                    "-".join(label_parts),
                    paths or {"": root},
                    replaces,
                    root,
                    changes,
                )
            )
    return sorted(versions)


def get_version_labels(spark: SparkSession, table_dir: str) -> set[str]:
    """Return the labels of a table's committed versions, so a restarted job can skip completed work."""
    return {version.label for version in list_table_versions(spark, table_dir)}


def get_completed_load_labels(spark: SparkSession, target_dir: str) -> set[str]:
    """Return the labels of all completed loads into the target's observation table, including compacted ones."""
    return get_compacted_load_labels(spark, target_dir) | get_version_labels(
        spark, f"{target_dir}/market_metrics"
    )


def get_compacted_load_labels(spark: SparkSession, target_dir: str) -> set[str]:
    """Return the labels of loads completed before the last compaction."""
    paths = get_table_paths(spark, f"{target_dir}/finished_loads")
    return (
        {
            label
            for (label,) in spark.read.schema("label string").parquet(*paths).collect()
        }
        if paths
        else set()
    )


def resolve_current_paths(versions: list[TableVersion]) -> list[str]:
    """Return the paths that make up the table snapshot after applying the given versions."""
    paths, replaced_partitions = [], set()
    for version in reversed(versions):
        paths += [
            path
            for partition, path in version.folders.items()
            if partition not in replaced_partitions
        ]
        if version.kind == "full":
            break
        replaced_partitions |= version.replaces
    return sorted(paths)


def get_table_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """Return the paths of a table's current snapshot, or an empty list before its first write."""
    return resolve_current_paths(list_table_versions(spark, table_dir))


def list_observation_versions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> list[TableVersion]:
    """List the observation table's versions: the source files, then loads into `data_dir`, then into `target_dir`."""
    versions = [
        TableVersion(
            0, "full", "delivered", {"": f"{data_dir}/market_metrics.parquet"}, set()
        )
    ]
    for base_dir in dict.fromkeys(
        [data_dir.rstrip("/"), (target_dir or data_dir).rstrip("/")]
    ):
        versions += list_table_versions(spark, f"{base_dir}/market_metrics")
    return versions


def get_observation_paths(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> list[str]:
    """Return the paths of the observation table's current snapshot."""
    return resolve_current_paths(list_observation_versions(spark, data_dir, target_dir))


def _touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file and any missing parent directories."""
    path = spark._jvm.org.apache.hadoop.fs.Path(file_path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path).close()


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or []]
