import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.tables import TABLES, connect, make_edge_case_observations, write_tables
from tidegauge.functions import windows


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of sample tables under TEST_DATA_DIR to compare on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a non-UTC session time zone, since results must not depend on it.
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidegauge-tests")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request, tmp_path_factory) -> str:
    """Copy the sample tables to a temporary directory and add the edge-case observations."""
    source_dir = os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )
    target_dir = tmp_path_factory.mktemp("sample")
    for table in TABLES:
        (target_dir / f"{table}.parquet").mkdir()
        shutil.copyfile(
            f"{source_dir}/{table}.parquet",
            target_dir / f"{table}.parquet" / "part-0.parquet",
        )
    return write_tables(target_dir, market_metrics=make_edge_case_observations())


@pytest.fixture(scope="session")
def sample_db(sample_dir) -> duckdb.DuckDBPyConnection:
    return connect(sample_dir)


@pytest.fixture(scope="session", autouse=True)
def short_chunks():
    """Set the chunk size below the longest lookback, so that every test crosses many chunk boundaries."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(windows, "CHUNK_ROWS", 701)
        yield


@pytest.fixture(scope="module")
def written_plans(spark) -> dict[str, str]:
    """Capture the physical plan of each Parquet write by output path, as a job's final plan does not include them."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans[path] = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        original_parquet(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir, written_plans):
    """Map each `job` used by the module's selected tests to a future for its result on the sample tables.

    Query planning dominates the runtime on tables this small, so several jobs run concurrently.
    """

    def run_job(job):
        # Materialise the result once so that the test can reuse its shuffle output.
        result = job(spark, sample_dir)
        result.toArrow()
        return result

    tests = [test for test in request.session.items if test.module is request.module]
    jobs = [
        test.callspec.params["job"]
        for test in tests
        if "sample_results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {job: pool.submit(run_job, job) for job in jobs}
    pool.shutdown(cancel_futures=True)
