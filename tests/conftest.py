"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from fleetmend.plans.catalog import JOBS
from tests import small_fleet
from tests.support import JobOutcome, write_multi_file_tables, write_tables

CONCURRENT_JOBS = 5

# On a local disk, the default checkpoint file manager spawns several processes per file.
CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session. Its time zone is far from UTC, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:+UseParallelGC -Xmn256m -Dderby.system.home={base_dir}"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{java_options} -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config(
            "spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_FILE_MANAGER
        )
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class DataSets(dict):
    """Maps dataset names to directories. Skips tests that need the sample data if it is missing."""

    def __missing__(self, name: str) -> str:
        if name != "sample":
            raise KeyError(name)
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the sample data")
        return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> DataSets:
    """Write the test datasets and return their directories by name."""
    base_dir = tmp_path_factory.mktemp("data")
    return DataSets(
        awkward=write_tables(base_dir / "awkward", **small_fleet.tables()),
        scattered=write_multi_file_tables(
            base_dir / "scattered", 6, **small_fleet.tables()
        ),
        empty=write_tables(base_dir / "empty", model_nodes=small_fleet.MODEL_NODES),
    )


@pytest.fixture
def sample_folder(folders: DataSets) -> str:
    """Return the directory containing the sample tables."""
    return folders["sample"]


@pytest.fixture(scope="module")
def started_jobs(request, spark, folders, tmp_path_factory) -> Iterator[dict]:
    """Run one job per distinct ``job`` marker on the module's selected tests, concurrently."""

    def run_job(job_name: str, dataset: str, output_dir: str) -> JobOutcome:
        return JobOutcome.of(spark, JOBS[job_name], folders[dataset], output_dir)

    tests = [test for test in request.session.items if test.module is request.module]
    job_keys = dict.fromkeys(
        mark.args for test in tests for mark in test.iter_markers("job")
    )
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {
        key: pool.submit(run_job, *key, str(tmp_path_factory.mktemp("out")))
        for key in job_keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started_jobs) -> JobOutcome:
    """Return the outcome for the job and dataset in the test's ``job`` marker."""
    return started_jobs[request.node.get_closest_marker("job").args].result()
