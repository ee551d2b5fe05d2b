"""Shared fixtures."""

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, Row, SparkSession

from lowtide import Settings
from lowtide.catalog import discover_jobs
from lowtide.sinks.store import Store
from tests.awkward import build_edge_case_tables
from tests.builders import write_landing_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a small local session. The non-UTC time zone checks that results do not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Create a data directory containing only the handwritten edge cases."""
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )


@pytest.fixture
def data_named(samples, awkward):
    """Return a function that resolves a dataset name (``awkward`` or a scale factor) to its directory."""
    return lambda name: awkward if name == "awkward" else str(samples / name)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Return a function that runs ``task(name)`` concurrently for each selected case and returns futures by name.

    Small jobs are dominated by single-threaded query planning, so this makes the suite several times faster.
    """

    def submit_cases(
        test: Callable, task: Callable[[str], object]
    ) -> dict[str, Future]:
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test
        ]
        return {name: pool.submit(task, name) for name in names}

    pool = ThreadPoolExecutor(4)
    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that appends rows to the landing tables and runs the named job on all rows so far."""
    return lambda name, **rows_by_table: discover_jobs()[name](
        spark, write_landing_tables(tmp_path / "data", **rows_by_table)
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stored(store) -> Settings:
    """Return settings that make jobs publish to ``store``."""
    return Settings(store_dir=store.root)


@pytest.fixture
def counting_reads(spark):
    """Return a function that instruments a DataFrame with an accumulator that counts row reads."""

    def track_reads(df: DataFrame) -> tuple[DataFrame, Accumulator]:
        read_count = spark.sparkContext.accumulator(0)

        def count_read(row: Row) -> Row:
            read_count.add(1)
            return row

        return spark.createDataFrame(df.rdd.map(count_read), df.schema), read_count

    return track_reads


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
