import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from playa.session import build_session
from playa.tables import Lakehouse
from tests import awkward_feeds
from tests.builders import to_arrow_table, write_feeds
from tests.support import get_query_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("playa-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **awkward_feeds.build_feeds()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[Sequence, StructType | str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples, or from dicts that may omit columns."""

    def create_dataframe(rows: Sequence, schema: StructType | str) -> DataFrame:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)

    return create_dataframe


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a Spark config setter and restore the original values after the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def written(monkeypatch):
    """Capture the query plan of every DataFrame written during the test."""
    plans, explain_lock = [], Lock()

    def with_plan_capture(write):
        def capture_plan_and_write(writer, *args):
            with explain_lock:
                plans.append(get_query_plan(writer._df))
            write(writer, *args)

        return capture_plan_and_write

    for method in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans
