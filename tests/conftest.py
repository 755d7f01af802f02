import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from buzztape import Models, Warehouse
from buzztape.session import build_session
from tests.builders import make_df
from tests.unruly import write_fuzzed_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession with a large UTC offset to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Skip checksum and _SUCCESS files, which would dominate write time for thousands of tiny test tables.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def unruly_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_fuzzed_inputs(tmp_path_factory.mktemp("unruly"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def models_of(spark: SparkSession) -> Callable[..., Models]:
    """Provide a factory that builds ``Models`` from in-memory rows. Omitted tables are empty."""

    def build_models(
        raw_posts: Iterable[dict] = (),
        raw_prices: Iterable[dict] = (),
        **others: Iterable
    ) -> Models:
        tables = {"raw_posts": raw_posts, "raw_prices": raw_prices, **others}
        return Models(lambda name: make_df(spark, name, tables.get(name, [])))

    return build_models


@pytest.fixture(scope="module")
def side_by_side(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Provide a function that runs a task concurrently for each ``name`` parameter in the module's selected tests.

    Running the tasks sequentially would leave most cores idle.
    """
    selected = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in selected
        if "name" in item.callspec.params
    )
    pool = ThreadPoolExecutor(8)
    yield lambda task: {name: pool.submit(task, name) for name in names}
    pool.shutdown(cancel_futures=True)
