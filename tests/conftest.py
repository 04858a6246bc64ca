import multiprocessing
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightmart import Warehouse
from nightmart.sources.locations import Location
from tests.comparing import compare_jobs
from tests.extracts import write_empty_extract, write_edge_case_extract
from tests.sessions import make_large_scale_session, start_session


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "mismatches" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def comparing_jobs(request, tmp_path_factory):
    """Compare the selected jobs with their reference SQL in a subprocess, using cores the other tests leave idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "mismatches" in item.fixturenames
    ]
    if not cases:
        yield None
        return
    comparisons = [
        (case["name"], request.getfixturevalue(case["extract"]), case["large_plans"])
        for case in cases
    ]
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(
            compare_jobs, (comparisons, tmp_path_factory.mktemp("jobs"))
        )


@pytest.fixture(scope="session")
def mismatches(comparing_jobs):
    return comparing_jobs.get(timeout=3600)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    return make_large_scale_session(spark)


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extract(data_dir) -> Path:
    return data_dir / "sf0.001"


@pytest.fixture(scope="session")
def medium_extract(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory) -> Path:
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> Path:
    return write_empty_extract(tmp_path_factory.mktemp("empty"))
