import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from doorstep.scratch import cleanup_scratch
from doorstep.session import build_session
from doorstep.sources.tables import DataFolder
from tests import builders as make
from tests.support import large_data_paths, non_utc_time_zone


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    cleanup_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def site(spark, tmp_path_factory) -> DataFolder:
    """Create a small data folder with valid listings unique to each source and some invalid rows.

    The store has 200 records. The pages add IDs 901 to 903, and the CSV files add 904 and 905.
    """
    data_folder = DataFolder(spark, str(tmp_path_factory.mktemp("site")))
    apartment_kwargs = {"day": 1, "category": "apartment"}
    tables = {
        "raw_listings": make.records(
            spark, *make.make_market_records(199), make.make_record(price=None)
        ),
        "archive_listings": make.records(
            spark, make.make_record(postal_code=None)
        ).drop("plot_surface"),
        "search_pages": make.search_pages(
            spark, make.search(901, 902, 9), make.search(903, **apartment_kwargs)
        ),
        "listing_pages": make.listing_pages(
            spark,
            make.make_fetch(901),
            make.make_fetch(902),
            make.make_fetch(903, **apartment_kwargs),
            make.make_fetch(status=503),
        ),
        # The truncated line is synthetic test data.
        "house_csv": make.make_lines_df(
            spark, make.HEADER, make.make_csv_line(id=904), '1000,"HOU'
        ),
        "apartment_csv": make.make_lines_df(
            spark, make.make_csv_line(id=905), make.make_csv_line(id="901.0")
        ),
    }
    for name, df in tables.items():
        df.write.parquet(data_folder.path(name))
    return data_folder


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with large_data_paths(spark):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request) -> None:
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def far_from_utc(spark) -> Iterator[None]:
    with non_utc_time_zone(spark):
        yield
