import os

import pytest

from shelfrank.search.tiles import TILE_CELLS_SETTING
from shelfrank.session import build_session
from shelfrank.sources.scratch import scratch_scope
from tests.expected import ExpectedResults
from tests.small_site import generate_edge_case_tables, write_review_export, write_site

pytest.register_assert_rewrite("tests.helpers", "tests.quality")


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "2g",
        # Test inputs are tiny, so favor fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
        ),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so the tests use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    spark_session = build_session("local[*]", spark_conf)
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def tile_cells(spark, monkeypatch):
    """Yield a tile size setter; a low value makes small inputs exercise the large-input code paths."""
    monkeypatch.setattr("shelfrank.search.neighbors._MAX_COPIED_SHARDS", 1)
    monkeypatch.setattr("shelfrank.search.terms._MAX_COPIED_SHARDS", 1)
    yield lambda num_cells: spark.conf.set(TILE_CELLS_SETTING, str(num_cells))
    spark.conf.unset(TILE_CELLS_SETTING)


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("site")
    tables = generate_edge_case_tables()
    write_review_export(data_dir, tables["reviews"])
    return ExpectedResults(write_site(data_dir, **tables))


@pytest.fixture(scope="session")
def sample_site():
    return ExpectedResults(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
