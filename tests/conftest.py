import pytest

from stubmill.warehouse import Warehouse
from tests.odd_data import write_edge_case_sources
from tests.support import setting, start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_sources(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    """Exercise the large-data code paths by disabling automatic broadcast joins and AQE partition coalescing."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield
