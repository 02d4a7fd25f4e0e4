import os
from pathlib import Path

import pytest

from tests.logs import (
    generate_edge_case_late_events,
    generate_edge_case_log,
    write_tables,
)
from tillscope.session import build_session
from tillscope.sources.tables import load_events, read_shop_events


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a DST time zone. Results must not depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tillscope-tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop_tables(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def tables_of(tmp_path_factory):
    """Provide a factory that writes rows as the shop tables and returns their directory."""
    return lambda rows, late=(): write_tables(
        tmp_path_factory.mktemp("tables"), rows, late
    )


@pytest.fixture(scope="session")
def awkward_tables(tables_of):
    rows = generate_edge_case_log(seed=1)
    return tables_of(rows, generate_edge_case_late_events(rows, seed=2))


@pytest.fixture(scope="session")
def empty_tables(tables_of):
    return tables_of([])


@pytest.fixture(scope="session")
def raw_of(spark, tables_of):
    return lambda rows: read_shop_events(spark, tables_of(rows))


@pytest.fixture(scope="session")
def events_of(spark, tables_of):
    return lambda rows: load_events(spark, tables_of(rows))
