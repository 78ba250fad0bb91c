"""Shared fixtures."""

import os
import re
from pathlib import Path

import pytest

from tests.compare import get_physical_plan
from tests.odd_market import generate_edge_case_tables
from tests.tables import write_tables
from valuesift.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC with midnight DST transitions to verify that results do not
    # depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    """Directory of the sample tables covering a few hundred companies."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of a small market dataset with ties, zeros, infinities, nulls and duplicates."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def market(tmp_path_factory):
    """Factory that writes tables (lists of rows) to a new directory and returns its path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("market"), **tables)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


@pytest.fixture(scope="module")
def scalable(spark):
    """Yield a plan check that rejects cross joins and Python operators, and run it on all writes."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget

    def check_plan(df):
        operators = " ".join(
            re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)
        )
        assert not re.search("Cartesian|NestedLoop|Python|Pandas|InArrow", operators)
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: get_writer(check_plan(df)))
        )
        yield check_plan
