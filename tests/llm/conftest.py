"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from valuesift.llm.jobs import SECRET_CONFIG_KEY
from valuesift.operators import joins
from valuesift.session import scoped_settings
from valuesift.sources import scratch


@pytest.fixture(scope="package", autouse=True)
def secret(spark):
    """Configure a dummy pseudonymization secret for the tests."""
    with scoped_settings(spark, {SECRET_CONFIG_KEY: "made-up secret"}):
        yield "made-up secret"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents.

    Covers nulls in every base column, blank and very long texts, duplicate rows and IDs, and
    conflicting column names.
    """
    return scratch.materialize(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    """Force the large-table code path on small inputs: shuffle joins with salted hot keys."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
