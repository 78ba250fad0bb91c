"""Every job with an exact result returns the same rows as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql_definition
from valuesift.catalog import JOBS

# These are checked against brute force or held-out outcomes instead.
APPROXIMATE_JOBS = {
    "approx_valuation_quantiles",
    "approx_window_companies",
    "company_style_clusters",
    "filing_anomaly_scores",
    "forecast_miss_model",
    "outperformance_model",
    "similar_companies",
}
# The importer is excluded because it reads delivery directories, not market data tables.
SQL_DEFINED_JOBS = [
    name
    for name in JOBS
    if name not in APPROXIMATE_JOBS and name != "import_deliveries"
]


@pytest.fixture(scope="module")
def results(spark, request, scalable):
    """Yield result futures for the selected cases. Small jobs are mostly idle, so run them concurrently."""

    def run_job(name, data_dir):
        return scalable(JOBS[name](spark, data_dir)).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(request, results, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql_definition(name, data_dir)
    assert (
        expected.num_rows or tables == "sample_dir"
    ), "the odd market must exercise every job"
    assert_same_rows(results[name, tables].result(), expected)
