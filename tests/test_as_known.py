"""The point-in-time screen scales its partition count to limit the rows per task."""

import re
from datetime import timedelta

from tests.compare import assert_same_rows, run_sql_definition
from tests.tables import RUN_DATE, make_bar, make_run, make_passing_filings
from valuesift.operators import partitioning
from valuesift.plans.schedule import screen_as_known


def test_partition_count_scales_with_filings_times_runs(
    spark, market, monkeypatch, written_plans
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    runs = [make_run(RUN_DATE + timedelta(days)) for days in range(5)]
    parallelism = spark.sparkContext.defaultParallelism
    for n_codes in (parallelism + 1, 2 * parallelism + 2):
        filings = [
            row for code in range(n_codes) for row in make_passing_filings(str(code))
        ]
        data_dir = market(
            disclosures=filings, daily_bars=[make_bar("0")], run_schedule=runs
        )
        result_df = screen_as_known(spark, data_dir)
        assert re.search(
            rf"hashpartitioning\(code#\d+, {n_codes}\), \w+_BY_NUM", written_plans[-1]
        )
    assert_same_rows(result_df, run_sql_definition("screen_as_known", data_dir))
