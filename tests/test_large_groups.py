"""The code paths for hot keys and large tables return the same rows as the default paths.

Size thresholds are lowered so that small test tables exercise those code paths.
"""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    lag,
    lit,
    median,
    repeat,
    spark_partition_id,
)

from tests.compare import assert_same_rows, run_sql_definition, get_physical_plan
from tests.tables import ANCHOR, make_bar, make_run, make_passing_filings
from valuesift.catalog import JOBS
from valuesift.operators import calendar, clipping, history, joins, ordering
from valuesift.session import scoped_settings
from valuesift.sources import scratch
from valuesift.streaming import screens


@pytest.fixture(autouse=True)
def everything_is_large(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(calendar, "MAX_BROADCAST_REQUESTS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about half its rows in one group and a third of its values equal."""
    rng = Random(5)
    rows = [
        (
            row_id,
            rng.choice(["hot"] * 4 + [None, "a", "b", str(row_id % 150)]),
            rng.choice([1.5, float(rng.randrange(-20, 20)), rng.gauss(0, 1e6)]),
        )
        for row_id in range(3000)
    ]
    return scratch.materialize(
        spark.createDataFrame(rows, "id int, code string, value double")
    )


def max_partition_share(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_position_rank_and_lag_match_window_functions(skewed):
    group_window = Window.partitionBy("code")
    ordered_window = group_window.orderBy("value", "id")
    group_size = count("*").over(group_window)
    assert_same_rows(
        ordering.with_position(skewed, ["code"], ["value", "id"]),
        skewed.withColumns(
            {"position": count("*").over(ordered_window), "group_size": group_size}
        ),
    )
    rank = F.rank().over(group_window.orderBy(desc("value"))).cast("long")
    assert_same_rows(
        ordering.with_ranks(skewed, ["code"], {"rank": -col("value")}),
        skewed.withColumns({"group_size": group_size, "rank": rank}),
    )
    assert_same_rows(
        ordering.with_previous(skewed, ["code"], ["value", "id"], "id"),
        skewed.withColumn("previous", lag("id").over(ordered_window)),
    )


def test_medians_are_exact(skewed):
    assert_same_rows(
        ordering.compute_exact_medians(skewed, ["code"], "value"),
        skewed.groupBy("code").agg(median("value").alias("median")),
    )


def test_sort_distributes_equal_keys_across_partitions(skewed):
    same_key_df = skewed.select(lit("same").alias("code"), "id")
    partition_ids_df = ordering.sort_evenly(same_key_df, "code").select(
        spark_partition_id()
    )
    assert (
        len({row[0] for row in partition_ids_df.collect()})
        >= same_key_df.rdd.getNumPartitions() / 2
    )


def test_salted_join_matches_left_join_and_distributes_duplicates(spark, skewed):
    left_df = spark.createDataFrame(
        [("hot",), ("hot",), ("7",), ("absent",), (None,)], "code string"
    )
    right_df = skewed.select("code", lit("copy").alias("note"))
    joined_df = joins.salted_left_join(left_df, right_df, ["code"])
    assert_same_rows(joined_df, left_df.join(right_df, "code", "left"))
    assert max_partition_share(joined_df) < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_key_when_too_large_to_broadcast(
    spark, skewed, how
):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3)], "code string, name int"
    )
    joined_df = joins.lookup_join(skewed, lookup_df, ["code"], how)
    assert_same_rows(joined_df, joins.join_null_safe(skewed, lookup_df, ["code"], how))
    assert max_partition_share(joined_df) < 0.4


def test_broadcast_threshold_uses_in_memory_size_not_disk_size(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1_000_000)
    key = lit(1).cast("long").alias("id")
    long_text = repeat(lit("x"), 20_000)

    def is_broadcast(df) -> bool:
        with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
            return "Broadcast" in get_physical_plan(
                spark.range(9).join(scratch.broadcast_if_small(df), "id")
            )

    assert is_broadcast(spark.range(1000)) and is_broadcast(spark.range(0))
    assert not is_broadcast(spark.range(2_000_000).select(key))
    assert not is_broadcast(spark.range(100).select(key, long_text.alias("text")))
    assert not is_broadcast(
        spark.range(100).select(key, create_map(key, long_text).alias("m"))
    )


def test_multi_pass_clipping_matches_array_based_clipping(spark):
    rng = Random(2)
    groups = {
        None: [rng.gauss(15, 2) for _ in range(200)] + [0.01, 60.0, 900.0, 1e6],
        "equal": [0.1] * 40,
        "single": [7.0],
        "unusable": [float("inf"), -3.0, None],
    }
    metrics_df = spark.createDataFrame(
        [(None, sector, per) for sector, values in groups.items() for per in values],
        "run_date date, sector_name string, per double",
    )
    expected = clipping.sigma_clip_per(metrics_df).toArrow()
    assert sorted(expected["n_rounds"].to_pylist())[:2] == [0, 0]
    assert max(expected["n_rounds"].to_pylist()) >= 3
    assert_same_rows(clipping.sigma_clip_per(metrics_df, max_gathered=0), expected)


@pytest.mark.parametrize("max_gathered", [0, 100])
def test_clips_outliers_when_squares_overflow_or_underflow(spark, max_gathered):
    inliers = [10.0 + step % 5 for step in range(50)]
    groups = {
        "huge": [*inliers, 1e200, 1.7e308],
        "tiny": [per * 1e-250 for per in (*inliers, 1e9)],
    }
    metrics_df = spark.createDataFrame(
        [(None, sector, per) for sector, values in groups.items() for per in values],
        "run_date date, sector_name string, per double",
    )
    huge, tiny = sorted(
        row[1:]
        for row in clipping.sigma_clip_per(metrics_df, 3, max_gathered).collect()
    )
    assert huge == ("huge", 52, 2, 50, pytest.approx(12), 14)
    assert tiny[:5] == ("tiny", 51, 1, 50, pytest.approx(12e-250, rel=1e-12, abs=0))


@pytest.mark.parametrize(
    ("module", "name"), [(history, "screen_history"), (screens, "stream_price_alerts")]
)
def test_skewed_watchlist_code_is_distributed_across_partitions(
    spark, market, monkeypatch, module, name
):
    partition_shares = []

    def lookup_join_spy(*args):
        partition_shares.append(max_partition_share(joins.lookup_join(*args)))
        return joins.lookup_join(*args)

    monkeypatch.setattr(module, "lookup_join", lookup_join_spy)
    days = [ANCHOR, ANCHOR + timedelta(1)]
    redelivered_bars = [
        make_bar("hot", day, str(price)) for day in days for price in range(900, 1100)
    ]
    data_dir = market(
        disclosures=make_passing_filings("hot") + make_passing_filings("calm"),
        daily_bars=[*redelivered_bars, make_bar("calm")],
        listing=[{"code": "hot", "issuer_name": "Hot"}],
        run_schedule=[make_run()],
    )
    assert_same_rows(JOBS[name](spark, data_dir), run_sql_definition(name, data_dir))
    assert partition_shares and max(partition_shares) < 0.3


@pytest.mark.parametrize(
    "name",
    [
        "digest_entries",
        "forecast_revisions",
        "profile_screens",
        "screen_from_pages",
        "sector_relative_ranks",
        "valuation_ratios",
    ],
)
def test_job_matches_sql_definition(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), run_sql_definition(name, odd_dir))


@pytest.mark.parametrize("name", ["value_growth_screen", "restated_figures"])
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_dir, name):
    result_df = JOBS[name](spark, odd_dir)
    expected = Counter(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected and Counter(result_df.collect()) == expected
