"""Test models and approximations against brute force, injected errors and held-out labels."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows, run_sql_definition
from tests.tables import make_filing, rows
from valuesift.functions.metrics import METRICS
from valuesift.models import odds, peers, styles
from valuesift.operators.prices import with_forward_returns
from valuesift.plans import learning, prices, quality
from valuesift.plans.study import Study
from valuesift.sources.scratch import materialize
from valuesift.sources.tables import MarketData

COMPANY_SCHEMA = "code string, passes boolean, " + ", ".join(
    f"{name} double" for name in METRICS
)


def generate_edge_case_companies(count: int) -> list[tuple]:
    """Generate companies with heavy tails and ties (a third identical), plus two invalid rows."""
    random = Random(count)

    def generate_metrics(index):
        if index % 3 == 0:
            return [15.0, 1.5, 10.0, 20.0, 20.0]
        pools = ([1.0, random.gauss(0, 9), random.paretovariate(0.5)] for _ in METRICS)
        return [random.choice(pool) for pool in pools]

    valid_rows = [(f"{i:04d}", i % 5 < 2, *generate_metrics(i)) for i in range(count)]
    return valid_rows + [
        ("null", True, None, 1.0, 1.0, 1.0, 1.0),
        ("inf", True, *[float("inf")] * 5),
    ]


def area_under_curve(predictions: pd.DataFrame, label_col: str) -> float:
    labelled = predictions.dropna(subset=[label_col])
    is_positive = labelled[label_col].astype(bool)
    mean_rank = labelled.probability.rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


@pytest.mark.parametrize(
    ("count", "box_size"), [(0, 128), (1, 128), (4, 128), (600, 8)]
)
def test_peers_match_brute_force_nearest_neighbors(spark, count, box_size):
    companies = generate_edge_case_companies(count)
    points = {
        row[0]: np.divide(row[2:], list(peers.SCALES.values()))
        for row in companies[:count]
    }
    expected = []
    for code in (row[0] for row in companies[:count] if row[1]):
        neighbors = [
            (np.sqrt(sum((points[code] - points[c]) ** 2)), c)
            for c in points
            if c != code
        ]
        expected += [
            (code, i + 1, c, dist) for i, (dist, c) in enumerate(sorted(neighbors)[:5])
        ]
    companies_df = spark.createDataFrame(companies, COMPANY_SCHEMA)
    assert rows(peers.similar_companies(companies_df, box_size=box_size)) == expected


def test_every_match_with_finite_metrics_gets_five_peers(spark, sample_dir, scalable):
    companies = run_sql_definition("company_metrics", sample_dir).to_pandas()
    query_codes = companies.code[
        companies.passes & np.isfinite(companies[list(METRICS)]).all(axis=1)
    ]
    peers_df = scalable(learning.similar_companies(spark, sample_dir))
    assert rows(peers_df, "code", "place") == [
        (c, i) for c in sorted(query_codes) for i in range(1, 6)
    ]


def _check_styles(clusters: pd.DataFrame, companies: pd.DataFrame) -> None:
    features = companies.set_index("code")[list(METRICS)].astype(float)
    features = features[np.isfinite(features).all(axis=1)]
    assert sorted(clusters.code) == sorted(features.index)
    points = (
        ((features.rank(method="min") - 1) / len(features))
        .loc[clusters.code]
        .to_numpy()
    )
    assert sorted(set(clusters.cluster)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [points[clusters.cluster == label].mean(axis=0) for label in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters.cluster]
    np.testing.assert_allclose(clusters.distance, assigned_distances, atol=1e-12)
    assert (distances.argmin(axis=1) == clusters.cluster).mean() >= 0.9
    assert (assigned_distances**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_style_clusters_are_compact_and_stable(spark, sample_dir):
    clusters = learning.company_style_clusters(spark, sample_dir).toPandas()
    _check_styles(
        clusters, run_sql_definition("company_metrics", sample_dir).to_pandas()
    )


def test_style_clusters_do_not_depend_on_row_order_or_partitioning(spark):
    companies = generate_edge_case_companies(500)
    assert_same_rows(
        styles.cluster_by_style(
            spark.createDataFrame(companies, COMPANY_SCHEMA).coalesce(1)
        ),
        styles.cluster_by_style(spark.createDataFrame(companies[::-1], COMPANY_SCHEMA)),
    )


def test_no_cluster_is_empty_when_most_companies_are_identical(spark):
    companies = [(str(i), False, *[float(max(i, 1900))] * 5) for i in range(2020)]
    clusters = styles.cluster_by_style(
        spark.createDataFrame(companies, COMPANY_SCHEMA)
    ).toPandas()
    _check_styles(
        clusters, pd.DataFrame(companies, columns=["code", "passes", *METRICS])
    )


@pytest.mark.parametrize("count", [0, 4])
def test_fewer_points_than_clusters_yields_singleton_clusters(spark, count):
    clusters = styles.cluster_by_style(
        spark.createDataFrame(generate_edge_case_companies(count), COMPANY_SCHEMA)
    )
    assert rows(clusters, "distance") == [(0,)] * count


def test_forecast_misses_are_predicted_without_lookahead_bias(spark, sample_dir):
    predictions = learning.forecast_miss_model(spark, sample_dir).toPandas()
    assert predictions.probability.between(0, 1).all()
    assert predictions.missed.count() >= 200
    assert area_under_curve(predictions, "missed") >= 0.8

    as_of_date = date(2024, 2, 10)
    as_of_df = MarketData(spark, sample_dir).disclosures.where(
        col("disc_date") <= as_of_date
    )
    as_of_predictions = odds.predict_forecast_misses(
        as_of_df, date(2024, 1, 1)
    ).toPandas()
    merged = as_of_predictions.merge(predictions, on=["code", "fiscal_year"])
    assert len(merged) == (predictions.disc_date <= as_of_date).sum() > 0
    np.testing.assert_allclose(merged.probability_x, merged.probability_y, rtol=1e-9)


def test_outperformance_is_predicted_without_lookahead_bias(spark, sample_dir):
    cutoff = date(2024, 8, 1)
    study = Study(MarketData(spark, sample_dir))
    returns_df = materialize(with_forward_returns(study.metrics(), study.market.bars))
    predictions = odds.predict_outperformance(returns_df, cutoff).toPandas()
    assert predictions.probability.between(0, 1).all()
    assert area_under_curve(predictions, "beat_market") >= 0.52

    masked_return = when(col("exit_date") < cutoff, col("gross_return"))
    masked_predictions = odds.predict_outperformance(
        returns_df.withColumn("gross_return", masked_return).repartition(3), cutoff
    )
    merged = masked_predictions.toPandas().merge(predictions, on=["run_date", "code"])
    assert len(merged) == len(predictions)
    np.testing.assert_allclose(merged.probability_x, merged.probability_y, rtol=1e-9)


@pytest.mark.parametrize(
    ("job", "cases"),
    [
        (learning.forecast_miss_model, "forecast_miss_cases"),
        (learning.outperformance_model, "outperformance_cases"),
    ],
)
def test_every_case_is_scored_and_labelled(spark, odd_dir, job, cases):
    predictions = job(spark, odd_dir).where(col("probability").between(0, 1))
    assert_same_rows(
        predictions.drop("probability"), run_sql_definition(cases, odd_dir)
    )


def test_probability_defaults_to_half_without_training_data(spark, market):
    filing = make_filing(
        "A", fiscal_year=2024, fiscal_quarter=3, op="0", forecast_op="0"
    )
    predictions = learning.forecast_miss_model(spark, market(disclosures=[filing]))
    assert rows(predictions, "missed", "probability") == [(None, 0.5)]


def test_anomaly_scores_flag_exactly_the_injected_unit_errors(spark, market):
    random = Random(4)

    def make_report(code, size, quarter, **error_factors):
        figures = {
            "sales": 250 * quarter * size,
            "op": 20 * quarter * size,
            "eps": 25 * quarter,
        }
        figures |= {"bps": 900, "forecast_sales": 1000 * size, "forecast_op": 80 * size}
        noisy = {
            m: x * random.uniform(0.8, 1.2) * error_factors.get(m, 1)
            for m, x in figures.items()
        }
        return make_filing(
            code, fiscal_quarter=quarter, **{m: str(x) for m, x in noisy.items()}
        )

    normal = [
        make_report(str(i), 10 ** (i % 6), q % 4 + 1)
        for i in range(30)
        for q in range(8)
    ]
    normal += [
        make_report("4", 10**4, 2, op=0.001, eps=-0.001),
        make_filing("5"),
        make_filing("6", sales="inf"),
    ]
    anomalies = [make_report("0", 1, 1, sales=1000), make_report("1", 10, 2, bps=0.001)]
    anomalies += [
        make_report("2", 100, 3, eps=1000),
        make_report("newcomer", 5, 4, sales=1000),
    ]
    listing = [{"code": str(i), "sector_name": "Tools"} for i in range(20)]
    data_dir = market(
        disclosures=normal + anomalies + [make_filing(None)], listing=listing
    )
    scores = learning.filing_anomaly_scores(spark, data_dir).toPandas().set_index("seq")
    assert len(scores) == len(normal) + len(anomalies)
    assert set(scores.index[scores.is_suspect]) == {row["seq"] for row in anomalies}
    assert 500 < scores.times_usual[anomalies[0]["seq"]] < 2000


def test_anomaly_scores_flag_redelivered_errors_and_understated_profit(spark, market):
    def make_report(code, **overrides):
        figures = {"sales": "1000", "op": "100", "eps": "50", "fiscal_quarter": 4}
        return make_filing(code, **figures | overrides)

    normal = [make_report(code) for code in "AAAABBBBCCCC"] + [
        make_report("C", op="0.1", eps="0.05")
    ]
    anomalies = [make_report("A", sales="1e6", disc_no=-1) for _ in range(5)] + [
        make_report("B", op="0.1")
    ]
    scores = learning.filing_anomaly_scores(
        spark, market(disclosures=normal + anomalies, listing=[])
    )
    assert rows(scores.where("is_suspect"), "seq") == [
        (row["seq"],) for row in anomalies
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valuations = run_sql_definition("daily_valuation_series", data_dir).to_pandas()
    values = valuations.melt("bar_date", ["per", "pbr"], "metric").query(
        "0 < value < inf"
    )
    monthly_groups = values.groupby(
        [values.bar_date.map(lambda day: day.replace(day=1)), "metric"]
    ).value
    estimates = rows(prices.approx_valuation_quantiles(spark, data_dir))
    assert len(estimates) == 5 * monthly_groups.ngroups
    for month, metric, percentile, n_values, estimate in estimates:
        exact = monthly_groups.get_group((month, metric))
        assert n_values == len(exact)
        assert (exact < estimate).sum() <= (percentile / 100 + 0.005) * n_values + 1
        assert (exact <= estimate).sum() >= (percentile / 100 - 0.005) * n_values - 1


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_distinct_company_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    key_cols = ["run_date", "purpose", "n_rows"]
    exact = (
        run_sql_definition("exact_window_companies", data_dir)
        .to_pandas()
        .set_index(key_cols)
        .sort_index()
    )
    estimates = (
        quality.approx_window_companies(spark, data_dir)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert estimates.index.equals(exact.index)
    np.testing.assert_allclose(estimates.n_companies, exact.n_companies, rtol=0.05)
