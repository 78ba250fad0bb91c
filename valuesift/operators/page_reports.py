"""Schema drift and refetch reports for landed pages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    map_values,
    max_by,
    zeroifnull,
    zip_with,
)

from valuesift.config import CURRENT, PRIOR, Periods
from valuesift.functions import json
from valuesift.functions.dates import in_period
from valuesift.functions.metrics import any_of
from valuesift.operators.calendar import get_requested_dates
from valuesift.operators.pages import (
    COMPLETE,
    FILINGS_ENDPOINT,
    parse_pages,
    compute_request_outcomes,
)
from valuesift.sources.scratch import materialize

_JSON_TYPES = ("null", "string", "number", "other")


def _count_fields(records: DataFrame) -> DataFrame:
    """Count records by JSON type per endpoint, run date and field. A null field holds the total."""
    members = json.parse_object(col("record")).alias("members")
    masked_values = map_values(
        json.parse_object(json.mask_strings(col("record")))
    ).alias("shapes")
    types = zip_with(map_values("members"), "shapes", json.value_type).alias("types")
    return (
        records.select("endpoint", "run_date", members, masked_values)
        .select("endpoint", "run_date", map_keys("members").alias("names"), types)
        .withColumn("field", explode(array_union("names", array(lit(None)))))
        .withColumn("type", json.lookup_value(col("names"), col("types"), col("field")))
        .groupBy("endpoint", "run_date", "field")
        .agg(
            count("*").alias("n_present"),
            *[
                count_if(col("type") == json_type).alias(json_type)
                for json_type in _JSON_TYPES
            ],
        )
    )


def compute_field_drift(records: DataFrame) -> DataFrame:
    """Count records by JSON type per endpoint and run date, for every field seen at the endpoint."""
    counts = materialize(_count_fields(records))
    totals = counts.filter(col("field").isNull()).select(
        "endpoint", "run_date", col("n_present").alias("n_records")
    )
    fields = (
        counts.filter(col("field").isNotNull()).select("endpoint", "field").distinct()
    )
    return (
        totals.join(fields, "endpoint")
        .join(counts, ["endpoint", "run_date", "field"], "left")
        .select(
            "endpoint",
            "run_date",
            "field",
            "n_records",
            (col("n_records") - zeroifnull("n_present")).alias("n_absent"),
            *[
                zeroifnull(json_type).alias(f"n_{json_type}")
                for json_type in _JSON_TYPES
            ],
        )
    )


def refetch_plan(
    pages: DataFrame, run_date: date, periods: Periods = Periods()
) -> DataFrame:
    """List, per feed, an upcoming run's filing dates that were never fully fetched, and why."""
    next_runs = pages.select("feed_id").distinct().withColumn("run_date", lit(run_date))
    required_dates = get_requested_dates(next_runs, periods, CURRENT, PRIOR)
    is_required = any_of(
        in_period(col("request_date"), lit(run_date), period, periods)
        for period in (CURRENT, PRIOR)
    )
    parsed_pages = parse_pages(
        pages.filter((col("endpoint") == FILINGS_ENDPOINT) & is_required)
    )
    attempts = (
        compute_request_outcomes(parsed_pages)
        .groupBy("feed_id", "request_date")
        .agg(
            bool_or(col("outcome") == COMPLETE).alias("fetched"),
            count("*").alias("n_attempts"),
            max_by("outcome", "run_date").alias("reason"),
        )
    )
    return (
        required_dates.join(attempts, ["feed_id", "request_date"], "left")
        .filter(~col("fetched").eqNullSafe(True))
        .select(
            "feed_id",
            "request_date",
            col("purpose").alias("period"),
            "date_key",
            zeroifnull("n_attempts").alias("n_attempts"),
            coalesce("reason", lit("never_requested")).alias("reason"),
        )
    )
