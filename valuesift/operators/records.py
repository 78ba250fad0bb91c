"""Parse each endpoint's JSON records into typed rows. A missing code is kept as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, map_entries, min_by, struct, when

from valuesift.functions import json
from valuesift.functions.dates import parse_iso_date
from valuesift.operators.filings import parse_measures
from valuesift.operators.joins import lookup_join
from valuesift.operators.listing import FOREIGN_WORD, NAME_WORD
from valuesift.operators.pages import (
    BARS_ENDPOINT,
    FILINGS_ENDPOINT,
    LISTING_ENDPOINT,
    RUN_KEYS,
    with_fields,
)
from valuesift.operators.sessions import with_price

# Maps each column name to its source field in the feed.
FEED_FIELDS = {
    "code": "Code",
    "disc_date": "DiscDate",
    "sales": "Sales",
    "op": "OP",
    "eps": "EPS",
    "bps": "BPS",
    "c": "C",
}


def is_valid_request(endpoint: str) -> Column:
    """Match the endpoint's valid requests: undated for the listing, dated for all others."""
    request_date = col("request_date")
    return (col("endpoint") == endpoint) & (
        request_date.isNull()
        if endpoint == LISTING_ENDPOINT
        else request_date.isNotNull()
    )


def _name_candidates() -> Column:
    """Return a listing record's candidate local name fields as ordered key/value entries."""

    def is_local_name(field: Column) -> Column:
        return field["key"].contains(NAME_WORD) & ~field["key"].contains(FOREIGN_WORD)

    fields = map_entries(json.parse_object(col("record")))
    return when(is_valid_request(LISTING_ENDPOINT), F.filter(fields, is_local_name))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse filing measures, ``price`` and candidate company ``names`` from any endpoint's records.

    A missing or invalid disclosure date falls back to the request date.
    """
    extracted = with_fields(records, **FEED_FIELDS)
    disc_date = coalesce(parse_iso_date(col("disc_date")), "request_date")
    parsed = with_price(parse_measures(extracted)).drop("c")
    return parsed.withColumns({"disc_date": disc_date, "names": _name_candidates()})


def filing_rows(records: DataFrame) -> DataFrame:
    """Parse filing records into rows with numeric actuals."""
    return parse_records(records.filter(is_valid_request(FILINGS_ENDPOINT)))


def bar_rows(records: DataFrame) -> DataFrame:
    """Parse bar records with a numeric ``price``, using the request date as ``bar_date``."""
    bars = parse_records(records.filter(is_valid_request(BARS_ENDPOINT)))
    return bars.withColumn("bar_date", col("request_date"))


def name_field() -> Column:
    """Aggregate parsed records to the first candidate local name field, or null if none exists."""
    first_key = get("names", 0)["key"]
    return min_by(
        first_key, when(first_key.isNotNull(), struct("page_no", "record_no"))
    )


def company_name() -> Column:
    """Return a record's value for its run's ``name_field``; an empty string if the run has none."""
    name = json.lookup_value(col("names.key"), col("names.value"), col("name_field"))
    return when(col("name_field").isNull(), "").otherwise(json.unmask_numbers(name))


def build_listing_rows(records: DataFrame) -> DataFrame:
    """Add the run's ``name_field`` and the ``company_name`` to parsed listing records."""
    name_fields = records.groupBy(*RUN_KEYS).agg(name_field().alias("name_field"))
    return lookup_join(records, name_fields, RUN_KEYS).withColumn(
        "company_name", company_name()
    )
