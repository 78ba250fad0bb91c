"""Validate paginated responses and extract their records.

Requests are atomic: their records are accepted only if every page from 0 to the last arrived
intact. Each body is parsed once into a few flags and its payload. Request validation and page
deduplication shuffle only the flags. Payloads are shuffled once, by row ID, so that neither a huge
request nor a heavily duplicated page causes skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count_if,
    explode,
    get,
    lit,
    map_keys,
    map_values,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    transform,
    when,
    zip_with,
)

from valuesift.functions import json
from valuesift.operators.joins import lookup_join
from valuesift.sources.scratch import MaterializedRows

# The feed's endpoints, and the top-level key that holds the continuation token.
FILINGS_ENDPOINT = "/fins/summary"
BARS_ENDPOINT = "/equities/bars/daily"
LISTING_ENDPOINT = "/listed/info"
CONTINUATION_KEY = "pagination_key"

RUN_KEYS = ["feed_id", "run_date"]
REQUEST_KEYS = [*RUN_KEYS, "endpoint", "request_date"]
PAGE_KEYS = [*REQUEST_KEYS, "page_no"]

COMPLETE = "complete"
BAD_JSON = "bad_json"
HTTP_ERROR = "http_error"
MISSING_PAGE = "missing_page"
# Outcomes are aggregated as indexes into this list, since strings would prevent a hash aggregate.
_OUTCOMES = [COMPLETE, BAD_JSON, HTTP_ERROR, MISSING_PAGE]

# Continuation tokens that mean there is no next page, as do null, "" and other forms of zero.
_EMPTY_VALUES = ["false", "0", "[]", "{}"]


def call_failed() -> Column:
    """Flag calls that timed out or returned an HTTP error status."""
    return col("status").isNull() | (col("status") >= 400)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each landed page into its terminal outcome, if any, and its first top-level array.

    The ``payload`` has its numbers masked, and is null unless it may contain a record. ``row_no``
    distinguishes duplicate pages once the result is materialized.
    """
    body = col("body")
    keys = map_keys("members")
    values = map_values("members")
    token, masked_token = (
        json.lookup_value(keys, source, lit(CONTINUATION_KEY))
        for source in (values, col("shapes"))
    )
    needs_string_masking = json.may_have_quoted_containers(body) | token.isin(
        _EMPTY_VALUES
    )
    masked_values = map_values(json.parse_object(json.mask_strings(body)))
    is_empty_token = (
        (token == "") | json.is_masked_zero(token) | masked_token.isin(_EMPTY_VALUES)
    )
    first_array_pos = array_position(
        transform("shapes", lambda text: text.startswith("[")), True
    )
    terminal_outcome = (
        when(call_failed(), _OUTCOMES.index(HTTP_ERROR))
        .when(col("members").isNull(), _OUTCOMES.index(BAD_JSON))
        .when(
            (col("payload_at") < 0) | ~is_empty_token.eqNullSafe(False),
            _OUTCOMES.index(COMPLETE),
        )
    )
    payload = get(values, "payload_at")
    return (
        pages.withColumn("body", json.mask_numbers(body))
        .withColumn("members", json.parse_object_strict(body))
        .withColumn(
            "shapes", when(needs_string_masking, masked_values).otherwise(values)
        )
        .withColumn("payload_at", (first_array_pos - 1).cast("int"))
        .select(
            *PAGE_KEYS,
            terminal_outcome.alias("ending"),
            get(keys, "payload_at").alias("payload_key"),
            when(payload.contains("{"), payload).alias("payload"),
            monotonically_increasing_id().alias("row_no"),
        )
    )


def compute_request_outcomes(parsed_pages: DataFrame) -> DataFrame:
    """Return each request's ``outcome``, the ``end_page`` that determined it, and ``n_pages``.

    To avoid scanning each request in order, every page emits its own number as received, and page
    0 and its next page, if it has one, as expected. The request ends at the lowest page number
    that failed, is a last page, or was expected but not received.
    """
    page_no = col("page_no").cast("long")
    expected_pages = array(
        page_no, lit(0), when(col("ending").isNull(), page_no + 1).otherwise(page_no)
    )
    is_current_page = col("number") == page_no
    page_statuses = (
        parsed_pages.select(
            *PAGE_KEYS, "ending", explode(expected_pages).alias("number")
        )
        .groupBy(*REQUEST_KEYS, "number")
        .agg(
            bool_or(is_current_page).alias("arrived"),
            F.max(when(is_current_page, col("ending"))).alias("ending"),
        )
    )
    outcome_index = when(col("arrived"), col("ending")).otherwise(
        _OUTCOMES.index(MISSING_PAGE)
    )
    end_page = when(outcome_index.isNotNull() & (col("number") >= 0), col("number"))
    return page_statuses.groupBy(*REQUEST_KEYS).agg(
        get(lit(_OUTCOMES), min_by(outcome_index, end_page)).alias("outcome"),
        F.min(end_page).cast("int").alias("end_page"),
        count_if("arrived").alias("n_pages"),
    )


def get_latest_fetches(outcomes: DataFrame) -> DataFrame:
    """Return the latest complete request for each feed, endpoint and request date."""
    latest_aggs = F.max("run_date").alias("run_date"), max_by(
        "end_page", "run_date"
    ).alias("end_page")
    complete_requests = outcomes.filter(col("outcome") == COMPLETE)
    return complete_requests.groupBy(
        "feed_id", "endpoint", "request_date", "outcome"
    ).agg(*latest_aggs)


def extract_page_records(
    parsed_pages: DataFrame, outcomes: DataFrame | MaterializedRows
) -> DataFrame:
    """Explode the payloads of complete requests into one masked ``record`` per JSON object.

    ``parsed_pages`` must be materialized.
    """
    non_empty_pages = parsed_pages.filter(col("payload").isNotNull())
    deduplicated_pages = parsed_pages.groupBy(*PAGE_KEYS).agg(
        F.min("row_no").alias("row_no")
    )
    valid_pages = lookup_join(deduplicated_pages, outcomes, REQUEST_KEYS).filter(
        (col("outcome") == COMPLETE) & col("page_no").between(0, col("end_page"))
    )
    payload = col("payload")
    elements = col("elements")
    masked_elements = json.elements(json.mask_strings(payload))
    shapes = when(json.may_have_quoted_containers(payload), masked_elements).otherwise(
        elements
    )
    objects = zip_with(
        elements, shapes, lambda text, shape: when(shape.startswith("{"), text)
    )
    return (
        non_empty_pages.join(
            valid_pages.select("row_no").hint("shuffle_hash"), "row_no", "left_semi"
        )
        .withColumn("elements", json.elements(payload))
        .select(
            *PAGE_KEYS, "payload_key", posexplode(objects).alias("record_no", "record")
        )
        .filter(col("record").isNotNull())
    )


def with_fields(records: DataFrame, **fields: str) -> DataFrame:
    """Add record fields as string columns, given as ``column="Field"``; each record is parsed once."""
    parsed = records.select("*", json.extract_fields(col("record"), fields))
    return parsed.withColumns(
        {column: json.unmask_numbers(col(column)) for column in fields}
    )


def unmask_records(records: DataFrame) -> DataFrame:
    """Add ``code`` and restore each record's numbers to their original form in the feed."""
    return with_fields(records, code="Code").withColumn(
        "record", json.unmask_numbers(col("record"))
    )
