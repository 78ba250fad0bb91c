"""Atomically import file deliveries with varying formats and schemas."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from valuesift.errors import BrokenFileError, SchemaError
from valuesift.operators.checks import OK
from valuesift.operators.filings import parse_measures
from valuesift.operators.joins import lookup_join
from valuesift.operators.listing import find_name_column, deduplicate_by_code
from valuesift.operators.reshape import create_literal_df
from valuesift.sources.store import Store, Table
from valuesift.sources.tables import DISCLOSURES, MarketData, union_batches
from valuesift.warehouse.merging import upsert

logger = logging.getLogger(__name__)

BAD_JSON = "bad_json"
MISSING_COLUMN = "missing_column"
IMPORTS = Table("imports", "delivery string, status string, detail string")


def imported_filings_table(delivery: str) -> Table:
    """Return the table definition for an accepted delivery's filings."""
    return Table(
        f"deliveries/{delivery}",
        "seq bigint, code string, disc_date date, sales double, op double, eps double, "
        "bps double, company_name string",
    )


def _load_filings_with_names(market: MarketData) -> DataFrame:
    """Return all filings with parsed measures and the minimum company name listed for each code."""
    listing = market.listing
    filings = parse_measures(market.disclosures.select(*DISCLOSURES.required))
    name_column = find_name_column(listing.columns)
    company_name = (
        (listing[name_column] if name_column else lit(None))
        .cast("string")
        .alias("company_name")
    )
    name_lookup = deduplicate_by_code(
        listing.select("code", company_name).dropna(), "company_name"
    )
    return lookup_join(filings, name_lookup, ["code"], "left")


def import_delivery(store: Store, delivery: str, market: MarketData) -> DataFrame:
    """Store a delivery's filings and return them with its ``status``, or one row if rejected.

    The files get the same schema alignment and validation as in any other job. The ``imports``
    table always records the status, plus the malformed file or missing column on rejection.
    """
    table = imported_filings_table(delivery)
    status = OK
    detail = None
    with store.transaction() as txn:
        try:
            txn.replace(table, _load_filings_with_names(market))
        except SchemaError as error:
            status = BAD_JSON if isinstance(error, BrokenFileError) else MISSING_COLUMN
            detail = str(error)
            logger.warning("refused the delivery %s: %s", delivery, detail)
        status_df = create_literal_df(
            store.spark, [(delivery, status, detail)], IMPORTS.schema
        )
        upsert(txn, IMPORTS, status_df, ["delivery"])
    metadata_columns = lit(delivery).alias("delivery"), lit(status).alias("status")
    filings = store.read(table).select(*metadata_columns, "*")
    return (
        filings
        if status == OK
        else union_batches([filings.limit(0), status_df.drop("detail")])
    )
