"""Name and sector lookups against the company listing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from valuesift.operators.joins import salted_left_join

# A feed's local name field is the first one that contains NAME_WORD but not FOREIGN_WORD.
NAME_WORD, FOREIGN_WORD = "Name", "English"


def find_name_column(columns: Iterable[str]) -> str | None:
    """Return the local company name column: ``issuer_name``, else the feed's own field, if any."""
    columns = list(columns)
    if "issuer_name" in columns:
        return "issuer_name"
    candidates = [
        name for name in columns if NAME_WORD in name and FOREIGN_WORD not in name
    ]
    return candidates[0] if candidates else None


def attach_names(
    companies: DataFrame, listing: DataFrame, n_listing_rows: int | None = None
) -> DataFrame:
    """Left join ``company_name`` onto the companies, with one row per matching listing row.

    Unlisted companies are kept with a null name. If the listing is empty or has no name column,
    listing status is unknown and every name is an empty string instead. Pass ``n_listing_rows``
    if it is already known, to avoid recounting the listing.
    """
    name_column = find_name_column(listing.columns)
    n_listing_rows = listing.count() if n_listing_rows is None else n_listing_rows
    if name_column is None or not n_listing_rows:
        return companies.withColumn("company_name", lit(""))
    names = listing.select(
        "code", listing[name_column].cast("string").alias("company_name")
    )
    return salted_left_join(companies, names, ["code"], n_listing_rows)


def deduplicate_by_code(listing: DataFrame, column: str) -> DataFrame:
    """Return one row per code with the minimum value of ``column``."""
    return listing.groupBy("code").agg(F.min(column).alias(column))


def attach_listing_column(
    companies: DataFrame, listing: DataFrame, column: str
) -> DataFrame:
    """Left join a listing column, deduplicated by code to avoid fan-out."""
    return companies.join(deduplicate_by_code(listing, column), "code", "left")
