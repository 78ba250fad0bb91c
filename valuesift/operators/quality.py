"""Data quality reports on missing, unparseable and duplicate input data."""

import math
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    ltrim,
    min_by,
    struct,
    translate,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from valuesift.config import CURRENT, PRICE, PRIOR
from valuesift.functions.dates import is_weekday, month_start, month_sequence
from valuesift.functions.numbers import is_blank, parse_number
from valuesift.operators.calendar import RunCalendar
from valuesift.operators.filings import ACTUALS
from valuesift.sources.tables import DAILY_BARS, DISCLOSURES, union_batches

# Full-width letters and digits are at a fixed code point offset from their ASCII equivalents.
_ASCII = string.digits + string.ascii_letters
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)


def daily_coverage(
    disclosures: DataFrame, bars: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Count rows, codes and dependent runs per source and required date, including empty dates."""

    def compute_coverage(
        df: DataFrame, source: str, date_col: str, *purposes: str
    ) -> DataFrame:
        daily_counts = (
            df.filter(calendar.covers(date_col, *purposes))
            .groupBy(col(date_col).alias("request_date"))
            .agg(count("*").alias("n_rows"), count_distinct("code").alias("n_codes"))
        )
        required_dates = (
            calendar.requests(*purposes)
            .groupBy("request_date")
            .agg(count_distinct("run_date").alias("n_runs"))
        )
        return (
            required_dates.join(daily_counts, "request_date", "left")
            .fillna(0, ["n_rows", "n_codes"])
            .select(
                lit(source).alias("source"),
                "request_date",
                "n_rows",
                "n_codes",
                "n_runs",
            )
        )

    return compute_coverage(
        disclosures, DISCLOSURES.name, "disc_date", CURRENT, PRIOR
    ).unionByName(compute_coverage(bars, DAILY_BARS.name, "bar_date", PRICE))


def profile_measure_quality(disclosures: DataFrame, bars: DataFrame) -> DataFrame:
    """Count the raw values in each of seven quality categories, per measure and month."""

    def unpivot_measures(
        df: DataFrame, date_col: str, measures: list[str]
    ) -> DataFrame:
        monthly = df.select(month_start(col(date_col)).alias("month_start"), *measures)
        return monthly.unpivot("month_start", measures, "measure", "text")

    text, number = col("text"), col("number")
    # Order matters: the first matching rule determines a value's category.
    rules = {
        "n_null": text.isNull(),
        "n_blank": number.isNull() & is_blank(text),
        "n_unreadable": number.isNull(),
        "n_infinite": F.abs(number) == math.inf,
        "n_zero": number == 0,
        "n_negative": number < 0,
        "n_positive": number > 0,
    }
    category_id = coalesce(
        *[when(condition, i) for i, condition in enumerate(rules.values())]
    )
    return (
        unpivot_measures(disclosures, "disc_date", list(ACTUALS))
        .unionByName(unpivot_measures(bars, "bar_date", ["c"]))
        .withColumn("number", parse_number(text))
        .withColumn("class_no", category_id)
        .groupBy("measure", "month_start")
        .agg(
            count("*").alias("n_rows"),
            *[
                count_if(col("class_no") == i).alias(name)
                for i, name in enumerate(rules)
            ],
        )
    )


def count_rows_by_code(
    disclosures: DataFrame, bars: DataFrame, listing: DataFrame
) -> DataFrame:
    """Count each code's rows in the three input tables and its distinct issuer names."""
    table_counts = [
        disclosures.groupBy("code").agg(count("*").alias("n_filings")),
        bars.groupBy("code").agg(count("*").alias("n_bars")),
        listing.groupBy("code", "issuer_name").agg(count("*").alias("n_listed")),
    ]
    return (
        union_batches(table_counts)
        .filter(col("code").isNotNull())
        .groupBy("code")
        .agg(
            *[
                zeroifnull(F.sum(c)).alias(c)
                for c in ("n_filings", "n_bars", "n_listed")
            ],
            count("issuer_name").alias("n_names"),
        )
    )


def code_coverage_gaps(
    disclosures: DataFrame, bars: DataFrame, listing: DataFrame
) -> DataFrame:
    """Find codes that a join would drop (missing from a table) or fan out (listed repeatedly)."""
    return count_rows_by_code(disclosures, bars, listing).filter(
        (col("n_filings") == 0) | (col("n_bars") == 0) | (col("n_listed") != 1)
    )


def find_misspelled_codes(
    disclosures: DataFrame, bars: DataFrame, listing: DataFrame
) -> DataFrame:
    """Find unlisted codes that match exactly one listed code after normalization.

    Normalization covers whitespace padding, case, full-width characters and leading zeros.
    """
    half_width_code = translate(
        "code", _FULL_WIDTH + "\N{IDEOGRAPHIC SPACE}\t", _ASCII + "  "
    )
    normalized_code = ltrim(upper(trim(half_width_code)), lit("0"))
    listed_codes = (
        listing.groupBy(normalized_code.alias("plain"))
        .agg(F.min("code").alias("listed_code"), F.max("code").alias("rival"))
        .filter((col("plain") != "") & (col("listed_code") == col("rival")))
    )
    return (
        count_rows_by_code(disclosures, bars, listing)
        .filter(col("n_listed") == 0)
        .join(listed_codes, normalized_code == col("plain"))
        .select("code", "listed_code", "n_filings", "n_bars")
    )


def compute_filing_seasonality(disclosures: DataFrame) -> DataFrame:
    """Return weekday filing counts and the peak date per calendar month, including empty months."""
    filings = disclosures.filter(is_weekday(col("disc_date"))).withColumn(
        "month_start", month_start(col("disc_date"))
    )
    peak_sort_key = struct(-col("count"), "disc_date")
    monthly_volume = (
        filings.groupBy("month_start", "disc_date")
        .count()
        .groupBy("month_start")
        .agg(
            F.sum("count").alias("n_filings"),
            min_by("disc_date", peak_sort_key).alias("peak_date"),
            F.max("count").alias("peak_filings"),
        )
    )
    code_counts = filings.groupBy("month_start").agg(
        count_distinct("code").alias("n_codes")
    )
    month_range = month_sequence(F.min("month_start"), F.max("month_start"))
    month_spine = filings.agg(
        month_range.alias("months"), count_distinct("code").alias("all_codes")
    ).select(explode("months").alias("month_start"), "all_codes")
    return (
        month_spine.join(monthly_volume, "month_start", "left")
        .join(code_counts, "month_start", "left")
        .fillna(0, ["n_filings", "n_codes", "peak_filings"])
        .withColumn("code_share", try_divide("n_codes", "all_codes"))
        .select(
            "month_start",
            "n_filings",
            "n_codes",
            "code_share",
            "peak_date",
            "peak_filings",
        )
    )
