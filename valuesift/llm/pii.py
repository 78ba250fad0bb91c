"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value is matched by regex, validated, parsed into symbols, permuted with a secret key, and
formatted with its original punctuation. Pseudonyms are themselves valid, equal values map to equal
pseudonyms across documents regardless of formatting, and no lookup table is built.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    flatten,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from valuesift.functions.arrays import let
from valuesift.llm.documents import with_text
from valuesift.llm.feistel import permute, symbol

# Dates are permuted over 1900 to 2099, whose 73,049 days are exactly 17 blocks of 4,297.
FIRST_DAY = date(1900, 1, 1)
DAY_BLOCKS = 17
BLOCK_DAYS = 4297
# The first layout that parses a date also formats its pseudonym, so 03/04/2001 is read as March 4.
DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "d.M.yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)
# Countries whose IBAN ends in a full group of four, keyed by group count after the check digits.
# The count is the only way to separate such an IBAN from a short word or amount that follows it.
IBAN_FULL_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_GROUPED_ACCOUNT_PATTERN = "|".join(
    rf"(?<=(?:{countries})\d\d)(?: [A-Z\d]{{4}}){{{n_groups}}}"
    for n_groups, countries in IBAN_FULL_GROUPS.items()
)
# Matches more four-digit groups than a card number has, e.g. a year or PIN followed by a card.
_DIGIT_GROUPS_PATTERN = r"\d{4}(?:[ -]\d{4}(?!\w|[./]\d|-\d\d-|@)){4,}+"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"


@dataclass(frozen=True)
class PiiFormat:
    """Detection and formatting rules for one PII type. Each callable takes the raw matched value.

    ``written`` also takes the permuted values of ``symbols`` and returns the formatted pseudonym.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    written: Callable[[Column, Column], Column]


def _parts(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return _parts(value, pattern).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = split(value, pattern)
    replacements = replacements.cast("array<string>")
    return array_join(
        zip_with(
            segments, replacements, lambda segment, repl: concat_ws("", segment, repl)
        ),
        "",
    )


def _decimal_symbols(digits: Column) -> Column:
    return transform(digits, lambda digit: symbol(digit, 0, 10))


def _replace_last_digits(value: Column, digits: Column) -> Column:
    prefix = F.slice(
        _extract_numbers(value), 1, size(_extract_numbers(value)) - size(digits)
    )
    return _replace_matches(value, r"\d", concat(prefix, digits))


def _character_symbols(value: Column) -> Column:
    """Encode ASCII alphanumerics as symbols that keep their class (digit, upper or lower case)."""

    def to_symbol(char: Column) -> Column:
        range_start = when(char <= "9", "0").when(char <= "Z", "A").otherwise("a")
        return symbol(
            F.ascii(char), F.ascii(range_start), when(char <= "9", 10).otherwise(26)
        )

    return transform(_parts(value, r"\p{Alnum}"), to_symbol)


def _replace_alphanumerics(value: Column, codes: Column) -> Column:
    return _replace_matches(
        value, r"\p{Alnum}", transform(codes, lambda code: F.char(code))
    )


def _luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to ``digits``."""
    weighted = transform(reverse(digits), lambda digit, i: digit * (2 - i % 2))
    total = aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return pmod(-total, lit(10))


def _is_valid_card(value: Column) -> Column:
    return _luhn_check_digit(_extract_numbers(value, r"\d(?!$)")) == substring(
        value, -1, 1
    ).cast("int")


def _split_around_cards(digit_groups: Column) -> Column:
    """Split four-digit groups, left to right, into valid card numbers and the surrounding text."""

    def mark_card_start(group: Column, candidate: Column) -> Column:
        is_card_start = candidate.rlike("^[2-9]") & _is_valid_card(candidate)
        return when(is_card_start, concat(lit("*"), group)).otherwise(group)

    candidates = regexp_extract_all(digit_groups, lit(r"(?=(.{19})).{5}"), 1)
    marked = array_join(
        zip_with(_parts(digit_groups, ".{4,5}"), candidates, mark_card_start), ""
    )
    segments = _parts(marked, r"\*\d{4}(?:.\*?\d{4}){3}|[^*]+")
    return transform(segments, lambda segment: replace(segment, lit("*")))


def _format_card(value: Column, inner: Column) -> Column:
    payload = concat(_extract_numbers(value, r"^\d"), inner)
    return _replace_matches(
        value, r"\d", concat(payload, array(_luhn_check_digit(payload)))
    )


def _extract_account(iban: Column) -> Column:
    return substr(iban, lit(5))


def _format_iban(country: Column, account: Column) -> Column:
    """Build an account's IBAN, with check digits that make it congruent to 1 modulo 97."""

    def mod97_step(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _parts(concat(account, country, lit("00")), r"\w"), lit(0), mod97_step
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _ssn_symbols(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    area_rank = area - (area > 666).cast("int")
    return array(
        symbol(area_rank, 1, 898), symbol(group, 1, 99), symbol(serial, 1, 9999)
    )


def _format_ssn(_: Column, numbers: Column) -> Column:
    area = numbers[0] + (numbers[0] >= 666).cast("int")
    return format_string("%03d-%02d-%04d", area, numbers[1], numbers[2])


def _phone_symbols(value: Column) -> Column:
    """Encode the ten digits of a North American number, or all but the first two of any other."""

    def to_nanp_symbol(digit: Column, i: Column) -> Column:
        is_code_start = i.isin(0, 3)
        range_start = when(is_code_start & (digit >= 2), 2).otherwise(0)
        return symbol(
            digit,
            range_start,
            when(is_code_start & (digit < 2), 2).otherwise(10 - range_start),
        )

    digits = _extract_numbers(value)
    return when(
        value.rlike(r"^\+[2-9]"), _decimal_symbols(F.slice(digits, 3, 13))
    ).otherwise(transform(F.slice(digits, -10, 10), to_nanp_symbol))


def _octet_symbol(octet: Column) -> Column:
    """Encode an IPv4 octet as a symbol whose range preserves its digit count."""
    range_start = when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    return symbol(
        octet, range_start, when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )


def _day_number(value: Column) -> Column:
    parsed_date = coalesce(*(try_to_date(value, layout) for layout in DATE_LAYOUTS))
    return datediff(parsed_date, lit(FIRST_DAY))


def _date_symbols(value: Column) -> Column:
    def to_block_and_offset(day_number: Column) -> Column:
        block = symbol(floor(day_number / BLOCK_DAYS), 0, DAY_BLOCKS)
        return array(block, symbol(day_number % BLOCK_DAYS, 0, BLOCK_DAYS))

    return let(_day_number(value), to_block_and_offset)


def _format_date(value: Column, numbers: Column) -> Column:
    new_date = date_add(lit(FIRST_DAY), numbers[0] * BLOCK_DAYS + numbers[1])
    return coalesce(
        *(
            when(try_to_date(value, layout).isNotNull(), date_format(new_date, layout))
            for layout in DATE_LAYOUTS
        )
    )


def _extract_local_part(address: Column) -> Column:
    return substring_index(address, "@", 1)


def _format_email(value: Column, codes: Column) -> Column:
    domain = substring_index(value, "@", -1)
    return concat_ws(
        "@", _replace_alphanumerics(_extract_local_part(value), codes), domain
    )


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\w][\p{L}\w.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{Alpha}{2,24}",
        lambda value: _extract_local_part(value).rlike(r"\p{Alnum}"),
        lambda value: _character_symbols(_extract_local_part(value)),
        _format_email,
    ),
    PiiFormat(
        "iban",
        rf"[A-Z][A-Z]\d\d(?:{_GROUPED_ACCOUNT_PATTERN}"
        r"|[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        lambda value: value
        == _format_iban(substring(value, 1, 2), _extract_account(value)),
        lambda value: _character_symbols(_extract_account(value)),
        lambda value, codes: _format_iban(
            substring(value, 1, 2),
            _replace_alphanumerics(_extract_account(value), codes),
        ),
    ),
    PiiFormat(
        "card",
        r"[2-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _is_valid_card,
        lambda value: _decimal_symbols(_extract_numbers(value, r"(?!^)\d(?!$)")),
        _format_card,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        _ssn_symbols,
        _format_ssn,
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
        r"|\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        lambda value: value.rlike(r"^\+(?!\d+\.\d+$)|^(1\D?)?\(?[2-9]"),
        _phone_symbols,
        _replace_last_digits,
    ),
    PiiFormat(
        "ipv4",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        lambda value: (array_max(_extract_numbers(value, r"\d+")) <= 255)
        & ~value.rlike(r"\b0\d"),
        lambda value: transform(_extract_numbers(value, r"\d+"), _octet_symbol),
        lambda value, octets: _replace_matches(value, r"\d+", octets),
    ),
    PiiFormat(
        "date",
        r"\d{4}[-/]\d\d[-/]\d\d|\d\d?[./]\d\d?[./]\d{4}"
        rf"|(?:{_MONTH_PATTERN} \d\d?,|\d\d? {_MONTH_PATTERN}) \d{{4}}",
        lambda value: _day_number(value).between(0, DAY_BLOCKS * BLOCK_DAYS - 1),
        _date_symbols,
        _format_date,
    ),
)


def _generate_pseudonyms(
    candidates: Column, secret: str, formats: Sequence[PiiFormat]
) -> Column:
    """Return the ``kind`` and pseudonymized ``value`` of each candidate.

    Invalid candidates get a null kind and keep their original value.
    """
    hashed_secret = lit(hashlib.sha256(secret.encode()).hexdigest())

    def detect_kind(value: Column) -> Column:
        cases = (
            when(
                value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), fmt.kind)
            )
            for fmt in formats
        )
        return coalesce(*cases)

    def build_pseudonym(value: Column, kind: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(when(kind == fmt.kind, build_expr(fmt)) for fmt in formats)
            )

        symbols = dispatch(lambda fmt: fmt.symbols(value))
        numbers = let(symbols, lambda symbols: permute(symbols, hashed_secret, kind))
        formatted = let(
            numbers, lambda numbers: dispatch(lambda fmt: fmt.written(value, numbers))
        )
        pseudonym = when(kind.isNull(), value).otherwise(formatted)
        return struct(kind.alias("kind"), pseudonym.alias("value"))

    return transform(
        candidates,
        lambda value: let(detect_kind(value), lambda k: build_pseudonym(value, k)),
    )


def pseudonymize_text(
    text: Column, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Return a struct of the new ``text`` and the inserted ``pseudonyms`` (``kind``, ``value``).

    Punctuation, email domains, a card's first digit, and phone and IBAN country codes are
    preserved. Matches that fail checksum, range or date validation are left unchanged, as are
    substrings of longer words and numbers. Numbers starting with 0 or 1, such as timestamps, are
    not treated as cards. As with any random permutation, about one value per format maps to itself.
    Anyone with the secret or access to the query plan can reverse the mapping.
    """
    alternatives = "|".join([_DIGIT_GROUPS_PATTERN, *(fmt.pattern for fmt in formats)])
    candidate_pattern = rf"(?<!\w)(?<!\d\.)(?:{alternatives})(?:(?=T\d\d:)|(?!\w|\.\d))"

    def build_result(new_text: Column, pseudonyms: Column) -> Column:
        return struct(new_text.alias("text"), pseudonyms.alias("pseudonyms"))

    def pseudonymize_match(match: Column) -> Column:
        is_digit_groups = match.rlike(f"^{_DIGIT_GROUPS_PATTERN}$")
        segments = when(is_digit_groups, _split_around_cards(match)).otherwise(
            array(match)
        )
        return _generate_pseudonyms(segments, secret, formats)

    def apply_replacements(match_results: Column) -> Column:
        replacements = transform(
            match_results, lambda segments: array_join(segments["value"], "")
        )
        valid = F.filter(
            flatten(match_results), lambda pseudonym: pseudonym["kind"].isNotNull()
        )
        return build_result(
            _replace_matches(text, candidate_pattern, replacements), valid
        )

    match_results = transform(_parts(text, candidate_pattern), pseudonymize_match)
    # Every format contains a digit or "@", and checking for those is much cheaper than matching.
    return when(text.rlike(r"[\d@]"), let(match_results, apply_replacements)).otherwise(
        build_result(text, array())
    )


def find_and_pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Return ``doc_id``, pseudonymized ``text``, ``pseudonyms`` and ``n_replaced`` for each row.

    Null or empty text is returned unchanged, with no pseudonyms. Runtime is linear in text length.
    Duplicate rows are preserved, other columns are ignored, and empty input returns an empty
    result.
    """
    result = docs.select(
        "doc_id", pseudonymize_text(col("text"), secret).alias("result")
    )
    return result.select(
        "doc_id", "result.*", size("result.pseudonyms").alias("n_replaced")
    )


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize ``text`` as in ``find_and_pseudonymize``, preserving all rows and columns."""
    return with_text(docs, pseudonymize_text(col("text"), secret)["text"])
