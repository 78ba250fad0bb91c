"""Test that pseudonyms are format-preserving, valid and one-to-one. All values are synthetic."""

import ipaddress
import re
from datetime import date

import pytest
from pyspark.sql.functions import array, col, floor, lit

from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, create_documents_df
from valuesift.llm import feistel, jobs, pii
from valuesift.llm.documents import read_table

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "9792 0000 0000 0003": "card",
    "BE68 5390 0754 7034": "iban",
    "ES91 2100 0418 4502 0005 1332": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "+1 (212) 555-0187": "phone",
    "212.555.0187": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "1987-03-04": "date",
    "03/04/1987": "date",
    "04.03.1987": "date",
    "Jane.Doe7@mail.example.com": "email",
    "jane.doe7@mail.example.com": "email",
}
NON_PII_TEXT = (
    "4111111111111112 x4111111111111111 1700000000000 GB83WEST12345698765432 666-05-1120, "
    "078-00-1120, 012-555-0187, 256.1.1.1 1.2.3.4.5 01.2.3.4 2023-02-30 1850-01-01 version 2.0, "
    "+3.14159265 user@localhost @handle"
)


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(card: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(card)))
    return sum(map(int, doubled)) % 10 == 0


@pytest.fixture(scope="module")
def new(spark, secret):
    """Map each PII sample to its pseudonym, extracted from a pseudonymized sentence."""
    rows = collect_by_id(
        pii.find_and_pseudonymize(
            create_documents_df(spark, [f"See {v}." for v in PII_SAMPLES]), secret
        )
    )
    assert [rows[i].pseudonyms[0].kind for i in range(len(PII_SAMPLES))] == list(
        PII_SAMPLES.values()
    )
    return {value: rows[i].text[4:-1] for i, value in enumerate(PII_SAMPLES)}


def test_pseudonyms_change_value_and_preserve_format(new):
    assert all(
        new[value] != value and shape(new[value]) == shape(value)
        for value in PII_SAMPLES
    )


def test_pseudonyms_are_valid(new):
    assert passes_luhn(new["4111111111111111"]) and passes_luhn(
        extract_digits(new["3782-822463-10005"])
    )
    iban = new["GB82WEST12345698765432"]
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(new["192.0.2.17"]) and date.fromisoformat(
        new["1987-03-04"]
    )
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", new["+1 (212) 555-0187"])
    assert new["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats(new):
    assert extract_digits(new["4111 1111 1111 1111"]) == new["4111111111111111"]
    assert (
        new["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
        == new["GB82WEST12345698765432"]
    )
    assert extract_digits(new["+1 (212) 555-0187"]) == "1" + extract_digits(
        new["212.555.0187"]
    )
    assert (
        new["Jane.Doe7@mail.example.com"].lower() == new["jane.doe7@mail.example.com"]
    )
    day = date.fromisoformat(new["1987-03-04"])
    assert (new["03/04/1987"], new["04.03.1987"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_replaces_only_valid_pii_and_pseudonyms_depend_on_secret(spark, secret, new):
    day = date.fromisoformat(new["1987-03-04"])
    docs = create_documents_df(
        spark, [NON_PII_TEXT, "東京192.0.2.17🙂\n1987-03-04T10:00, March 4, 1987"]
    )
    rows = collect_by_id(pii.find_and_pseudonymize(docs, secret))
    assert (rows[0].text, rows[0].n_replaced, rows[1].n_replaced) == (
        NON_PII_TEXT,
        0,
        3,
    )
    assert (
        rows[1].text
        == f"東京{new['192.0.2.17']}🙂\n{day}T10:00, {day:%B} {day.day}, {day.year}"
    )
    assert (
        new["192.0.2.17"]
        not in collect_by_id(pii.pseudonymize(docs, "another"))[1].text
    )


def test_detects_iban_regardless_of_trailing_text(spark, secret, new):
    ibans = [value for value, kind in PII_SAMPLES.items() if kind == "iban"]
    cases = [(iban, suffix) for iban in ibans for suffix in ("BIC", "2500 EUR")]
    rows = sorted(
        pii.pseudonymize(
            create_documents_df(spark, map(" ".join, cases)), secret
        ).collect()
    )
    assert [row.text for row in rows] == [
        f"{new[iban]} {suffix}" for iban, suffix in cases
    ]


def test_detects_card_among_other_four_digit_groups(spark, secret, new):
    card, day = "4111 1111 1111 1111", "1987-03-04"
    templates = [
        "since 2024 {0}.",
        "0042 2024 {0} 0925",
        "{0} {0}",
        "2024 {0} {1}",
        "2024 {0} 12345",
        "1998 1999 2000 2001 2002",
        "1000 " * 50_000 + "{0}",
    ]
    docs = create_documents_df(
        spark, [template.format(card, day) for template in templates]
    )
    rows = sorted(pii.find_and_pseudonymize(docs, secret).collect())
    assert [row.n_replaced for row in rows] == [
        template.count("{") for template in templates
    ]
    assert [row.text for row in rows] == [
        template.format(new[card], new[day]) for template in templates
    ]


def test_feistel_network_permutes_full_mixed_radix_domain(spark):
    id_col = col("id")
    symbols = array(
        feistel.symbol(id_col % 7 + 3, 3, 7),
        feistel.symbol(floor(id_col / 7) % 26, 0, 26),
        feistel.symbol(floor(id_col / 182) + 100, 100, 11),
    )
    permuted_df = spark.range(2002).select(
        feistel.permute(symbols, lit("secret"), lit("tweak"))
    )
    outputs = [tuple(row[0]) for row in permuted_df.collect()]
    domain = [
        (a, b, c) for c in range(100, 111) for b in range(26) for a in range(3, 10)
    ]
    assert sorted(outputs) == sorted(domain)
    assert sum(output == value for output, value in zip(outputs, domain)) < 8


def test_replaces_sample_pii_and_preserves_other_numbers(spark, sample_dir, scalable):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+"
    )
    pseudonymized = collect_by_id(scalable(jobs.pseudonymized_texts(spark, sample_dir)))
    for row in read_table(spark, sample_dir, "documents").collect():
        assert pii_pattern.split(pseudonymized[row.doc_id].text) == pii_pattern.split(
            row.text
        )
        for value in pii_pattern.findall(row.text):
            is_non_card_number = value.isdigit() and not (
                passes_luhn(value) and value[0] >= "2"
            )
            assert (value in pseudonymized[row.doc_id].text) == is_non_card_number
    assert any(row.n_replaced for row in pseudonymized.values())


def test_handles_edge_case_rows(spark, secret, odd_docs, no_docs):
    result_df = pii.pseudonymize(odd_docs, secret)
    assert result_df.columns == odd_docs.columns
    assert sorted(map(repr, (row[:4] for row in result_df.collect()))) == sorted(
        map(repr, EDGE_CASE_ROWS)
    )
    pathological_df = create_documents_df(
        spark, [None, "7" * 200_000, "a." * 100_000 + "@", "10.1.2.3 " * 3000]
    )
    rows = collect_by_id(pii.find_and_pseudonymize(pathological_df, secret))
    assert [rows[i].n_replaced for i in range(4)] == [0, 0, 0, 3000]
    assert pii.find_and_pseudonymize(no_docs, secret).isEmpty()
