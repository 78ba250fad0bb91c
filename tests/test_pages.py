"""Test validation and parsing of raw API responses. The malformed bodies are synthetic."""

import json
from datetime import date

from tests.tables import (
    NOW,
    YEAR_AGO,
    make_filing,
    make_run_pages,
    make_listing_page,
    make_page,
    rows,
)
from valuesift.plans import landing

PAGINATED_PAYLOAD = {"data": [{"Code": "A"}], "pagination_key": "k"}
LAST_PAGE_PAYLOAD = {"data": [{"Code": "B"}]}


def test_request_ends_at_first_missing_failed_or_final_page(spark, market):
    requests = [
        (
            [(1, LAST_PAGE_PAYLOAD), (0, PAGINATED_PAYLOAD), (0, PAGINATED_PAYLOAD)],
            ("complete", 1, 2),
        ),
        (
            [(0, LAST_PAGE_PAYLOAD), (1, None), (7, PAGINATED_PAYLOAD)],
            ("complete", 0, 3),
        ),
        ([(0, PAGINATED_PAYLOAD), (1, {"pagination_key": "k"})], ("complete", 1, 2)),
        ([(0, PAGINATED_PAYLOAD)], ("missing_page", 1, 1)),
        ([(1, LAST_PAGE_PAYLOAD)], ("missing_page", 0, 1)),
        ([(0, PAGINATED_PAYLOAD), (2, None)], ("missing_page", 1, 2)),
        (
            [(-1, LAST_PAGE_PAYLOAD), (2**31 - 1, PAGINATED_PAYLOAD)],
            ("missing_page", 0, 2),
        ),
        (
            [(0, PAGINATED_PAYLOAD), (1, "{broken"), (2, LAST_PAGE_PAYLOAD)],
            ("bad_json", 1, 3),
        ),
    ]
    pages = [
        make_page(body, None, page_no, feed_id=feed_id)
        for feed_id, (responses, _) in enumerate(requests)
        for page_no, body in responses
    ]
    outcomes = landing.request_outcomes(spark, market(landed_pages=pages))
    assert rows(outcomes, "feed_id", "outcome", "end_page", "n_pages") == [
        (feed_id, *expected) for feed_id, (_, expected) in enumerate(requests)
    ]


def _collect_outcomes(spark, market, pages) -> list[str]:
    feed_pages = [{**page, "feed_id": feed_id} for feed_id, page in enumerate(pages)]
    outcomes = landing.request_outcomes(spark, market(landed_pages=feed_pages))
    return [outcome for _, outcome in rows(outcomes, "feed_id", "outcome")]


def test_error_status_or_timeout_fails_request_regardless_of_body(spark, market):
    pages = [
        make_page(LAST_PAGE_PAYLOAD, status=status) for status in (None, 400, 503, 399)
    ]
    assert _collect_outcomes(spark, market, pages) == ["http_error"] * 3 + ["complete"]


def test_body_must_be_a_single_strictly_valid_json_object(spark, market):
    invalid = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "7",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    invalid += [
        "{'a':[]}",
        "{a:[]}",
        '{"a":[1,]}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":[]/**/}',
    ]
    invalid += [
        "{1.5:[]}",
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":1.5.5}',
        '{"a":-}',
        '{"a":1.5 2.5}',
    ]
    invalid += ['{"a":"line\nfeed"}', '{"a":["\\q"]}', '{"a":[{"b":1}', '{"a":"']
    valid = ["{}", ' \n{"a":[]}\r\n', '{"a":[{"b":1,"b":2}]}', '{"":[],"a.b[0]":1e999}']
    outcomes = _collect_outcomes(
        spark, market, [make_page(body) for body in invalid + valid]
    )
    assert outcomes == ["bad_json"] * len(invalid) + ["complete"] * len(valid)


def test_only_falsy_pagination_key_completes_request(spark, market):
    falsy_keys = [None, False, 0, 0.0, -0.0, "", [], {}]
    truthy_keys = ["k", "0", "false", "null", "[]", "{}", " ", True, 7, 0.5, "0.0", [0]]
    pages = [
        make_page({"data": [], "pagination_key": key})
        for key in falsy_keys + truthy_keys
    ]
    expected = ["complete"] * len(falsy_keys) + ["missing_page"] * len(truthy_keys)
    assert _collect_outcomes(spark, market, pages) == expected


def test_payload_is_first_top_level_array(spark, market):
    non_array_fields = {
        "note": '[{"Code":"text"}]',
        "meta": {"inner": [{"Code": "nested"}]},
    }
    pages = [
        make_page(
            {**non_array_fields, "z": [{"Code": "C"}], "a": [{"Code": "later"}]},
            feed_id=1,
        ),
        make_page({"data": [], "more": [{"Code": "after an empty array"}]}, feed_id=2),
        make_page('{"n":"\\u005b{}]","it\'s \\"odd\\"":[{"Code":"D"}]}', feed_id=3),
    ]
    records = landing.page_records(spark, market(landed_pages=pages))
    assert rows(records, "code", "payload_key") == [("C", "z"), ("D", 'it\'s "odd"')]


def test_records_preserve_array_index_and_full_content(spark, market):
    long_record = {
        "Code": " é\n",
        "Remarks": '"\\\n株' * 50_000,
        "Deep": {"x": [1.5, None]},
    }
    payload = [
        None,
        long_record,
        '{"Code":"text"}',
        [{}],
        {"code": "x"},
        5,
        {"Code": 1301},
        {},
    ]
    records = landing.page_records(spark, market(landed_pages=[make_page(payload)]))
    actual = rows(records, "record_no", "code", "record")
    assert [row[:2] for row in actual] == [
        (1, " é\n"),
        (4, None),
        (6, "1301"),
        (7, None),
    ]
    assert [json.loads(record) for _, _, record in actual] == [
        payload[i] for i, _, _ in actual
    ]


def test_very_long_strings_and_numbers_do_not_fail_a_request(spark, market):
    record = '{"Code":"A","Sales":1%s,"Remarks":"%s"}' % ("0" * 1100, "x" * 21_000_000)
    data_dir = market(landed_pages=[make_page('{"data":[%s]}' % record)])
    disclosures = landing.ingest_disclosure_pages(spark, data_dir)
    assert rows(disclosures, "code", "sales") == [("A", float("inf"))]


def test_numeric_literals_are_preserved_verbatim(spark, market):
    record = (
        '{"Code":13E1,"X":1e999,"Y":0.12345678901234567890123,"Z":[-0,"1.50",1.50]}'
    )
    data_dir = market(landed_pages=[make_page('{"data":[%s]}' % record)])
    assert rows(landing.page_records(spark, data_dir), "code", "record") == [
        ("13E1", record)
    ]
    drift = landing.page_field_drift(spark, data_dir)
    assert rows(drift, "field", "n_number") == [
        ("Code", 1),
        ("X", 1),
        ("Y", 1),
        ("Z", 0),
    ]


def test_duplicate_listing_records_fan_out_matches_only_with_name_field(spark, market):
    listings = {
        1: [{"Code": "A"}] * 2,
        2: [{"Code": "A", "Name": "Alpha"}] * 2,
        3: [{"Name": "?"}],
    }
    pages = [page for feed_id in listings for page in make_run_pages(feed_id)[:-1]]
    pages += [
        make_listing_page(records, feed_id=feed_id)
        for feed_id, records in listings.items()
    ]
    matches = landing.screen_from_pages(spark, market(landed_pages=pages))
    assert rows(matches, "feed_id", "company_name") == [
        (1, ""),
        *[(2, "Alpha")] * 2,
        (3, None),
    ]


def test_filing_versions_are_reconciled_by_numeric_value(spark, market, tmp_path):
    api_records = [
        {"Code": "A", "Sales": -0.0},
        {"Code": "A", "Sales": "0"},
        {"Code": "B", "OP": 1},
    ]
    pages = [
        make_page([*api_records, {"Code": "C"}, {}]),
        make_page([{"Code": "D"}], YEAR_AGO, status=500),
    ]
    table_rows = [
        make_filing("A", sales=" 0e3"),
        make_filing("B", op="1"),
        make_filing("B", op="2"),
        make_filing(None),
    ]
    table_rows += [
        make_filing("D", YEAR_AGO),
        make_filing("never asked for", date(2020, 1, 1)),
    ]
    data_dir = market(landed_pages=pages, disclosures=table_rows)
    assert rows(landing.reconcile_landed_filings(spark, data_dir, tmp_path)) == [
        (YEAR_AGO, "D", 0, 0, 1, "only_table"),
        (NOW, "A", 1, 0, 0, "same"),
        (NOW, "B", 1, 0, 1, "different"),
        (NOW, "C", 0, 1, 0, "only_pages"),
    ]
    stored_df = spark.read.parquet(str(tmp_path / landing.ONE_SIDED_VERSIONS.name))
    assert rows(stored_df, "code", "op") == [("B", 2), ("C", None), ("D", None)]


def test_field_drift_distinguishes_json_types_from_their_string_forms(spark, market):
    values = [None, "5", "", "true", "[]", 5, -0.5, True, [], {}]
    pages = [
        make_page([{"X": value} for value in values]),
        make_page([{}], run_date=date(2024, 8, 15)),
    ]
    drift = landing.page_field_drift(spark, market(landed_pages=pages)).drop(
        "endpoint", "run_date"
    )
    assert rows(drift) == [("X", 1, 1, 0, 0, 0, 0), ("X", 10, 0, 1, 4, 2, 3)]


def test_listing_uses_first_name_field_across_all_request_pages(spark, market):
    first_page_records = [
        {"Code": "A", "NameEnglish": "a"},
        {"SectorName": None, "CoName": "no code"},
    ]
    pages = [
        make_listing_page(
            [{"Code": "B", "CoName": "Beta", "SectorName": "Tools"}], page_no=1
        ),
        make_listing_page({"info": first_page_records, "pagination_key": "k"}),
        make_listing_page([{"Code": "C", "nickname": "lower case"}], feed_id=2),
    ]
    listings = landing.ingest_listing_pages(spark, market(landed_pages=pages))
    assert rows(listings, "code", "name_field", "company_name") == [
        ("A", "SectorName", None),
        ("B", "SectorName", "Tools"),
        ("C", None, ""),
    ]


def test_request_failure_is_isolated_to_its_run(spark, market):
    pages = [
        {**page, "status": 503 if position == feed_id else 200}
        for feed_id in range(5)
        for position, page in enumerate(make_run_pages(feed_id))
    ]
    digests = landing.digest_from_pages(spark, market(landed_pages=pages))
    assert rows(digests, "feed_id", "status", "n_matches") == [
        (0, "no_current_filings", None),
        (1, "no_prior_filings", None),
        (2, "no_prices", None),
        (3, "listing_failed", None),
        (4, "ok", 1),
    ]
