"""Synthetic market data sampled from small value pools and deliberately corrupted.

Small pools make ties, exact threshold values, signed zeros, infinities and duplicates common,
whereas they are rare in realistic data.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.tables import make_page, utc
from valuesift.operators.pages import BARS_ENDPOINT, LISTING_ENDPOINT

# The last two sort differently by code point than by UTF-16 code unit.
CODES = [f"0{number}" for number in range(10, 26)] + [
    "010 ",
    "10",
    "",
    "０１１",
    "ａ",
    "\U00020000",
]
DIRTY_NUMBERS = [
    None,
    "",
    " ",
    "-",
    "NaN",
    "inf",
    "-Infinity",
    "0",
    "-0",
    "1,200",
    "1d",
    "１２",
    "-50",
]
PRICES = ["900", "1500", " 1500.5\t", "2000", "3e3"]
NAMES = [None, "", "Alpha", " Beta ", 'Say "hi"\n100%', "株式会社", "[Gamma]"]


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


class _RandomDataGenerator(Random):
    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def text(self, pool):
        return self.choice(DIRTY_NUMBERS if self.random() < 0.15 else pool)

    def arrival(self, day: date):
        return utc(day.year, day.month, day.day, 1) + timedelta(
            self.choice([90, 90, 90, 91, 110])
        )

    def figures(self, day: date) -> dict:
        is_recent = day >= date(2023, 10, 1)
        return {
            "sales": self.text(
                ["1100", "1200", "1.5E+3"] if is_recent else ["1000", "+1000."]
            ),
            "op": self.text(
                ["110", "150", "90"] if is_recent else ["100", "-100", "0"]
            ),
            "eps": self.text(["100", "200", "150", "0.01"]),
            "bps": self.text(["800", "1000", "1000.0"]),
        }


def _generate_filings(rng: _RandomDataGenerator) -> list[dict]:
    days = _date_range(date(2023, 3, 20), date(2023, 6, 5)) + _date_range(
        date(2024, 3, 20), date(2024, 6, 5)
    )
    filings = []
    for seq in rng.sample(range(-500, 10**6), 900):
        day = rng.choice(days)
        filings.append(
            {
                "seq": seq,
                "disc_no": rng.maybe(rng.randrange(-5, 300) * 5000),
                "code": rng.maybe(rng.choice(CODES + CODES[:1] * 10)),
                "disc_date": rng.maybe(day),
                "doc_type": rng.choice(["results", "results", "Results", None]),
                "fiscal_year": rng.maybe(
                    rng.choice([day.year, day.year, day.year - 1])
                ),
                "fiscal_quarter": rng.maybe(rng.choice([0, 1, 2, 3, 4, 4, 5])),
                "forecast_year": rng.maybe(day.year + rng.randrange(2)),
                "forecast_sales": rng.text(["1650", "1650.0", "2000"]),
                "forecast_op": rng.text(["121", "200"]),
                "received_at": rng.arrival(day),
                **rng.figures(day),
            }
        )
    # Give some companies consistent fiscal years so that they show year-over-year growth.
    for filing in filings:
        if filing["code"] in CODES[1:9] and filing["fiscal_year"]:
            filing["fiscal_year"] = filing["received_at"].year
    return filings + [
        {**duplicate, "seq": 10**6 + i} for i, duplicate in enumerate(filings[:40])
    ]


def _generate_bars(rng: _RandomDataGenerator) -> list[dict]:
    days = _date_range(date(2023, 4, 1), date(2024, 4, 1))[::9]
    days += _date_range(date(2024, 4, 20), date(2024, 10, 9))
    bars = [
        {
            "code": rng.maybe(code),
            "bar_date": rng.maybe(day),
            "c": rng.text(PRICES),
            "volume": rng.maybe(rng.choice([0, 100, 2500])),
            "adj_factor": rng.choice(
                [1.0] * 60 + [0.5, 2.0, None, 0.0, -1.0, float("nan")]
            ),
            "received_at": rng.arrival(day),
        }
        for day in days
        if rng.random() < 0.85
        for code in rng.choices(CODES, k=len(CODES) * 2)
        if (CODES.index(code) + day.toordinal() // 12) % 7
    ]
    for bar, seq in zip(bars, rng.sample(range(10**6), len(bars))):
        bar["seq"] = seq
    return bars + rng.sample(bars, 300)


def _generate_request_pages(
    rng: _RandomDataGenerator, records: list, **request_fields
) -> list[dict]:
    """Generate one request's pages, including missing, failed, truncated, duplicate or extra ones."""
    pages, n_pages = [], rng.randint(1, 3)
    for page_no in range(n_pages + 1):
        pagination_key = (
            "next" if page_no < n_pages - 1 else rng.choice([None, "", 0, False])
        )
        extra_fields = rng.choice(
            [{}, {"note": "[x]"}, {"meta": {"ids": [1], "pagination_key": "k"}}]
        )
        payload = records[page_no::n_pages] + rng.choice(
            [[], [], [None, '{"Code":"010"}', [1]]]
        )
        body = {
            **extra_fields,
            rng.choice("za"): payload,
            "m": [{"Code": "x"}],
            "pagination_key": pagination_key,
        }
        text = json.dumps(
            body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        page = make_page(
            rng.choice([text] * 60 + [text[:-1], text + "}", None]),
            page_no=page_no,
            status=rng.choice([200] * 60 + [None, 429]),
            fetched_at=utc(2024, 8, 14, 23, 58) + timedelta(seconds=rng.randrange(900)),
            **request_fields,
        )
        pages += [page] * rng.choice([0] + [1] * 40 + [2] * 5)
    return pages


def _generate_pages(rng: _RandomDataGenerator) -> list[dict]:
    def make_filing_record(day: date, code: str) -> dict:
        fields = dict(zip(["Sales", "OP", "EPS", "BPS"], rng.figures(day).values()))
        disc_date = rng.choice(
            [str(day), str(day - timedelta(9)), "2024-02-30", "20240510", None]
        )
        return {"Code": rng.maybe(code), "DiscDate": disc_date, "sales": True, **fields}

    def make_bar_record(code: str) -> dict:
        return {"Code": code, "C": rng.choice([1500, 900.5, rng.text(PRICES)])}

    pages = []
    for feed_id in range(4):
        for run_date in _date_range(date(2024, 8, 12), date(2024, 8, 15)):
            run = {"feed_id": feed_id, "run_date": run_date}
            for day in [
                date(2023, 5, 10),
                *_date_range(date(2024, 5, 12), date(2024, 5, 15)),
            ]:
                codes = rng.choices(CODES[:8], k=10)
                pages += _generate_request_pages(
                    rng,
                    [make_filing_record(day, c) for c in codes],
                    request_date=day,
                    **run,
                )
                bars = [make_bar_record(code) for code in codes]
                pages += _generate_request_pages(
                    rng, bars, request_date=day, endpoint=BARS_ENDPOINT, **run
                )
            name_field = rng.choice(["CoName", "CoName", "SectorName", "nickname"])
            listing_records = [
                {
                    "NameEnglish": "x",
                    "Code": rng.maybe(code),
                    name_field: rng.choice(NAMES[:4]),
                }
                for code in rng.choices(CODES[:8], k=rng.choice([0, 8, 8, 8, 8]))
            ]
            pages += _generate_request_pages(
                rng,
                listing_records,
                request_date=None,
                endpoint=LISTING_ENDPOINT,
                **run,
            )
    rng.shuffle(pages)
    return pages


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all six input tables as lists of rows."""
    rng = _RandomDataGenerator(seed)
    run_dates = rng.choices(_date_range(date(2024, 6, 10), date(2024, 10, 20)), k=70)
    thresholds = dict(
        per_max=15, pbr_max=2, roe_min=20, sales_growth_min=20, op_growth_min=50
    )
    edge_case_thresholds = [None, float("nan"), float("inf"), 0.0, -1.0]
    return {
        "disclosures": _generate_filings(rng),
        "daily_bars": _generate_bars(rng),
        "landed_pages": _generate_pages(rng),
        "listing": [
            {
                "code": rng.maybe(code),
                "issuer_name_english": "English",
                "issuer_name": rng.choice(NAMES),
                "sector_name": rng.choice(
                    [None, "", "Tools", "Tools", "Tools", "Tools", "食品"]
                ),
            }
            for code in rng.choices(CODES, k=60)
            if code != "０１１"
        ],
        "run_schedule": [
            {
                "run_id": run_id,
                "run_date": day,
                "started_at": rng.arrival(day - timedelta(90)),
            }
            for run_id, day in enumerate(run_dates)
        ],
        "screen_profiles": [
            {"profile_id": profile_id}
            | {
                name: rng.choice([value] * 3 + edge_case_thresholds)
                for name, value in thresholds.items()
            }
            for profile_id in range(20)
        ],
    }
