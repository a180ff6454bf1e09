"""Generate small synthetic feeds with a high rate of edge cases and malformed data.

Values are sampled from short lists to produce key collisions, duplicate rows and occasional nulls in every column.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta

from tieout.operators.valuation import INFLOW_TYPES, OUTFLOW_TYPES
from tieout.sources.schemas import LEVEL_ID_HEADERS, NAV_MEASURE_HEADERS, NAV_MEASURES

NAN = float("nan")
DAYS = [date(2025, 3, day) for day in (14, 18, 19, 21, 24, 25)]
ACCOUNTS = [
    "007",
    "007",
    "7",
    "A",
    "A",
    "a",
    " A",
    "A_1",
    "Zoë",
    "x-benchmark",
    "",
    None,
]
SECURITIES = [
    "CASH-ID",
    "USD",
    "S1",
    "S1",
    "S2",
    "s1",
    'S,"3"\n',
    "S1-legacy",
    "",
    None,
]
CURRENCIES = ["USD", "USD", "CAD", "CAD", "EUR", "usd", None]
NUMBERS = [
    0.0,
    -0.0,
    1.0,
    -1.0,
    0.1,
    0.096,
    9.995,
    10.0,
    10.05,
    -10.0,
    50.0,
    1234567.891,
    NAN,
    None,
]
PRICES = [10.0, 10.0, 10.0, 10.004, 10.01, 0.0, NAN, None]
GUIDS = ["G1", "g1", " G1 ", "G2", "G3", "G4", "G5", "G6", "G7", "G8", "G9-1", "", None]
TEXTS = [
    "plain",
    " padded ",
    'a "quote", a comma',
    "two\r\nlines",
    "back\\slash\\",
    "確認",
    "\U0001f600",
    "～",
    "",
    None,
]
FLAGS = [True, True, False, None]
RECON_FILES = [
    "recon.csv",
    "recon.csv",
    "recon_2.csv",
    "archive/recon.csv",
    "breaking.csv",
]
CATEGORY_IDS = [
    "name",
    "date",
    "DATE",
    "gain",
    "fees",
    "market-value",
    "quantity",
    "x-custom-period",
]
PERIOD_ID = "x-custom-period|from_2024-01-31_to_2024-02-29"
CELL_VALUES = [
    0,
    0.0,
    7,
    -2.5,
    1e21,
    1706659200000,
    -1,
    1706659200000.0,
    "",
    "12.5",
    "+1",
    "2024-02-29",
    "2023-02-29",
]
CELL_VALUES += ['say "value":"x" [', "Zoë", None]


class EdgeCaseFeedGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def feeds(self) -> dict[str, list[tuple]]:
        timestamps = [
            datetime(2025, 3, 14, tzinfo=UTC) + timedelta(hours=hours)
            for hours in (0, 0.5, 24, 24.5, 49, 200)
        ]
        trade_dates = [
            *DAYS,
            date(2025, 3, 15),
            date(2025, 2, 28),
            date(2019, 1, 1),
            None,
        ]
        number_strings = [
            "1",
            " -10 ",
            "+0.1",
            "10.0",
            "50",
            "1",
            "-1",
            "1e3",
            "1.",
            "NaN",
            "5\n",
            " ",
            None,
        ]
        date_strings = [
            *map(str, DAYS),
            " 20250319 ",
            "20250322",
            "2025-02-30",
            "2025-0319",
            "TBD",
            None,
        ]
        origin_ids = [
            f"{guid}{leg}" for guid in GUIDS[:-1] for leg in ("-1", "-1", "-2", "")
        ] + ["X", None]
        file_names = [
            "transactions_1.csv",
            "transactions_1.csv",
            "Transactions.csv",
            "transactions.txt",
            None,
        ]
        transaction_types = [*INFLOW_TYPES, *OUTFLOW_TYPES, "buy", "Deposit", None]
        sparse_numbers = [None, None, None, 1.25, 0.0, NAN]
        transactions = self.rows(
            300,
            [*DAYS, date(2025, 3, 20), None],
            file_names,
            origin_ids,
            ACCOUNTS,
            trade_dates,
            SECURITIES,
            transaction_types,
            CURRENCIES,
            [*"ffffftF", None],
            NUMBERS,
            NUMBERS,
            sparse_numbers,
            sparse_numbers,
            [*range(60), *[None] * 40],
            TEXTS,
        )
        instruments = [
            (security_id, *self.pick(TEXTS, CURRENCIES, [1.0, 0.01, NAN, None]))
            for security_id in ("S1", "S2", "USD", "")
        ]
        security_types = ["eq", "eq", "ca", "pe", "hf", "PE", None]
        return {
            "custodian_lots": self.positions(400, NUMBERS, PRICES, NUMBERS),
            "book_positions": self.positions(
                300, [1.0, 0.01, NAN, None], NUMBERS, PRICES, NUMBERS, [*"fffftF", None]
            )
            + [
                (
                    date(2025, 3, 26),
                    date(2025, 3, 26),
                    "A",
                    "S1",
                    1.0,
                    5.0,
                    1.0,
                    5.0,
                    "f",
                )
            ],
            "custodian_securities": self.rows(
                60, DAYS[1:], SECURITIES, TEXTS[-6:], ["X", None], security_types
            ),
            "custodian_accounts": self.rows(
                30, DAYS[:2], ACCOUNTS, TEXTS, ["North", "South", None], [*"1123", None]
            ),
            "custodian_clients": self.rows(
                10, DAYS[2:4], ["1", "2", None], ["H1", "H1", "H2", None]
            ),
            "custodian_transactions": self.rows(
                70,
                DAYS,
                GUIDS,
                ACCOUNTS,
                SECURITIES,
                ["BUY", None],
                date_strings,
                number_strings,
                number_strings,
                [*timestamps, None],
                TEXTS,
            ),
            "book_transactions": [
                (row_id, *row) for row_id, row in enumerate(transactions)
            ],
            "instruments": instruments + instruments[:1],
            "security_prices": self.rows(
                40,
                SECURITIES,
                [*DAYS[:-1], date(2025, 2, 28), None],
                PRICES,
                timestamps,
            ),
            "fx_rates": [
                (
                    day,
                    base,
                    foreign,
                    self.random.choice([1.25, 1.6, 0.8, 0.0, NAN, None]),
                )
                for base, foreign in (
                    ("USD", "CAD"),
                    ("USD", "EUR"),
                    ("CAD", "USD"),
                    ("CAD", "EUR"),
                )
                for day in self.random.sample(DAYS[:-1], 3)
            ],
            "nav_history": self.nav_history(),
            "service_replies": self.service_replies(timestamps),
            "baseline_replies": self.service_replies(timestamps),
            "external_recon": self.rows(
                120, RECON_FILES, ACCOUNTS, SECURITIES, *[FLAGS] * 3, NUMBERS, NUMBERS
            ),
        }

    def pick(self, *choices: list) -> tuple:
        return tuple(map(self.random.choice, choices))

    def rows(self, count: int, *choices: list) -> list[tuple]:
        rows = [self.pick(*choices) for _ in range(count)]
        return rows + rows[: count // 10]

    def positions(self, count: int, *measures: list) -> list[tuple]:
        rows = self.rows(
            count, DAYS, [*[0] * 10, 1, None], ACCOUNTS, SECURITIES, *measures
        )
        return [
            (day, None if lag_days is None else day - timedelta(lag_days), *rest)
            for day, lag_days, *rest in rows
        ]

    def nav_history(self) -> list[tuple]:
        nav_dates = [
            date(2020, 12, 31),
            *[date(2024, month, 28) for month in range(6, 13)],
            date(2025, 3, 1),
            DAYS[0],
        ]
        rows = []
        for level, id_header in LEVEL_ID_HEADERS.items():
            columns = ["Date", id_header, *NAV_MEASURE_HEADERS.values()]
            misspelt_columns = [name.replace("G", "g") for name in columns]
            headers = [columns] * 5 + [
                columns[::-1],
                [*columns, "Extra"],
                columns[:-1],
                misspelt_columns,
            ]
            for entity_key in (
                "007",
                "7",
                "A",
                "Zoë",
                "1",
                "H1",
                'a,"b"',
                "concatenated",
            ):
                for environment in self.random.sample(
                    ["production", "staging"] * 3 + ["test"], 4
                )[:2] + ["production"]:
                    file_metadata = (
                        environment,
                        level,
                        f"{entity_key}.csv",
                        ",".join(self.random.choice(headers)),
                    )
                    if not any(row[:3] == file_metadata[:3] for row in rows):
                        for nav_date in [
                            *self.random.sample(nav_dates, 9),
                            *self.pick([*nav_dates, None]),
                        ]:
                            values = self.pick(
                                [entity_key] * 15 + ["", None],
                                *[NUMBERS] * (len(NAV_MEASURES) - 1),
                            )
                            period_return = self.random.choice(
                                [0.01, 0.0101, -1.0, self.random.uniform(-0.3, 0.3)] * 4
                                + [None]
                            )
                            rows.append(
                                (
                                    *file_metadata,
                                    values[0],
                                    nav_date,
                                    *values[1:],
                                    period_return,
                                )
                            )
        return rows + rows[:20]

    def category(self, depth: int) -> dict:
        category_id, name, value_type = self.pick(
            [*CATEGORY_IDS, PERIOD_ID], TEXTS, ["decimal", "integer", "string"]
        )
        category = {"id": category_id, "name": name, "value_type": value_type}
        if self.random.random() < 0.3:
            category["options"] = self.random.choice(
                [{"hidden": True}, {"hidden": False}, {}, None]
            )
        if depth < 4 and self.random.random() < 0.3:
            category["categories"] = [
                self.category(depth + 1) for _ in range(self.random.randrange(3))
            ]
        return category

    def item(self, depth: int) -> dict:
        cell_specs = self.rows(
            self.random.randrange(9), CATEGORY_IDS, CELL_VALUES, range(9)
        )
        cells = [
            {"category_id": category_id} | ({"value": value} if has_value else {})
            for category_id, value, has_value in cell_specs
        ]
        item = {"data": cells}
        for child_key, probability in (("benchmarks", 0.2), ("items", 0.5)):
            if depth < 5 and self.random.random() < probability:
                children = [
                    self.item(depth + 1) for _ in range(self.random.randrange(4))
                ]
                item[child_key] = children or self.random.choice([[], None])
        return item

    def report(self) -> str | None:
        categories = [self.category(1) for _ in range(self.random.randrange(8))]
        report = {
            "items": [self.item(1) for _ in range(self.random.randrange(4))],
            "categories": categories,
        }
        payload = json.dumps(
            report,
            indent=self.random.choice([None, 1]),
            ensure_ascii=self.random.random() < 0.5,
        )
        malformed_payloads = [
            None,
            "",
            " {} ",
            "[]",
            "null",
            payload[:-1],
            payload[:-9],
            f"{payload} x",
            f"[{payload}]",
            '{"categories":[],"items":{}}',
        ]
        return (
            payload
            if self.random.random() < 0.7
            else self.random.choice(malformed_payloads)
        )

    def request(self) -> str:
        selected_metrics = [
            {"slug": slug, "date_range": {"start_date": start, "end_date": end}} | order
            for slug, start, end, order in self.rows(
                self.random.randrange(6),
                CATEGORY_IDS,
                ["2024-01-31", " 20240131 ", None],
                ["2024-02-29", "2024-02-29", "2024-02-30"],
                [{}, {"order": 2}, {"order": -1}, {"order": 10}],
            )
        ]
        request = {
            "metrics": {"selected": selected_metrics},
            "display_data": {"hide_empty_rows": self.random.random() < 0.6},
        }
        return self.random.choice(
            [json.dumps(request)] * 8 + ["{}", json.dumps(request)[:-1]]
        )

    def service_replies(self, timestamps: list[datetime]) -> list[tuple]:
        levels = list(LEVEL_ID_HEADERS)
        entity_ids = ["e1", "e2", "e3", 'e"4\\', "é5", "slow", None]
        responses = []
        for level, offset, status in self.rows(
            14, levels, [0, 0, 1000, 2000, "0", 1.5, None], [200, 200, 200, 502]
        ):
            entries = [
                {"firm_provided_key": key, "entity_id": entity_id}
                for key, entity_id in self.rows(5, ACCOUNTS, entity_ids)
            ]
            page = self.random.choice(
                [json.dumps({"count": 1, "results": [*entries, {}]})] * 5
                + ['{"results":null}']
            )
            responses.append(
                (
                    "entities",
                    level,
                    None,
                    status,
                    json.dumps({"limit": 1000, "offset": offset}),
                    page,
                )
            )
        responses += [
            ("nav-history", level, "slow", 202, "{}", None)
            for level, num_attempts in zip(levels, (99, 100, 101))
            for _ in range(num_attempts)
        ]
        for metadata in self.rows(
            90,
            ["nav-history", "holdings"],
            levels,
            entity_ids,
            [200, 200, 200, 200, 202, 500],
        ):
            responses.append((*metadata, self.request(), self.report()))
        return [
            (row_id, self.random.choice(timestamps), *response)
            for row_id, response in enumerate(responses)
        ]
