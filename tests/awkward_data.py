"""Generate small edge-case input tables with many ties, duplicates, nulls and malformed values.

All names, contact details and corrupted texts are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.plans.feeds import CURRENCIES, CUSTOMERS, ORDERS, PRODUCTS

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us")
PRICE = pa.decimal128(10, 2)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "Zoë",
    "Zoe\u0308",
    "🛒",
    "～",
]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "#3",
    "3.0",
    "-3",
    "99999999999999999999",
    "３",
    "3\x01",
    "3e0",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-30",
    "0000-00-00",
    "31/12/2025",
    "2025-6-1",
    "2025-06",
    "2025",
    " 2025-06-01 ",
]
EDGE_CASE_DATES += [
    "2025-06-01T10:00",
    "2025-06-01 noon",
    "2025-06-01x",
    "12025-06-01",
    "+2025-06-01",
]
EDGE_CASE_PRICES = [
    None,
    "",
    "0",
    "0.004",
    "0.005",
    "-1",
    "1,5",
    "1e2",
    "25E-1",
    ".5",
    "7.",
    "99999999.99",
    "99999999.995",
]
EDGE_CASE_PRICES += ["１２", "NaN", "\t120.555\n"]
EDGE_CASE_QUANTITIES = [
    None,
    "",
    "0",
    "-2",
    "2.5",
    "3 pcs",
    "+4",
    "011",
    "2147483647",
    "2147483648",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2025-13-01 00:00:00",
    "2025-06-30",
    "2025-06-30 18:00",
    "2025-06-30T18:00:00Z",
    "2025-06-30T23:30:00.000001+05:30",
    "2025-06-30 24:00:00",
    "18:00:00",
    " 2025-03-09 02:30:00 ",
]
CITIES = [
    ("Avon", "North"),
    ("Avon", "South"),
    ("avon", "North"),
    ("Brill ", "North"),
    ("🛒", "South"),
    ("～", "South"),
]


def write(output_dir: Path, with_rows: bool = True, seed: int = 1) -> str:
    for name, table in _EdgeCaseGenerator(seed).tables().items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _table(rows, **column_types) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def _texts(columns) -> dict:
    return dict.fromkeys(columns, TEXT)


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, pa.Table]:
        return {
            "raw_orders": self.feed(ORDERS.columns, self.order, 900),
            "raw_products": self.feed(PRODUCTS.columns, self.product, 70),
            "raw_customers": self.feed(CUSTOMERS.columns, self.customer, 260),
            "raw_exchange_rates": self.feed(
                ["json_line"], lambda: (self.rate_line(),), 90
            ),
            "order_files": self.order_files(),
            "web_orders": self.web_orders(),
            "customer_versions": self.versions(),
            "load_log": self.load_log(),
            "events": self.events(),
            **self.control_tables(),
        }

    def mostly(self, default, edge_cases, edge_case_rate=0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8 + 1)
        self.shuffle(rows)
        return rows

    def moment(self) -> datetime:
        """Return one of a few timestamps clustered around midnight, so ties and boundary cases are common."""
        day = datetime(2024, 12, 1) + timedelta(
            days=self.choice([0, 31, 32, 98, 211, 212, 300, 365, 380])
        )
        tick = timedelta(microseconds=1)
        return day + self.choice([0 * tick, -tick, tick, timedelta(hours=18)])

    def id_text(self, min_id: int, max_id: int) -> str | None:
        """Return a raw id string, skewed so that about a third of the ids are `min_id`."""
        id_value = min_id if self.random() < 1 / 3 else self.randint(min_id, max_id)
        return self.mostly(
            self.choice(["{}", "{}", " {} ", "00{}", "+{}"]).format(id_value),
            EDGE_CASE_IDS,
            0.06,
        )

    def feed(self, columns, make_record, num_rows: int) -> pa.Table:
        timestamps = sorted(self.moment() for _ in range(num_rows))
        rows = [(3 * i, *make_record(), ts) for i, ts in enumerate(timestamps)]
        return _table(
            self.with_repeats(rows), seq=NUMBER, **_texts(columns), landed_at=TIME
        )

    def order(self) -> tuple:
        order_date = date(2024, 12, 1) + timedelta(
            days=self.choice([0, 28, 90, 208, 364]) + self.randrange(8)
        )
        return (
            self.id_text(5_000_000_000, 5_000_001_200),
            self.id_text(2000, 2065),
            self.id_text(1, 42),
            self.mostly(str(order_date), EDGE_CASE_DATES),
            self.mostly(str(self.randint(1, 11)), EDGE_CASE_QUANTITIES),
            self.mostly(
                self.choice(["100", "99.99", "250.50", "50000.01"]), EDGE_CASE_PRICES
            ),
            self.mostly(self.choice(["AVN01", "avn01", "BRL02"]), EDGE_CASE_TEXTS),
        )

    def product(self) -> tuple:
        attributes = (
            self.mostly(self.choice(["Home", "Home", "Toys"]), EDGE_CASE_TEXTS)
            for _ in range(3)
        )
        return (
            self.id_text(1, 40),
            self.choice(EDGE_CASE_TEXTS),
            *attributes,
            self.mostly("100", EDGE_CASE_PRICES, 0.2),
        )

    def customer(self) -> tuple:
        email_template = self.choice(
            [
                "user{}@shop.example",
                " USER{}@shop.example ",
                "É{}@shop.example",
                "é{}@shop.example",
            ]
        )
        phone_template = self.choice(
            ["555000{:04d}", "555-000-{:04d}", "555000{:04d}\n"]
        )
        return (
            self.id_text(2000, 2060),
            self.choice(EDGE_CASE_TEXTS),
            self.choice(EDGE_CASE_TEXTS),
            self.mostly(
                email_template.format(self.randrange(400)), [None, "", " ", "none"]
            ),
            self.mostly(
                phone_template.format(self.randrange(900)),
                [None, "", "0000000000", "５５５００００００１", "555"],
            ),
            *(
                self.mostly(part, [None, ""], 0.04)
                for part in self.choice(CITIES[: self.choice([2, 6])])
            ),
            self.mostly(str(self.moment()), EDGE_CASE_TIMESTAMPS, 0.2),
        )

    def rate_line(self) -> str:
        edge_case_rates = [
            None,
            "n/a",
            "0",
            "-1",
            "0.0000004",
            "0.0000005",
            1.5,
            3,
            " 2.5 ",
        ]
        rates = {
            self.mostly(currency, [currency.lower()]): self.mostly(
                f"{self.uniform(1, 99):.4f}", edge_case_rates, 0.3
            )
            for currency in CURRENCIES
        }
        record = {
            "base": self.mostly(self.choice(["USD", "CHF"]), ["usd", "", None]),
            "date": self.mostly(
                str((self.moment() + timedelta(days=2)).date()), EDGE_CASE_DATES
            ),
            "rates": self.mostly(rates, [None, "n/a", [1], {}]),
            **self.mostly({}, [{"provider": "made-up"}, {"Base": "EUR"}]),
        }
        text = json.dumps(record).replace(": 1.5", ": 1.50")
        return self.mostly(
            text,
            [
                "",
                "  ",
                text[:40],
                text + " x",
                f"[{text}]",
                "<p>quota</p>",
                "null",
                "{}",
            ],
            0.2,
        )

    def order_files(self) -> pa.Table:
        def make_csv_line(width: int) -> str:
            fields = ["7", "", " x ", '"1,5"', '"say ""hi"""', '""', "Zoë", "#1"]
            return ",".join(
                self.choices(
                    fields, k=max(2, self.mostly(width, [width - 1, width + 2], 0.3))
                )
            )

        def make_csv_text() -> str:
            header = self.sample(
                [*ORDERS.columns, "channel", "Order_ID", "a.b", ""], self.randint(5, 11)
            )
            header += self.mostly([], [["coupon_code"], [header[0]]], 0.4)
            lines = [
                ",".join(header),
                *(
                    self.mostly(make_csv_line(len(header)), ["", ",".join(header)])
                    for _ in range(6)
                ),
            ]
            eol = self.choice(["\n", "\r\n"])
            return (
                self.choice(["", "\ufeff", eol, "\ufeff" + eol])
                + eol.join(lines)
                + self.choice(["", eol])
            )

        texts = [
            "",
            "\n",
            "\ufeff",
            "order_id,quantity",
            *(make_csv_text() for _ in range(10)),
        ]
        rows = [
            (file_id, "export.csv", text, self.moment())
            for file_id, text in enumerate(texts)
        ]
        return _table(
            rows, file_id=NUMBER, file_name=TEXT, file_text=TEXT, landed_at=TIME
        )

    def web_orders(self) -> pa.Table:
        def maybe_null(value):
            return self.mostly(value, [None])

        def make_order_line():
            price = maybe_null(self.choice([Decimal("0.00"), Decimal("19.99")]))
            product_id = maybe_null(self.randint(1, 42))
            quantity = maybe_null(self.randint(-1, 3))
            return maybe_null(
                {"product_id": product_id, "quantity": quantity, "unit_price": price}
            )

        rows = [
            (
                maybe_null(self.randrange(30)),
                maybe_null(self.randint(2000, 2065)),
                maybe_null(self.moment()),
                maybe_null(
                    {
                        "carrier": maybe_null("post"),
                        "address": maybe_null(
                            {"city": maybe_null("Avon"), "state": maybe_null("North")}
                        ),
                    }
                ),
                maybe_null([make_order_line() for _ in range(self.randrange(4))]),
                maybe_null([maybe_null("SAVE") for _ in range(self.randrange(3))]),
            )
            for _ in range(70)
        ]
        return _table(
            self.with_repeats(rows),
            order_id=NUMBER,
            customer_id=NUMBER,
            placed_at=TIME,
            delivery=pa.struct(
                {"carrier": TEXT, "address": pa.struct(_texts(["city", "state"]))}
            ),
            order_lines=pa.list_(
                pa.struct(
                    {"product_id": NUMBER, "quantity": pa.int32(), "unit_price": PRICE}
                )
            ),
            coupons=pa.list_(TEXT),
        )

    def versions(self) -> pa.Table:
        def make_version() -> tuple:
            effective_end = self.choice([None, self.moment()])
            customer_id = self.mostly(self.randint(2000, 2065), [2000, 2000, None], 0.4)
            attributes = "A", None, None, "1", *self.choice(CITIES)
            return (
                customer_id,
                *attributes,
                self.moment(),
                effective_end,
                self.mostly(not effective_end, [bool(effective_end)]),
            )

        return _table(
            self.with_repeats([make_version() for _ in range(160)]),
            customer_id=NUMBER,
            **_texts(CUSTOMERS.columns[1:-1]),
            effective_start=TIME,
            effective_end=TIME,
            is_current=pa.bool_(),
        )

    def load_log(self) -> pa.Table:
        def make_log_entry(source: str, statuses: list[str]) -> tuple:
            status = self.choice(statuses)
            entry = (
                self.randrange(25),
                "nightly",
                source,
                status,
                self.randrange(2),
                self.moment(),
            )
            return *entry, self.choice([None, "it's\nbad"])

        statuses_by_source = {
            "orders": ["SUCCESS", "FAILED", "FAILED", "success"],
            "Orders": ["FAILED"],
            "products": ["SUCCESS"],
        }
        return _table(
            self.with_repeats(
                [
                    make_log_entry(*source)
                    for source in statuses_by_source.items()
                    for _ in range(70)
                ]
            ),
            run_id=NUMBER,
            **_texts(["job_name", "source_name", "status"]),
            records_processed=NUMBER,
            execution_time=TIME,
            error_message=TEXT,
        )

    def events(self) -> pa.Table:
        values = [
            None,
            0.0,
            0.004,
            1.005,
            2.675,
            -1.0,
            99999999.994,
            99999999.995,
            1e300,
            float("nan"),
            float("inf"),
        ]
        props = [
            None,
            "",
            '{"k": 5}',
            '{"k": -5}',
            '{"k": "5"}',
            '{"k": 5.5}',
            '{"k": 2147483648}',
            '{"K": 5}',
        ]
        props += ['{"k": 5', '{"k": 5} x', '[{"k": 5}]', '{"a": {"k": 5}}', "{'k': 5}"]
        event_types = ["view", "", None]
        rows = [
            (
                event_id,
                self.moment(),
                self.mostly(7, [None, 2**31]),
                self.choice(event_types),
                self.choice(values),
                text,
            )
            for event_id, text in enumerate(props * 6)
        ]
        column_types = dict(
            event_id=NUMBER,
            ts=TIME,
            user_id=NUMBER,
            event_type=TEXT,
            value=pa.float64(),
            props=TEXT,
        )
        return _table(self.with_repeats(rows), **column_types)

    def control_tables(self) -> dict[str, pa.Table]:
        sources = [
            ("orders", "landing/orders", "csv", "orders", "full", "Y"),
            ("orders", "landing/orders", "json", "misread", "full", "Y"),
            ("products", "landing/products", "csv", "products", "full", "y"),
            ("customers", "landing/customers", "csv", "people", "incremental", "Y"),
            ("staff", "landing/customers", "csv", "people", None, "Y"),
            (
                "exchange_rates",
                "landing/exchange_rates",
                "json",
                "exchange_rates",
                "full",
                "Y",
            ),
            ("web_orders", "landing/web_orders", "parquet", None, "full", "Y"),
            ("gift_cards", "landing/gift_cards", "csv", "gift_cards", "full", "Y"),
            (None, "landing/orders", "csv", "orders", "full", "Y"),
        ]
        registry = [
            ("orders", "order_id", "bigint"),
            ("orders", "order_id", "int"),
            ("orders", "store_code", "string"),
            ("orders", "order_date", "timestamp"),
            ("orders", "Quantity", "int"),
            ("orders", "seq", "bigint"),
            ("products", "brand", None),
            ("products", "cost_price", "DECIMAL(10,2)"),
            ("customers", None, "int"),
            (None, "city", "string"),
        ]
        rules = [
            ("orders", "unit_price", "greater_than", "99.995"),
            ("orders", "quantity", "greater_than", " 1e0 "),
            ("orders", "quantity", "greater_than", "NaN"),
            ("orders", "quantity", "range", "-2..10.5"),
            ("orders", "quantity", "range", "1..x"),
            ("orders", "Quantity", "not_null", None),
            ("orders", "order_id", "valid_phone", None),
            ("orders", "store_code", "greater_than", "0"),
            ("orders", "store_code", "not_null", None),
            ("orders", "order_date", "date_format", "YYYY-MM-DD"),
            ("orders", "order_date", "date_format", "DD/MM/YYYY"),
            ("customers", "last_updated", "valid_date", None),
            ("customers", "customer_id", "greater_than", "2001"),
            ("customers", "phone", "valid_phone", "Y"),
            ("customers", None, None, None),
            ("exchange_rates", "rates_eur", "not_null", None),
            (None, "email", "not_null", None),
        ]
        watermark = datetime(2025, 6, 30, 18)
        watermark_rows = [
            ("customers", None, None, ts)
            for ts in (watermark, None, watermark - timedelta(days=9))
        ]
        other_watermarks = {
            "orders": datetime(2030, 1, 1),
            "Products": watermark,
            None: watermark,
        }
        watermark_rows += [
            (source, None, None, ts) for source, ts in other_watermarks.items()
        ]
        return {
            "source_config": _table(
                self.with_repeats(sources),
                **_texts(
                    [
                        "source_name",
                        "source_path",
                        "file_format",
                        "target_table",
                        "load_type",
                        "is_active",
                    ]
                ),
            ),
            "schema_registry": _table(
                self.with_repeats(registry),
                **_texts(["source_name", "column_name", "expected_datatype"]),
            ),
            "quality_rules": _table(
                [(rule_id, *rule) for rule_id, rule in enumerate(rules)],
                rule_id=NUMBER,
                **_texts(["table_name", "column_name", "rule_name", "rule_value"]),
            ),
            "source_marks": _table(
                watermark_rows,
                source_name=TEXT,
                last_processed_file=TEXT,
                last_processed_timestamp=TIME,
                watermark_value=TIME,
            ),
        }
