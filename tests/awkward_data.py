"""Synthetic banking tables full of edge cases, generated for the tests.

The data is skewed: one customer and one account hold a third of the rows. IDs exceed 2**53, amounts
and timestamps fall on every threshold and boundary, and the text is deliberately malformed.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgersift import schema
from ledgersift.functions.values import MISSING_MARKERS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

CUSTOMER_IDS = [-5, 0, *range(1, 38), 2**53 + 1, 2**63 - 1]
ACCOUNT_IDS = [-(2**63), *range(100, 150), 2**53 + 3]
FIRST_DAY = date(2024, 1, 1)
EDGE_CASE_AMOUNTS = [
    *(
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        0.01,
        10.0,
        100.0,
        1000.0,
        9000.0,
        9999.99,
    ),
    *(
        10000.0,
        10000.0001,
        10000.1,
        -9000.09,
        20000.0,
        -18000.0,
        -15000.0,
        50000.0,
        50000.01,
    ),
]
EDGE_CASE_STRINGS = [
    *(
        "rent",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
    ),
    *(
        "lone\rcr",
        "ends in cr\r",
        "\n\n",
        "Zoë 東京 😀",
        "none",
        " NA",
        " ",
        "#hash",
        "x," * 3000,
    ),
]
INVALID_VALUES = [
    "TX-17",
    "17.5",
    "12,50",
    "12.5d",
    "y",
    "9" * 20,
    "1e3",
    "17.",
    "١٧",
    "17\n",
    "\t1",
    "0x1",
]
CUSTOMER_NAMES = [
    *(
        "Anna Lindqvist",
        "anna lindqvist",
        "Anna-Lindqvist 2",
        "Ana Lindqvist",
        "Annna Lindqvist",
    ),
    *(
        "Änna Lindqvist",
        "Anna Lindqvis",
        "Anna Lindqvits",
        "Hanna Lindqvist",
        "Bo Ek",
        "NA",
        "",
    ),
    *(
        "𝒜nna Lindqvist",
        "Q" * 2000,
        "Q" * 2001,
        "Q" * 1000 + "R" + "Q" * 999,
        None,
        *EDGE_CASE_STRINGS[:11],
    ),
]
KYC_STATUSES = [
    "VERIFIED",
    "VERIFIED",
    " verified ",
    "PENDING",
    "EXPIRED",
    "REJECTED",
    "",
    None,
]
RISK_SEGMENTS = ["LOW", "LOW", "MEDIUM", "HIGH", "high", " LOW", "", None]


def write_rows(
    path: Path, spec: schema.TableSpec, rows: Sequence[tuple], **options
) -> None:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.types.items()]
    )
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path, **options)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write each declared table as two Parquet files; tables not in ``rows_by_table`` are empty."""
    for spec in vars(schema).values():
        if isinstance(spec, schema.TableSpec):
            table_dir = data_dir / f"{spec.name}.parquet"
            table_dir.mkdir()
            for part in range(2):
                write_rows(
                    table_dir / f"part-{part}.parquet",
                    spec,
                    rows_by_table.get(spec.name, [])[part::2],
                )
    return str(data_dir)


def _key(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


class _DataGenerator(random.Random):
    def sometimes(self, value, *alternatives, chance: float = 0.06):
        return self.choice(alternatives) if self.random() < chance else value

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def fact(self, transaction_id: int) -> tuple:
        customer_idx = self.sometimes(
            self.randrange(len(CUSTOMER_IDS) - 3) + 3, 7, chance=1 / 3
        )
        account_id = self.sometimes(
            ACCOUNT_IDS[customer_idx], ACCOUNT_IDS[customer_idx - 1], chance=0.05
        )
        day = FIRST_DAY + timedelta(self.choice([0, 40, 58, 250]) + self.randrange(12))
        amount = self.sometimes(
            self.randrange(-9000, 20000) / 100, *EDGE_CASE_AMOUNTS, chance=0.4
        )
        return (
            self.sometimes(transaction_id, None, 1, 2**53 + 1),
            self.sometimes(CUSTOMER_IDS[customer_idx], None, -1, 900, 901),
            self.sometimes(account_id, None, -1, ACCOUNT_IDS[0]),
            self.sometimes(_key(day), None, 0, 20240199, 20230229, 99991231, -20240101),
            amount,
            self.sometimes(customer_idx % 7 == 0 and self.random() < 0.2, None),
        )

    def as_text(self, fact: tuple) -> list[str]:
        def format_value(value) -> str:
            if value is None:
                return self.choice(MISSING_MARKERS)
            if isinstance(value, bool):
                return self.choice([str(value), str(value).upper(), str(int(value))])
            if isinstance(value, int):
                return self.sometimes(
                    str(value), f"{value}.00", f" {value:+025} ", chance=0.1
                )
            return self.sometimes(
                repr(value), "12.", ".5", " 1.2E+3", "-Infinity", "+INF"
            )

        fields = [
            self.sometimes(format_value(value), *INVALID_VALUES, chance=0.02)
            for value in fact
        ]
        return [
            *fields,
            self.sometimes(self.choice(EDGE_CASE_STRINGS), *MISSING_MARKERS),
        ]

    def record(self, fields: Sequence[str]) -> str:
        def format_field(text: str) -> str:
            skip_quoting = not set(text) & set(',"\r\n') and self.random() < 0.9
            return text if skip_quoting else '"' + text.replace('"', '""') + '"'

        return ",".join(map(format_field, fields))

    def ragged_record(self, fields: list[str]) -> str:
        malformed_rows = [
            fields[:1],
            fields[:3],
            [*fields, ""],
            [*fields, "", "x\ny"],
            [""] * len(fields),
        ]
        return self.sometimes(
            self.record(self.sometimes(fields, *malformed_rows)), "", "  ", '""', '" "'
        )

    def branch_file(self) -> str:
        columns = schema.SOURCE_RECORDS.columns
        header = self.choice(
            [
                *(
                    columns,
                    columns,
                    columns[::-1],
                    columns[:6],
                    columns[1:],
                    [*columns, "amount", "a,b", ""],
                ),
                [name.replace("amount", "Amount") for name in columns],
            ]
        )
        records = [self.record(header)]
        for transaction_id in range(self.choice([0, 1, 2, 15])):
            values_by_column = dict(
                zip(columns, self.as_text(self.fact(transaction_id)))
            )
            records.append(
                self.ragged_record(
                    [values_by_column.pop(name, "2024-01-06") for name in header]
                )
            )
        line_ending = self.choice(["\n", "\r\n"])
        prefix = self.choice(
            ["", "", "\N{BYTE ORDER MARK}", f"\N{BYTE ORDER MARK}  {line_ending}"]
        )
        return prefix + line_ending.join(records) + self.choice(["", line_ending])

    def message(self, message_id: int) -> tuple:
        operation = self.choice(["INSERT"] * 5 + ["UPDATE"] * 3 + ["DELETE", "delete"])
        fact = (
            *self.fact(self.randrange(1400, 1600))[:5],
            self.choice([True, False, False, None]),
        )
        # Cover the DST transition in New York, when clocks jump from 02:00 to 03:00.
        booked_at = datetime(2025, 3, 9) + timedelta(
            minutes=10 * self.randrange(-30, 60)
        )
        booked_at += self.sometimes(
            timedelta(0), timedelta(microseconds=1), timedelta(seconds=70)
        )
        delays = (
            timedelta(days=1),
            timedelta(days=1, microseconds=1),
            timedelta(days=30),
        )
        published_at = booked_at + self.sometimes(
            timedelta(0), *delays, -delays[0], chance=0.3
        )
        return (
            message_id,
            operation,
            *fact,
            self.sometimes(booked_at, None),
            published_at,
        )

    def customer_record(self, record_id: int) -> tuple:
        customer_id = self.sometimes(
            self.choice([*CUSTOMER_IDS[4:], 900, None]), 5, chance=1 / 3
        )
        effective_at = datetime(2024, 1, 1) + timedelta(
            hours=23 * self.randrange(-10, 70)
        )
        attributes = (
            self.choice(["Bo Ek", None]),
            "VERIFIED",
            self.choice(["LOW", "HIGH", None]),
        )
        return (record_id, customer_id, *attributes, self.sometimes(effective_at, None))


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    gen = _DataGenerator(seed)
    facts = [gen.fact(i) for i in range(1500)]
    days = [FIRST_DAY + timedelta(offset) for offset in range(270) if offset != 3]
    file_contents = [
        "",
        " \r\n",
        "\N{BYTE ORDER MARK}",
        *(gen.branch_file() for _ in range(50)),
    ]
    staged_facts = [fact for fact in facts if (fact[3] or 0) > 20240900]
    staged_facts = [
        gen.sometimes(fact, gen.fact(fact[0] or 2000)) for fact in staged_facts[10:]
    ]
    return {
        "fact_transactions": gen.with_copies(facts),
        "dim_customers": [
            (
                customer_id,
                CUSTOMER_NAMES[i % len(CUSTOMER_NAMES)],
                gen.choice(KYC_STATUSES),
                gen.choice(RISK_SEGMENTS),
            )
            for i, customer_id in enumerate(CUSTOMER_IDS)
        ],
        "dim_accounts": [
            (
                account_id,
                gen.sometimes([*CUSTOMER_IDS, *[5] * 20][i], None, 900),
                gen.choice(["CHECKING", "savings", "PREPAID", None]),
                gen.choice(
                    [None, math.nan, math.inf, 0.0, -50.0, 10000.0, 10000.0, 60000.0]
                ),
            )
            for i, account_id in enumerate(ACCOUNT_IDS)
        ],
        "dim_date": [
            (
                _key(day),
                gen.sometimes(day, None, FIRST_DAY),
                gen.sometimes(day.strftime("%A"), None, "monday"),
                gen.sometimes(day.weekday() > 4, None),
            )
            for day in days
        ],
        "transaction_lines": list(
            enumerate(
                gen.with_copies(
                    [gen.ragged_record(gen.as_text(f)) for f in facts[:500]]
                )
            )
        ),
        "branch_files": [
            (i, "same_name.csv", datetime(2025, 1, gen.randrange(1, 5)), content)
            for i, content in enumerate(
                gen.with_copies(file_contents + [file_contents[-1]] * 20)
            )
        ],
        "staged_transactions": gen.with_copies(
            [
                [gen.sometimes(field, None, chance=0.01) for field in gen.as_text(fact)]
                for fact in staged_facts
            ]
        ),
        "transaction_feed": gen.with_copies([gen.message(i) for i in range(900)]),
        "customer_records": [
            *gen.with_copies([gen.customer_record(i) for i in range(300)]),
            (
                300,
                CUSTOMER_IDS[3],
                "Bo Ek",
                "VERIFIED",
                " medium",
                datetime(2022, 2, 28, 23),
            ),
        ],
        "account_extract": [
            (fields[0], fields[1], fields[6], fields[4])
            for fields in (
                gen.as_text(gen.fact(gen.randrange(200))) for _ in range(120)
            )
        ],
    }
