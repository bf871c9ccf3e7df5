"""Small source datasets for tests. All names, emails and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfmart.sources.schemas import SOURCE_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(6,2)": pa.decimal128(6, 2),
}

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)


def write_source(source_dir: Path, **tables: list[tuple]) -> str:
    """Write every source table as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, table in SOURCE_TABLES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in table.columns.items()]
        )
        rows = [
            dict(zip(table.columns, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def until(cutoff: date, shop: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Filter each table to rows extracted on or before the cutoff date."""
    return {
        name: [row for row in rows if row[-1] <= cutoff] for name, rows in shop.items()
    }


def make_clean_shop() -> dict[str, list[tuple]]:
    """Build a shop dataset with two extracts and no data quality issues.

    Books 1, 2 and 3 have revenue of 100, 50 and 20, and two, one and no authors, respectively.
    """
    master_tables = {
        "country": [(1, "Norland"), (2, "Sudia")],
        "book_language": [(7, "en", "English")],
        "shipping_method": [(1, "Post", Decimal("2.50"))],
        "author": [(1, "Xena"), (2, "Yuri")],
        "book": [
            (n, f"Book {n}", f"{n:013d}", 7, 100 * n, date(2020, 1, n), "Owl Press")
            for n in (1, 2, 3)
        ],
        "book_author": [(1, 1), (1, 2), (2, 1)],
        "shop_customer": [
            (1, "Ada", "Lind", "a@example.com"),
            (2, "Bo", "Moss", "b@example.com"),
        ],
        "address": [(10, "1", "High St", "Oslo", 1), (20, "2", "Low St", "Oslo", 2)],
        "customer_address": [(1, 10, 1), (2, 20, 1)],
    }
    return {
        **{
            name: [
                (*row, extract_date)
                for extract_date in (JANUARY, FEBRUARY)
                for row in rows
            ]
            for name, rows in master_tables.items()
        },
        "cust_order": [
            (1, date(2024, 1, 10), 1, 1, JANUARY),
            (2, date(2024, 2, 10), 2, 1, FEBRUARY),
        ],
        "order_line": [
            (1, 1, 1, Decimal(50), 2, JANUARY),
            (2, 2, 2, Decimal(50), 1, FEBRUARY),
            (3, 2, 3, Decimal(20), 1, FEBRUARY),
        ],
        "order_history": [
            (1, 1, 1, datetime(2024, 1, 10, 9), JANUARY),
            (2, 1, 4, datetime(2024, 2, 2, 9), FEBRUARY),
            (3, 2, 1, datetime(2024, 2, 10, 9), FEBRUARY),
        ],
    }


# Synthetic test values: deliberately garbled, blank, mixed-script and overlong text.
_TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "Unknown",
    "Ann",
    "ann",
    "Ann ",
    "Bo??",
    "Who?",
    "Café",
    "Café",
    "Борис",
    "Boрис",
    "Eve 📚",
    "Zed\nAbe",
    "Fox Press",
    "Owl Press",
    "📚" * 100,
    "x" * 101,
]
_EMAILS = [
    None,
    "",
    " ",
    "none@shop.invalid",
    " NONE@shop.invalid",
    "É@x.example",
    "é@x.example",
]
_EDGE_CASE_DATES = [
    None,
    date(1900, 1, 1),
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2030, 12, 31),
    date(2031, 1, 1),
]


def make_dirty_shop(seed: int) -> dict[str, list[tuple]]:
    """Generate a random shop dataset with frequent data quality issues and boundary values.

    Some tables are missing entire extracts, and one extract contains only books and countries.
    """
    rng = random.Random(seed)
    choice = rng.choice
    extract_dates = [date(2025, 3, 1), date(2025, 9, 15), date(2026, 1, 1)]
    all_extract_dates = sorted([*extract_dates, date(2025, 6, 1)])

    def random_foreign_key(max_id: int) -> int | None:
        return (
            rng.randint(1, max_id)
            if rng.random() < 0.9
            else choice([None, -5, 9_000_000_000])
        )

    def make_snapshots(keys, *column_options, dates=extract_dates) -> list[tuple]:
        rows = []
        for key in keys:
            values = [choice(options) for options in column_options]
            for extract_date in dates:
                values = [
                    choice(o) if rng.random() < 0.2 else v
                    for o, v in zip(column_options, values)
                ]
                if rng.random() < 0.85:
                    rows.append(
                        (
                            *(key if isinstance(key, tuple) else [key]),
                            *values,
                            extract_date,
                        )
                    )
        return rows

    def random_key_pairs(count: int, max_left: int, max_right: int) -> list[tuple]:
        return sorted(
            {
                (rng.randint(1, max_left), rng.randint(1, max_right))
                for _ in range(count)
            }
        )

    def random_order_date() -> date | None:
        if rng.random() < 0.15:
            return choice(_EDGE_CASE_DATES)
        return choice(extract_dates) + timedelta(
            days=choice([-365, -90, -31, -30, -9, -1, 0, 1, 40])
        )

    orders = [
        (
            n,
            random_order_date(),
            random_foreign_key(20),
            random_foreign_key(4),
            choice(extract_dates),
        )
        for n in range(1, 151)
    ]

    def make_status_event(index: int) -> tuple:
        order_id = choice(
            [
                random_foreign_key(150),
                random_foreign_key(150),
                random_foreign_key(150),
                1,
            ]
        )
        order_date = (
            orders[order_id - 1][1] if order_id and 1 <= order_id <= 150 else None
        )
        base_date = (
            order_date if order_date and rng.random() < 0.9 else choice(extract_dates)
        )
        offset = timedelta(
            days=choice([-1, 0, 0, 1, 2, 5, 30, 31, 200]),
            seconds=choice([0, 0, 0.25, 9000, 86399.5]),
        )
        event_time = (
            datetime.fromisoformat(str(base_date)) + offset
            if rng.random() < 0.95
            else None
        )
        status = choice([1, 1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6, 0, 9, None])
        return index * 7 % 1009, order_id, status, event_time, choice(extract_dates)

    prices = [
        None,
        Decimal(0),
        Decimal("9.99"),
        Decimal("9.99"),
        Decimal(20),
        Decimal("999.99"),
    ]
    low_cardinality_texts = [None, "", "Ann", "ann", "Ann"]
    customer_addresses = make_snapshots(
        random_key_pairs(60, 22, 16), [1, 1, 1, 2, None]
    )
    book_authors = make_snapshots(random_key_pairs(30, 22, 22))
    return {
        "cust_order": orders,
        "order_history": [make_status_event(index) for index in range(1, 1000)],
        "order_line": [
            (
                n * 11 % 701,
                random_foreign_key(140),
                random_foreign_key(18),
                choice(prices),
                quantity,
                choice(extract_dates),
            )
            for n, quantity in enumerate(
                rng.choices([None, -1, 0, 1, 1, 2], k=700), start=1
            )
        ],
        "country": make_snapshots(
            range(1, 6), low_cardinality_texts, dates=all_extract_dates
        ),
        "book_language": make_snapshots(
            range(1, 6), [None, "en"], _TEXTS, dates=extract_dates[1:]
        ),
        "shipping_method": make_snapshots(
            range(1, 5),
            [None, "Regular Post", "Next Morning"],
            [None, Decimal(0), Decimal("4.50")],
        ),
        "author": make_snapshots(range(1, 21), _TEXTS, dates=extract_dates[:2]),
        "book": make_snapshots(
            range(1, 21),
            _TEXTS,
            [None, "", " ", "123", " 123", "456"],
            [None, 1, 2, 3, 4, 5, 99],
            [None, 0, 100],
            [None, date(2020, 1, 1)],
            [None, "", "Unknown", "Fox Press", "Owl Press", "Owl press", "??"],
            dates=all_extract_dates,
        ),
        "book_author": book_authors + book_authors[:9],
        "shop_customer": make_snapshots(
            range(1, 21),
            low_cardinality_texts,
            [*low_cardinality_texts, "📚" * 100, "x" * 101],
            [*_EMAILS, "a@x.example", " A@x.example", "b@x.example"],
        ),
        "address": make_snapshots(
            range(1, 16),
            [None, "1"],
            _TEXTS,
            low_cardinality_texts,
            [None, 1, 2, 3, 4, 5, 99],
        ),
        "customer_address": customer_addresses + customer_addresses[:9],
    }
