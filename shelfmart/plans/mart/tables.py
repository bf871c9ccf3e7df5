"""The mart's table schemas, and the constraints that must hold before a refresh is published."""

from datetime import date

from shelfmart.operators.constraints import Constraints
from shelfmart.operators.quarantine import REJECT_COLUMNS
from shelfmart.plans.quality.cleaning import QUARANTINE
from shelfmart.plans.status_log import MILESTONE_KEYS, MILESTONES, PHASES
from shelfmart.sources.tables import Table

# Facts dated outside the date dimension's range are rejected.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2030, 12, 31)


def _table(name: str, **columns: str) -> Table:
    """Define a table whose primary key is its first column."""
    return Table(name, columns, (next(iter(columns)),))


DIM_DATE = _table(
    "dim_date",
    date_sk="int",
    calendar_date="date",
    day_of_month="int",
    day_suffix="string",
    day_of_week="int",
    day_name="string",
    dow_in_month="int",
    day_of_year="int",
    week_of_year="int",
    week_of_month="int",
    month_number="int",
    month_name="string",
    quarter_number="int",
    quarter_name="string",
    year_number="int",
    standard_date="string",
    is_weekend="boolean",
    is_holiday="boolean",
    holiday_name="string",
)
DIM_COUNTRY = _table(
    "dim_country", country_sk="bigint", country_id="bigint", country_name="string"
)
DIM_LANGUAGE = _table(
    "dim_language",
    language_sk="bigint",
    language_id="bigint",
    language_code="string",
    language_name="string",
)
DIM_SHIPPING_METHOD = _table(
    "dim_shipping_method",
    shipping_sk="bigint",
    method_id="bigint",
    method_name="string",
    cost="decimal(6,2)",
)
DIM_AUTHOR = _table(
    "dim_author", author_sk="bigint", author_id="bigint", author_name="string"
)
DIM_BOOK = _table(
    "dim_book",
    book_sk="bigint",
    book_id="bigint",
    title="string",
    isbn13="string",
    language_id="bigint",
    language_sk="bigint",
    num_pages="int",
    publication_date="date",
    publisher_name="string",
)
AUTHOR_BOOK = Table(
    "author_book",
    {"book_sk": "bigint", "author_sk": "bigint", "loaded_on": "date"},
    ("book_sk", "author_sk"),
)
DIM_CUSTOMER = _table(
    "dim_customer",
    customer_sk="bigint",
    customer_id="bigint",
    address_id="bigint",
    first_name="string",
    last_name="string",
    email="string",
    street_number="string",
    street_name="string",
    city="string",
    country_sk="bigint",
    status_id="int",
    start_date="date",
    end_date="timestamp_ntz",
)
DIM_CUSTOMER_FLAGGED = _table(
    "dim_customer_flagged", **DIM_CUSTOMER.columns, is_current="int"
)
DIM_CUSTOMER_SINGLE = _table(
    "dim_customer_single", **{**DIM_CUSTOMER.columns, "end_date": "date"}
)

FACT_ORDERS = Table(
    "fact_orders",
    {
        "order_line_sk": "bigint",
        "line_id": "bigint",
        "order_id": "bigint",
        "book_sk": "bigint",
        "customer_sk": "bigint",
        "shipping_sk": "bigint",
        "date_sk": "int",
        "price": "decimal(10,2)",
        "quantity": "int",
        "total_revenue": "decimal(16,2)",
        "loaded_on": "date",
        "order_year": "int",
    },
    keys=("order_line_sk",),
    partition_by=("order_year",),
)

LINES_AWAITING_ORDER = _table(
    "lines_awaiting_order",
    line_id="bigint",
    order_id="bigint",
    book_id="bigint",
    price="decimal(10,2)",
    quantity="int",
)

LIFECYCLE_COLUMNS = {
    **dict.fromkeys([*MILESTONE_KEYS.values(), *PHASES, "total_order_days"], "int"),
    "current_status": "string",
    "is_cancelled": "int",
}
FACT_ORDER_HISTORY = _table(
    "fact_order_history",
    history_sk="bigint",
    history_id="bigint",
    order_id="bigint",
    customer_sk="bigint",
    shipping_sk="bigint",
    **LIFECYCLE_COLUMNS,
    first_loaded_on="date",
)


def _rejects(table: Table, **columns: str) -> Table:
    """Define the reject table for `table`. A row is recorded once for each run that rejects it."""
    return Table(f"{table.name}_rejects", {**columns, **REJECT_COLUMNS})


AUTHOR_BOOK_REJECTS = _rejects(AUTHOR_BOOK, book_id="bigint", author_id="bigint")
CUSTOMER_REJECTS = _rejects(
    DIM_CUSTOMER,
    customer_id="bigint",
    address_id="bigint",
    status_id="int",
    country_id="bigint",
)
SALES_REJECTS = _rejects(
    FACT_ORDERS,
    line_id="bigint",
    order_id="bigint",
    book_id="bigint",
    customer_id="bigint",
    shipping_method_id="bigint",
    order_date="date",
    price="decimal(10,2)",
    quantity="int",
)
LIFECYCLE_REJECTS = _rejects(
    FACT_ORDER_HISTORY,
    order_id="bigint",
    history_id="bigint",
    customer_id="bigint",
    shipping_method_id="bigint",
    **dict.fromkeys(MILESTONES.values(), "timestamp_ntz"),
)

MART_TABLES = {
    table.name: table
    for table in (
        DIM_DATE,
        DIM_COUNTRY,
        DIM_LANGUAGE,
        DIM_SHIPPING_METHOD,
        DIM_AUTHOR,
        DIM_BOOK,
        DIM_CUSTOMER,
        AUTHOR_BOOK,
        FACT_ORDERS,
        FACT_ORDER_HISTORY,
        QUARANTINE,
    )
}


def _build_constraints(
    table: Table, business_key: tuple[str, ...] = (), **parents: Table
) -> Constraints:
    """Require unique primary and business keys, and foreign keys to `parents`, all non-null."""
    unique = {",".join(key): key for key in (table.keys, business_key) if key}
    return Constraints(
        not_null=list(dict.fromkeys([*table.keys, *business_key, *parents])),
        unique=unique,
        foreign_keys={name: f"{p.name}.{p.keys[0]}" for name, p in parents.items()},
    )


MART_CONSTRAINTS = {
    DIM_DATE.name: _build_constraints(DIM_DATE),
    DIM_COUNTRY.name: _build_constraints(DIM_COUNTRY, ("country_id",)),
    DIM_LANGUAGE.name: _build_constraints(DIM_LANGUAGE, ("language_id",)),
    DIM_SHIPPING_METHOD.name: _build_constraints(DIM_SHIPPING_METHOD, ("method_id",)),
    DIM_AUTHOR.name: _build_constraints(DIM_AUTHOR, ("author_id",)),
    DIM_BOOK.name: _build_constraints(DIM_BOOK, ("book_id",)),
    DIM_CUSTOMER.name: _build_constraints(
        DIM_CUSTOMER,
        ("customer_id", "address_id", "start_date"),
        country_sk=DIM_COUNTRY,
    ),
    AUTHOR_BOOK.name: _build_constraints(
        AUTHOR_BOOK, book_sk=DIM_BOOK, author_sk=DIM_AUTHOR
    ),
    FACT_ORDERS.name: _build_constraints(
        FACT_ORDERS,
        ("line_id",),
        book_sk=DIM_BOOK,
        customer_sk=DIM_CUSTOMER,
        shipping_sk=DIM_SHIPPING_METHOD,
        date_sk=DIM_DATE,
    ),
    FACT_ORDER_HISTORY.name: _build_constraints(
        FACT_ORDER_HISTORY,
        ("order_id",),
        customer_sk=DIM_CUSTOMER,
        shipping_sk=DIM_SHIPPING_METHOD,
        **dict.fromkeys(MILESTONE_KEYS.values(), DIM_DATE),
    ),
    QUARANTINE.name: _build_constraints(QUARANTINE),
}
