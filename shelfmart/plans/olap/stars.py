"""The two star schema implementations that back the cubes.

`StoredStar` reads a loaded mart and joins on surrogate keys. `LiveStar` is a set of views over the
extracts: it requires no load and rejects no rows, so it includes late-arriving rows and assigns
rows with unresolved keys to the Unknown member.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from shelfmart.functions.dates import SENTINEL_DATE, SENTINEL_KEY
from shelfmart.operators.cube import Dimension, Header
from shelfmart.operators.joins import lookup
from shelfmart.plans import shop, status_log
from shelfmart.plans.mart import tables
from shelfmart.plans.status_log import MILESTONE_KEYS
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.warehouse import Warehouse

_DATE_LEVELS = {"year": "year", "quarter": "quarter", "month": "month", "day": "day"}


def _date_attributes(date_expr: str) -> dict[str, str]:
    """Return date attribute SQL; `quarter` and `month` are start dates to distinguish years."""
    return {
        "year": f"year({date_expr})",
        "quarter": f"trunc({date_expr}, 'quarter')",
        "month": f"trunc({date_expr}, 'month')",
        "day": date_expr,
        "quarter_of_year": f"quarter({date_expr})",
        "month_of_year": f"month({date_expr})",
        "day_of_week": f"dayofweek({date_expr})",
    }


@dataclass(frozen=True)
class LiveStar:
    """Facts and dimensions as views over the extracts, joined on natural keys."""

    extracts: Extracts
    as_of: datetime = shop.AS_OF

    book_key: ClassVar = {"book_id": "book_id"}
    customer_key: ClassVar = {"customer_id": "customer_id"}
    shipping_key: ClassVar = {"shipping_method_id": "method_id"}
    # Read the customer ID from the order, which has it even if the customer has no current address.
    customer_from_fact: ClassVar = {"id": "customer_id"}
    order_attributes: ClassVar = {"status_id": "status_id"}

    @classmethod
    def at(
        cls, spark: SparkSession, source_dir: str, as_of: datetime = shop.AS_OF
    ) -> "LiveStar":
        return cls(Extracts.at(spark, source_dir), as_of)

    def sales(self) -> DataFrame:
        return shop.sales(self.extracts)

    def lines(self) -> DataFrame:
        return shop.lines(self.extracts)

    def line_header(self) -> Header:
        return Header(
            lambda: shop.orders(self.extracts), "order_id", ["shipping", "customer"]
        )

    def lifecycle(self) -> DataFrame:
        events = self.extracts["order_history"]
        return status_log.lifecycle(events, shop.orders(self.extracts), self.as_of)

    def books(self) -> DataFrame:
        """Return books with the latest title and earliest publisher and language, as in the mart."""
        languages = self.extracts.earliest()["book_language"].select(
            "language_id", "language_name"
        )
        books = self.extracts.settled(
            "book", as_first_delivered=["publisher_name", "language_id"]
        )
        return books.join(languages, "language_id", "left")

    def authorship(self) -> DataFrame:
        return shop.authorship(self.extracts)

    def customers(self) -> DataFrame:
        return shop.get_current_addresses(self.extracts)

    def shipping_methods(self) -> DataFrame:
        return self.extracts.earliest()["shipping_method"]

    def order_calendar(self) -> Dimension:
        return Dimension(from_fact=_date_attributes("order_date"), levels=_DATE_LEVELS)

    def milestone_calendar(self, milestone: str) -> Dimension:
        date_expr = f"coalesce(cast({milestone} AS date), DATE '{SENTINEL_DATE}')"
        return Dimension(from_fact=_date_attributes(date_expr), levels=_DATE_LEVELS)

    def has_reached(self, milestone: str) -> str:
        return f"{milestone} IS NOT NULL"


@dataclass(frozen=True)
class StoredStar:
    """Facts and dimensions read from a published mart, joined on surrogate keys."""

    mart: Warehouse

    book_key: ClassVar = {"book_sk": "book_sk"}
    customer_key: ClassVar = {"customer_sk": "customer_sk"}
    shipping_key: ClassVar = {"shipping_sk": "shipping_sk"}
    customer_from_fact: ClassVar = {"version": "customer_sk"}
    order_attributes: ClassVar = {
        name: name for name in ("history_sk", "history_id", *MILESTONE_KEYS.values())
    }

    def lines(self) -> DataFrame:
        return self.mart.read(tables.FACT_ORDERS).withColumnRenamed(
            "total_revenue", "revenue"
        )

    def line_header(self) -> None:
        """Return None: stored order lines have all their dimension keys and need no header join."""

    def lifecycle(self) -> DataFrame:
        return self.mart.read(tables.FACT_ORDER_HISTORY)

    def books(self) -> DataFrame:
        languages = self.mart.read(tables.DIM_LANGUAGE).select(
            "language_sk", "language_name"
        )
        return lookup(self.mart.read(tables.DIM_BOOK), languages, "language_sk")

    def authorship(self) -> DataFrame:
        bridge = self.mart.read(tables.AUTHOR_BOOK)
        return lookup(
            bridge, self.mart.read(tables.DIM_AUTHOR), "author_sk", on_miss="drop"
        )

    def customers(self) -> DataFrame:
        countries = self.mart.read(tables.DIM_COUNTRY)
        return lookup(self.mart.read(tables.DIM_CUSTOMER), countries, "country_sk")

    def shipping_methods(self) -> DataFrame:
        return self.mart.read(tables.DIM_SHIPPING_METHOD)

    def order_calendar(self) -> Dimension:
        # Include the year in the join key so date filters can prune fact table partitions.
        return self._calendar({"date_sk": "date_sk", "order_year": "year_number"})

    def milestone_calendar(self, milestone: str) -> Dimension:
        return self._calendar({MILESTONE_KEYS[milestone]: "date_sk"})

    def has_reached(self, milestone: str) -> str:
        return f"{MILESTONE_KEYS[milestone]} <> {SENTINEL_KEY}"

    def _calendar(self, join_keys: dict[str, str]) -> Dimension:
        columns = {name: name for name in tables.DIM_DATE.columns}
        return Dimension(
            members=lambda: self.mart.read(tables.DIM_DATE),
            on=join_keys,
            attributes={**_date_attributes("calendar_date"), **columns},
            levels=_DATE_LEVELS,
        )


Star = LiveStar | StoredStar
