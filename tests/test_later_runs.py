"""Test that incremental loads pick up all data from newly arrived extracts."""

import shutil
from datetime import date
from decimal import Decimal

import pytest
from shelfmart.functions.dates import midnight
from shelfmart.plans.mart import sales, tables
from shelfmart.plans.mart.rebuild import rebuild_mart
from shelfmart.plans.quality import cleaning
from shelfmart.plans.quality.cleaning import CLEAN_LOG, QUARANTINE
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.warehouse import Warehouse
from shelfmart.streaming.sales import stream_sales_fact
from tests.comparing import to_sorted_rows
from tests.shop_data import FEBRUARY, JANUARY, make_clean_shop


def make_late_arriving_shop() -> dict[str, list[tuple]]:
    """Build a shop where customer 2 and book 3 arrive in February, after line 4 references the book."""
    shop = make_clean_shop()
    for name, late_id in {"shop_customer": 2, "customer_address": 2, "book": 3}.items():
        shop[name] = [
            row for row in shop[name] if (row[0], row[-1]) != (late_id, JANUARY)
        ]
    shop["order_line"].append((4, 1, 3, Decimal(7), 1, JANUARY))
    shop["address"][2] = (10, "1", "High St", "Oslo", 2, FEBRUARY)
    return shop


def test_incremental_cleaning_matches_full_refresh(spark, hostile_source, store):
    extracts = Extracts.at(spark, hostile_source)
    full_refresh_store = Warehouse(spark)
    first_date, second_date, third_date = extracts.run_dates("order_history")
    store.run(
        None, cleaning.clean_log, extracts.through(first_date), midnight(first_date)
    )
    store.run(None, cleaning.clean_new_events, extracts, first_date, second_date)
    store.run(None, cleaning.clean_new_events, extracts, second_date, third_date)
    full_refresh_store.run(None, cleaning.clean_log, extracts, midnight(third_date))
    for table in (CLEAN_LOG, QUARANTINE):
        actual, expected = (
            to_sorted_rows(s.read(table).drop("quarantine_date"))
            for s in (store, full_refresh_store)
        )
        assert actual == expected
