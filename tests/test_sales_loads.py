from datetime import date
from decimal import Decimal

import pytest

from shelfmart.plans.mart import sales, tables
from shelfmart.plans.mart.sales_audit import sales_lookup_gate
from shelfmart.plans.shop import AS_OF
from shelfmart.sources.extracts import Extracts
from tests.comparing import to_sorted_rows
from tests.shop_data import FEBRUARY, JANUARY, make_clean_shop, write_source


@pytest.fixture
def late_source(tmp_path):
    """Lines 4 and 5 arrive one extract late: 4 was ordered on the prior run date, 5 much earlier."""
    shop = make_clean_shop()
    shop["cust_order"] += [
        (4, JANUARY, 1, 1, FEBRUARY),
        (5, date(2023, 12, 10), 1, 1, FEBRUARY),
    ]
    shop["order_line"] += [(n, n, 1, Decimal(1), 1, FEBRUARY) for n in (4, 5)]
    return write_source(tmp_path / "source", **shop)


def test_lookback_loads_late_arriving_order_missed_by_watermark(spark, late_source):
    watermark_df = sales.load_sales_fact(spark, late_source)
    lookback_df = sales.load_sales_fact_lookback(spark, late_source)
    on_time_rows = [(1, JANUARY), (2, FEBRUARY), (3, FEBRUARY)]
    assert to_sorted_rows(watermark_df, "line_id", "loaded_on") == on_time_rows
    assert to_sorted_rows(lookback_df, "line_id", "loaded_on") == [
        *on_time_rows,
        (4, FEBRUARY),
    ]


def test_every_line_is_either_loaded_or_rejected(spark, hostile_source, store, target):
    loaded_df = sales.load_sales_fact_full(spark, hostile_source, target).select(
        "line_id"
    )
    rejected_df = store.read(tables.SALES_REJECTS)
    lines_df = Extracts.at(spark, hostile_source)["order_line"]
    assert to_sorted_rows(
        loaded_df.union(rejected_df.select("line_id"))
    ) == to_sorted_rows(lines_df, "line_id")
    reasons = {reason for (reason,) in to_sorted_rows(rejected_df, "reject_reason")}
    assert reasons == {f"Lookup failed: {name} not found" for name in sales.LOOKUPS}


def test_surrogate_key_assignment_is_idempotent(spark, tidy_source, store, target):
    initial_keys = to_sorted_rows(
        sales.assign_surrogate_keys(spark, tidy_source, target)
    )
    store.run(None, sales.append_line_keys, Extracts.at(spark, tidy_source), JANUARY)
    assert to_sorted_rows(store.read(sales.LINE_KEYS)) == initial_keys
