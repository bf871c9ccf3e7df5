from datetime import date, datetime

import pytest

from shelfmart.operators.quarantine import quarantine
from shelfmart.plans import status_log
from shelfmart.plans.quality import cleaning, diagnostics
from shelfmart.plans.shop import AS_OF
from shelfmart.plans.status_log import EVENT_COLUMNS
from shelfmart.sources.extracts import Extracts
from tests.comparing import to_sorted_rows
from tests.shop_data import JANUARY, write_source

NOW = datetime(2024, 3, 1)


def at(text: str) -> datetime:
    return datetime.fromisoformat(f"2024-{text}")


def write_source_with_events(source_dir, events):
    orders = [(n, date(2024, 1, 10), 1, 1, JANUARY) for n in range(1, 9)]
    history_rows = [(n, *event, JANUARY) for n, event in enumerate(events, start=1)]
    return write_source(source_dir, cust_order=orders, order_history=history_rows)


def test_first_failed_rule_determines_reject_reason(spark, tmp_path, store, target):
    cases = [
        ((1, 1, at("01-10 09:00")), None),
        (
            (1, 1, at("01-10 09:00")),
            "Duplicate row: same order_id + status_id + status_date",
        ),
        ((None, 1, at("01-10 09:00")), "NULL value in critical column"),
        ((99, 9, at("01-11 09:00")), "Orphaned: order_id not found in cust_order"),
        ((1, 9, at("01-05 09:00")), "Invalid status_id: not in order_status table"),
        (
            (1, 2, at("01-09 08:00")),
            "Temporal violation: status_date (2024-01-09 08:00:00)"
            " is before order_date (2024-01-10)",
        ),
        ((2, 2, at("03-01 00:00:01")), "Future status_date: recorded beyond today"),
        ((2, 1, at("01-10 00:00")), None),
        ((2, 3, at("03-01 00:00")), None),
    ]
    source_dir = write_source_with_events(
        tmp_path / "source", [event for event, _ in cases]
    )
    result_df = cleaning.clean_order_history(spark, source_dir, target, as_of=NOW)
    assert to_sorted_rows(
        result_df, "history_id", "reject_reason", "quarantine_date"
    ) == [
        (history_id, reason, reason and NOW)
        for history_id, (_, reason) in enumerate(cases, start=1)
    ]

    expected_backup = to_sorted_rows(Extracts.at(spark, source_dir)["order_history"])
    cleaning.clean_order_history(
        spark, write_source_with_events(tmp_path / "emptied", []), target, as_of=NOW
    )
    assert to_sorted_rows(store.read(cleaning.BACKUP)) == expected_backup


def test_lifecycle_computes_phase_durations_and_current_status(spark, tmp_path):
    cases = {
        "1@01-10T23:59 2@01-11T00:01 3@01-13 4@01-16": (1, 2, 3, 6, "Delivered"),
        "1@01-10 2@01-12 5@01-15": (2, 0, 0, 5, "Cancelled"),
        "1@01-10": (0, 0, 0, 51, "Order Received"),
        "1@01-10 2@01-11 3@01-12 4@01-14 6@01-20": (1, 1, 2, 4, "Returned"),
        "1@01-10 4@01-13": (0, 0, 0, 3, "Delivered"),
        "1@01-10 2@01-11 3@01-12 2@01-15": (5, -3, 0, 51, "Delivery In Progress"),
        "1@01-10 4@01-09 5@04-01": (0, 0, 0, 51, "Order Received"),
        "2@01-11": None,
    }
    events = [
        (order_id, int(event_spec[0]), at(event_spec[2:]))
        for order_id, history in enumerate(cases, start=1)
        for event_spec in history.split()
    ]
    extracts = Extracts.at(spark, write_source_with_events(tmp_path, events))
    lifecycle_df = status_log.lifecycle(
        extracts["order_history"], extracts["cust_order"], NOW
    )
    columns = ["order_id", *status_log.PHASES, "total_order_days", "current_status"]
    assert to_sorted_rows(lifecycle_df, *columns) == [
        (order_id, *expected)
        for order_id, expected in enumerate(cases.values(), start=1)
        if expected
    ]


@pytest.fixture
def hostile_log(spark, hostile_source):
    extracts = Extracts.at(spark, hostile_source)
    return extracts["order_history"].select(*EVENT_COLUMNS), extracts["cust_order"]


def test_filter_clean_events_matches_quarantine_rules(hostile_log):
    events_df, orders_df = hostile_log
    rules = status_log.cleaning_rules(AS_OF)
    expected_df, _ = quarantine(
        status_log.with_cleaning_columns(events_df, orders_df), rules, AS_OF
    )
    filtered_df = status_log.filter_clean_events(events_df, orders_df, AS_OF)
    assert to_sorted_rows(filtered_df, *EVENT_COLUMNS) == to_sorted_rows(
        expected_df, *EVENT_COLUMNS
    )

    _, rejected_df = quarantine(
        status_log.with_cleaning_columns(filtered_df, orders_df), rules, AS_OF
    )
    assert rejected_df.isEmpty()


def test_released_events_are_logged_once(
    spark, hostile_source, hostile_log, store, target
):
    audit_df = cleaning.release_quarantined_events(spark, hostile_source, target)
    assert not audit_df.where("released_on IS NOT NULL").isEmpty()
    valid_df = status_log.filter_valid_events(*hostile_log, AS_OF)
    assert to_sorted_rows(store.read(cleaning.CLEAN_LOG)) == to_sorted_rows(valid_df)


def test_diagnostic_reports_are_sorted_descending(spark, hostile_source):
    days = [
        row.days_stuck
        for row in diagnostics.stuck_orders(spark, hostile_source).collect()
    ]
    counts = [
        row[1]
        for row in diagnostics.status_distribution(spark, hostile_source).collect()
    ]
    assert len(set(days)) > 1 and days == sorted(days, reverse=True)
    assert counts == sorted(counts, reverse=True)
