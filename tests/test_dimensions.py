from datetime import date, datetime

import pytest

from shelfmart.operators.calendar import (
    build_date_dimension,
    days_between,
    days_covering,
)
from shelfmart.operators.dimensions import (
    Scd2Config,
    get_new_members,
    merge_scd2,
    merge_scd1,
)
from shelfmart.sources.tables import Table
from tests.comparing import to_sorted_rows

VERSIONS = Table(
    "versions",
    {
        "sk": "bigint",
        "id": "int",
        "city": "string",
        "name": "string",
        "status": "int",
        "start_date": "date",
        "end_date": "timestamp_ntz",
    },
)


@pytest.fixture
def stored(spark):
    return spark.sql(
        "VALUES (1L, 5, 'old', NULL), (2L, 6, 'gone', 'x') AS t(sk, id, name, origin)"
    )


@pytest.fixture
def delivery(spark):
    return spark.sql(
        "VALUES (5, NULL, 'later'), (4, 'new', 'y') AS t(id, name, origin)"
    )


def test_insert_only_ignores_changes(stored, delivery):
    assert to_sorted_rows(get_new_members(stored, delivery, ["id"], "sk", after=2)) == [
        (3, 4, "new", "y")
    ]


def test_scd1_preserves_keys_untracked_columns_and_absent_members(stored, delivery):
    merged_once = merge_scd1(stored, delivery, ["id"], "sk", ["name"])
    merged_twice = merge_scd1(merged_once, delivery, ["id"], "sk", ["name"])
    assert to_sorted_rows(merged_once) == [
        (1, 5, None, None),
        (2, 6, "gone", "x"),
        (3, 4, "new", "y"),
    ]
    assert to_sorted_rows(merged_twice) == to_sorted_rows(merged_once)


def load_daily_snapshots(spark, config, snapshots):
    """Merge daily January snapshots of member 1 and return its SCD2 versions as compact rows."""
    versions = VERSIONS.empty(spark)
    for day, values in enumerate(snapshots, start=1):
        snapshot_df = spark.sql(f"VALUES (1, {values}) AS t(id, city, name, status)")
        versions = merge_scd2(versions, snapshot_df, config, datetime(2024, 1, day))
    select_exprs = ["sk", "city", "name", "status", "day(start_date)", "day(end_date)"]
    return to_sorted_rows(versions.selectExpr(*select_exprs))


def test_type2_change_adds_version_and_type1_change_overwrites_history(spark):
    config = Scd2Config(("id",), "sk", ("city",), ("name",), active="status = 1")
    snapshots = [
        "'Oslo', 'A', 1",
        "'Oslo', 'A', 2",
        "'Bergen', 'A', 1",
        "'Oslo', 'B', 1",
    ]
    assert load_daily_snapshots(spark, config, snapshots) == [
        (1, "Oslo", "B", 1, 1, 3),
        (2, "Bergen", "B", 1, 3, 4),
        (3, "Oslo", "B", 1, 4, None),
    ]


def test_inactive_member_has_one_closed_version_until_reactivated(spark):
    config = Scd2Config(("id",), "sk", ("city",), ("name",), active="status = 1")
    snapshots = [
        "'Oslo', 'A', 2",
        "'Oslo', 'A', NULL",
        "'Oslo', 'A', 1",
        "'Oslo', 'A', 1",
    ]
    assert load_daily_snapshots(spark, config, snapshots) == [
        (1, "Oslo", "A", 2, 1, 1),
        (2, "Oslo", "A", 1, 3, None),
    ]


def test_type2_change_takes_precedence_without_history_overwrite(spark):
    config = Scd2Config(
        ("id",),
        "sk",
        ("city",),
        ("name",),
        overwrite_history=False,
        on_close={"status": 2},
    )
    snapshots = ["'Oslo', 'A', 1", "'Oslo', 'B', 1", "'Bodo', 'C', 1", "'Bodo', 'D', 1"]
    assert load_daily_snapshots(spark, config, snapshots) == [
        (1, "Oslo", "B", 2, 1, 3),
        (2, "Bodo", "D", 1, 3, None),
    ]


def test_date_dimension_flags_holidays_and_includes_sentinel(spark):
    holidays = spark.sql(
        "VALUES (DATE '2024-03-31', 'Easter'), (DATE '2024-03-31', 'Easter')"
        " AS t(calendar_date, holiday_name)"
    )
    dim_date = build_date_dimension(
        days_between(spark, date(2024, 3, 30), date(2024, 3, 31)), holidays
    )
    columns = "date_sk day_name day_suffix week_of_month is_weekend is_holiday holiday_name".split()
    assert to_sorted_rows(dim_date, *columns) == [
        (19000101, "Monday", "1st", 1, False, False, None),
        (20240330, "Saturday", "30th", 5, True, False, None),
        (20240331, "Sunday", "31st", 6, True, True, "Easter"),
    ]


@pytest.mark.parametrize(
    "day, days", [("DATE '1900-06-01'", 365), ("cast(NULL AS date)", 1)]
)
def test_sentinel_date_appears_exactly_once(spark, day, days):
    assert days_covering(spark.sql(f"SELECT {day} AS day"), "day").count() == days
