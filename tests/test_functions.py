from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfmart.functions import amounts, dates, text
from shelfmart.functions.dates import timestamp_literal


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_day_diff_counts_calendar_days(evaluate):
    start = timestamp_literal(datetime(2024, 1, 10, 23, 59))
    end = timestamp_literal(datetime(2024, 1, 11, 0, 1))
    assert evaluate(dates.day_diff(start, end), dates.day_diff(end, start)) == [1, -1]


def test_null_dates_map_to_sentinel(evaluate):
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    leap_day = timestamp_literal(datetime(2024, 2, 29, 23))
    keys = evaluate(dates.date_key(leap_day), dates.date_key(null_timestamp))
    assert keys == [20240229, 19000101]
    assert evaluate(dates.date_or_sentinel(null_timestamp)) == [date(1900, 1, 1)]


def test_timestamp_in_dst_gap_is_not_shifted(evaluate):
    gap_timestamp = timestamp_literal(datetime(2024, 3, 10, 2, 30, 5, 900000))
    epoch_seconds = (
        datetime(2024, 3, 10, 2, 30, 5) - datetime(1970, 1, 1)
    ).total_seconds()
    assert evaluate(dates.format_timestamp(gap_timestamp)) == ["2024-03-10 02:30:05"]
    assert evaluate(dates.to_epoch_seconds(gap_timestamp)) == [epoch_seconds]


def test_line_revenue_is_exact_for_max_quantity_and_propagates_null(evaluate):
    price = F.lit(Decimal("999.99"))
    max_quantity = F.lit(2**31 - 1)
    null_quantity = F.lit(None).cast("int")
    revenues = evaluate(
        amounts.line_revenue(price, max_quantity),
        amounts.line_revenue(price, null_quantity),
    )
    assert revenues == [Decimal("999.99") * (2**31 - 1), None]


def test_percent_rounds_half_up_and_handles_zero_denominator(evaluate):
    cases = [(1, 800), (1, 3), (10**15, 8 * 10**17), (0, 0)]
    percentages = evaluate(*[amounts.percent(F.lit(a), F.lit(b)) for a, b in cases])
    assert percentages == [Decimal("0.13"), Decimal("33.33"), Decimal("0.13"), None]


def test_normalization_affects_only_ascii_letters_and_spaces(evaluate):
    normalized = [
        text.ascii_lower(text.trim_to_null(F.lit(value))) for value in (" ÉA\t ", "  ")
    ]
    assert evaluate(*normalized) == ["Éa\t", None]
