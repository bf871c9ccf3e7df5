"""Monetary amounts, percentages and ratios. Amounts use decimal types from source to report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions import ColumnOrName, as_column

LINE_AMOUNT_TYPE = "decimal(16,2)"
TOTAL_AMOUNT_TYPE = "decimal(26,2)"


def line_revenue(
    price: ColumnOrName = "price", quantity: ColumnOrName = "quantity"
) -> Column:
    """Return price * quantity, or null if either is null. Excludes discounts, tax and shipping."""
    return (as_column(price) * as_column(quantity)).cast(LINE_AMOUNT_TYPE)


def sum_amount(amount: ColumnOrName) -> Column:
    """Sum amounts and cast to a fixed decimal type so re-aggregation does not widen it."""
    return F.sum(amount).cast(TOTAL_AMOUNT_TYPE)


def percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * count / total for integer counts, rounded half up to two decimal places."""
    scaled_count = as_column(count).cast("decimal(19,0)") * 100
    percentage = F.try_divide(scaled_count, as_column(total).cast("decimal(19,0)"))
    return F.round(percentage, 2).cast("decimal(5,2)")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a double, or null if either input is null or `denominator` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
