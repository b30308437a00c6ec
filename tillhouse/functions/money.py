"""Monetary expressions. Amounts use decimal types throughout the pipeline."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(22,2)"
TOTAL_TYPE = "decimal(33,2)"


def line_amount(
    price_col: str = "unit_price", quantity_col: str = "quantity"
) -> Column:
    """Multiply quantity by price, with no discount, tax or currency conversion."""
    return (F.col(quantity_col) * F.col(price_col)).cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact decimal sum of the amounts."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide at full double precision, since dividing high-precision decimals would keep only six decimal places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
