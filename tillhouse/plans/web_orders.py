"""Transformations for nested web shop orders."""

from pyspark.sql import DataFrame

from tillhouse.functions import money
from tillhouse.operators.flatten import explode_with_position


def order_lines(web_orders: DataFrame) -> DataFrame:
    """Drop exact duplicate orders and explode to one row per order line. Coupons do not fan out the rows."""
    lines = explode_with_position(web_orders.distinct(), "order_lines", "line_no")
    return lines.selectExpr(
        "order_id",
        "line_no",
        "customer_id",
        "placed_at",
        *(f"delivery_address_{name} AS {name}" for name in ("city", "state")),
        *(
            f"order_lines_{name} AS {name}"
            for name in ("product_id", "quantity", "unit_price")
        ),
    ).withColumn("sales_amount", money.line_amount())
