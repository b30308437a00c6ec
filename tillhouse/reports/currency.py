"""Exchange rate parsing and revenue conversion to the quoted currencies.

All windows run over daily rows for a currency pair, so partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import convert, money
from tillhouse.operators.dedupe import union_by_name
from tillhouse.plans.feeds import CURRENCIES

RATE_TYPE = "decimal(18,6)"
SALES_CURRENCY = "USD"


def valid_quotes(rates_df: DataFrame) -> DataFrame:
    """Unpivot silver rates to one row per currency pair and day, keeping only positive rates."""
    return _unpivot_quotes(rates_df).filter(F.col("rate") > 0)


def daily_rates(rates_df: DataFrame) -> DataFrame:
    """Forward-fill each currency pair's daily rate from its first quote to the last date in the feed."""
    max_date = _unpivot_quotes(rates_df).select(F.max("quoted_on")).scalar()
    next_quote_date = F.lead("quoted_on").over(
        Window.partitionBy("base_currency", "currency").orderBy("quoted_on")
    )
    intervals_df = valid_quotes(rates_df).withColumn(
        "through", F.coalesce(F.date_sub(next_quote_date, 1), max_date)
    )
    rate_date = F.explode(F.sequence("quoted_on", "through")).alias("rate_date")
    return intervals_df.select(
        "base_currency", "currency", rate_date, "rate", "quoted_on"
    )


def revenue_in_currencies(daily_sales_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Convert daily revenue using the latest quote on or before each day. Revenue is null before the first quote.

    The as-of join is implemented with a union and a window to avoid a range join.
    """
    quotes_df = valid_quotes(rates_df).filter(F.col("base_currency") == SALES_CURRENCY)
    timeline_df = union_by_name(
        [
            quotes_df.selectExpr(
                "quoted_on AS order_date",
                "currency",
                "struct(rate, quoted_on) AS quote",
            ),
            daily_sales_df.select(
                "order_date",
                F.explode(F.lit(list(CURRENCIES))).alias("currency"),
                F.col("total_revenue").alias("revenue_usd"),
            ),
        ]
    )
    latest_quote = F.last("quote", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("order_date")
    )
    enriched_df = timeline_df.withColumn("quote", latest_quote).filter(
        F.col("revenue_usd").isNotNull()
    )
    # The full product exceeds 38 digits of precision, so Spark would reduce its scale. Multiply whole dollars
    # and cents separately to keep both exact; only the fractional part needs the extra scale.
    cents = (F.col("revenue_usd") % 1).cast("decimal(2,2)")
    converted_dollars = (F.col("revenue_usd") - cents).cast("decimal(31,0)") * F.col(
        "quote.rate"
    )
    fraction = (converted_dollars % 1).cast("decimal(6,6)")
    revenue = (converted_dollars - fraction).cast(money.TOTAL_TYPE) + F.round(
        fraction + cents * F.col("quote.rate"), 2
    )
    return enriched_df.select(
        "order_date",
        "currency",
        "revenue_usd",
        "quote.*",
        revenue.cast(money.TOTAL_TYPE).alias("revenue"),
    )


def _unpivot_quotes(rates_df: DataFrame) -> DataFrame:
    wide_df = rates_df.select(
        "base_currency",
        F.expr(convert.to_iso_date("rate_date")).alias("quoted_on"),
        *(F.col(f"rates_{code.lower()}").alias(code) for code in CURRENCIES),
    ).dropna(subset=["base_currency", "quoted_on"])
    quotes_df = wide_df.unpivot(
        ["base_currency", "quoted_on"], list(CURRENCIES), "currency", "rate"
    )
    return quotes_df.withColumn("rate", F.expr(convert.to_decimal("rate", RATE_TYPE)))
