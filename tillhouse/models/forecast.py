"""Revenue forecast per category using least squares with day-of-week intercepts and a linear trend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

# Require two observations per weekday to separate the trend from day-of-week effects.
MIN_HISTORY_DAYS = 14


def category_forecast(fact: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast daily revenue per category for `horizon_days` after the last sale, with the in-sample RMSE.

    The history spans the first to the last sale across all categories, with days without sales filled with 0. The
    fit has a closed form: the slope comes from regressing revenue on day after centring both within each weekday.
    All categories are fitted together using window functions over one row per day.
    """
    daily_revenue = materialize(
        fact.groupBy("category", "order_date").agg(
            F.sum("sales_amount").cast("double").alias("sold")
        )
    )
    first_date, last_date = (
        daily_revenue.select(agg_func("order_date")).scalar()
        for agg_func in (F.min, F.max)
    )
    date_spine = (
        daily_revenue.select("category")
        .distinct()
        .withColumns({"first": first_date, "last": last_date})
        .filter(F.datediff("last", "first") + 1 >= MIN_HISTORY_DAYS)
        .withColumn(
            "order_date",
            F.explode(F.sequence("first", F.date_add("last", horizon_days))),
        )
    )
    is_historical = F.col("order_date") <= F.col("last")
    day_index = F.datediff("order_date", "first")
    revenue = F.when(is_historical, F.coalesce("sold", F.lit(0.0)))

    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", F.dayofweek("order_date"))
    offset, level = F.col("offset"), F.col("level")
    slope = F.sum(offset * (revenue - level)).over(category_window) / F.sum(
        F.when(is_historical, offset * offset)
    ).over(category_window)
    return (
        date_spine.join(daily_revenue, ["category", "order_date"], "left")
        .withColumns(
            {
                "level": F.avg(revenue).over(weekday_window),
                "offset": day_index
                - F.avg(F.when(is_historical, day_index)).over(weekday_window),
            }
        )
        .withColumn("forecast_revenue", level + slope * offset)
        .withColumn(
            "fit_rmse",
            F.sqrt(
                F.avg((revenue - F.col("forecast_revenue")) ** 2).over(category_window)
            ),
        )
        .filter(~is_historical)
        .select(
            "category",
            F.col("order_date").alias("forecast_date"),
            "forecast_revenue",
            "fit_rmse",
        )
    )
