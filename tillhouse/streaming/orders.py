"""Streaming jobs for order records. None uses a watermark, because late-arriving orders must always be counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.times import utc_date
from tillhouse.operators.dedupe import union_by_name
from tillhouse.operators.rules import VALID
from tillhouse.plans import cleaning, gold, silver
from tillhouse.plans.feeds import ORDERS
from tillhouse.run import Run
from tillhouse.sources.scratch import cached, materialize
from tillhouse.sources.tables import Store, Table
from tillhouse.streaming.drain import run_available_now

RECORDS_TABLE = "order_records"
SALES_KEYS = ("order_date", "category")
MONITOR_KEYS = ("landing_date", "store_code")


def route_records(store: Store, records: DataFrame, run: Run) -> DataFrame:
    """Validate each record independently, append it to its outcome's table, and return the union of the three tables."""
    validated_df = cleaning.validate_rows(
        cleaning.cast_records(records, ORDERS), ORDERS
    )
    run_available_now(
        validated_df,
        store.checkpoint(RECORDS_TABLE),
        lambda batch_df, batch_id: silver.append_to_tables(
            store, RECORDS_TABLE, batch_df, run, batch_id
        ),
    )
    return silver.read_outcomes(store, RECORDS_TABLE)


def update_daily_sales(
    store: Store, records: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Incrementally update order count, quantity and revenue per day and category, and return the summary table.

    A state table tracks each deduplicated order's contribution. Each batch adds contributions from newly retained
    records and retracts those of the records they supersede, so the summary never needs a full recompute.
    """
    summary = store.table(gold.LAYER, "daily_category_sales")
    state = store.table("state", "order_contributions")

    def handle_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            _get_order_contributions(batch_df, products, customers)
        ) as incoming:
            if not state.exists():
                _apply_sales_deltas(
                    summary,
                    state,
                    incoming,
                    [_compute_signed_sales(incoming, "sale", 1)],
                    batch_id,
                )
                return
            existing = state.rows_for(incoming, ["order_id"])
            existing = existing.select(
                "order_id",
                F.col("seq").alias("held_seq"),
                F.col("sale").alias("displaced"),
            )
            upserts = incoming.join(existing, "order_id", "left").filter(
                "held_seq IS NULL OR seq < held_seq"
            )
            with cached(upserts):
                deltas = [
                    _compute_signed_sales(upserts, "sale", 1),
                    _compute_signed_sales(upserts, "displaced", -1),
                ]
                _apply_sales_deltas(
                    summary, state, upserts.select(*incoming.columns), deltas, batch_id
                )

    run_available_now(records, store.checkpoint("daily_category_sales"), handle_batch)
    return summary.read()


def update_feed_metrics(store: Store, records: DataFrame) -> DataFrame:
    """Update and return counts of total, incomplete, rule-violating and late records per store and landing date.

    The streaming state is four counters per store and date. Each batch upserts only the groups it changed.
    """
    typed_df = cleaning.cast_records(records, ORDERS).withColumn(
        "landing_date", utc_date("landed_at")
    )
    violations = [
        F.expr(cleaning.bind_rule(rule, typed_df, ORDERS).violated)
        for rule in ORDERS.rules
    ]
    counts = typed_df.groupBy(*MONITOR_KEYS).agg(
        F.count("*").alias("input_rows"),
        F.count_if(
            F.greatest(*(F.col(name).isNull() for name in ORDERS.required))
        ).alias("missing_rows"),
        F.count_if(F.greatest(*violations)).alias("violating_rows"),
        F.count_if(F.datediff("landing_date", "order_date") > 1).alias("late_rows"),
    )
    metrics_table = store.table("monitoring", "order_feed")

    def handle_batch(batch_df: DataFrame, batch_id: str) -> None:
        metrics_table.merge(materialize(batch_df), MONITOR_KEYS)

    run_available_now(counts, store.checkpoint("order_feed"), handle_batch, "update")
    return metrics_table.read()


def _get_order_contributions(
    records: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each order's first record in the batch with its `sale`, which is null if the fact table would exclude it."""
    enriched_df = gold.enrich_orders(
        cleaning.judged(records, ORDERS),
        products.select("product_id", "category"),
        customers.select("customer_id", F.lit(True).alias("is_customer")),
        "left",
        counted=cleaning.cast_records(records, ORDERS),
    )
    is_valid_sale = (
        (F.col("outcome") == VALID)
        & F.col("category").isNotNull()
        & F.col("is_customer")
    )
    sale = F.struct(*SALES_KEYS, "quantity", "unit_price")
    return enriched_df.select(
        "order_id", "seq", F.when(is_valid_sale, sale).alias("sale")
    )


def _compute_signed_sales(df: DataFrame, sale_col: str, sign: int) -> DataFrame:
    sales = df.filter(F.col(sale_col).isNotNull()).select(f"{sale_col}.*")
    return sales.select(
        *SALES_KEYS,
        F.lit(sign).alias("total_orders"),
        (sign * F.col("quantity")).alias("total_quantity"),
        (sign * money.line_amount()).alias("total_revenue"),
    )


def _aggregate_sales(df: DataFrame) -> DataFrame:
    return df.groupBy(*SALES_KEYS).agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_quantity").alias("total_quantity"),
        money.total("total_revenue").alias("total_revenue"),
    )


def _apply_sales_deltas(
    summary: Table,
    state: Table,
    upserts: DataFrame,
    deltas: list[DataFrame],
    batch_id: str,
) -> None:
    """Update the summary before the state table, so a replay still sees the state the deltas were computed against."""
    previous_totals = [summary.read()] if summary.exists() else []
    summary.replace(
        _aggregate_sales(union_by_name([*previous_totals, *deltas])).filter(
            "total_orders != 0"
        ),
        batch_id,
    )
    state.merge(upserts, ["order_id"], batch_id)
