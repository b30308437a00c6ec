"""Data quality: stricter validation checks and reports on feed issues."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.rules import Rule
from tillhouse.plans import cleaning, control, silver
from tillhouse.plans.feeds import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    RETAIL_FEEDS,
    SALES_FEEDS,
    Feed,
    Field,
)
from tillhouse.queries.inputs import Inputs
from tillhouse.reports import estimates, feed_quality, order_fates
from tillhouse.run import Run
from tillhouse.sources.tables import Store

PHONE_RULE = Rule("phone", "valid_phone")
ORDER_RANGES = (
    Rule("quantity", "range", "1..10"),
    Rule("unit_price", "range", "100..50000"),
)
ORDER_DATES = Feed(
    "order_dates",
    fields=(
        Field("order_id", "bigint"),
        Field("raw_date", None, source="order_date"),
        Field("order_date", "date"),
    ),
    rules=(
        Rule("order_date", "valid_date"),
        Rule("order_date", "date_format", "YYYY-MM-DD"),
    ),
)


def rule_valid_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate customers with the email rule, then the phone rule (ten ASCII digits), and return each outcome."""
    feed = CUSTOMERS.with_rules(*CUSTOMERS.rules, PHONE_RULE)
    store = Store.scratch(spark)
    silver.rebuild(store, feed, Inputs(spark, data_dir).records(feed), Run())
    validated = store.read("silver", feed.name).unionByName(
        store.read("reject", feed.name)
    )
    return validated.select(
        "seq", "customer_id", "phone", "is_rejected", "reject_reason"
    )


def rule_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine silver orders whose quantity or price is outside `ORDER_RANGES`."""
    validated = cleaning.validate_rows(
        Inputs(spark, data_dir).silver(ORDERS), ORDERS.with_rules(*ORDER_RANGES)
    )
    rejected = silver.replace_reject_table(
        Store.scratch(spark), ORDERS.name, validated, Run()
    )
    return rejected.select("order_id", "quantity", "unit_price", "reject_reason")


def rule_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine order records whose date is invalid or not formatted as YYYY-MM-DD."""
    validated = cleaning.judged(Inputs(spark, data_dir).records(ORDERS), ORDER_DATES)
    rejected = silver.replace_reject_table(
        Store.scratch(spark), ORDER_DATES.name, validated.distinct(), Run()
    )
    return rejected.select("seq", "order_id", "raw_date", "reject_reason")


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each configured rule independently on the raw feeds, and flag inapplicable rules."""
    inputs = Inputs(spark, data_dir)
    rules = control.collect_entries(inputs.table("quality_rules"), "quality_rules")
    return feed_quality.rule_violation_counts(inputs.sales_records(), rules)


def registry_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feeds against the schema registry for unregistered or missing columns and nonconforming values."""
    inputs = Inputs(spark, data_dir)
    registry = control.collect_entries(
        inputs.table("schema_registry"), "schema_registry"
    )
    return feed_quality.registry_conformance(inputs.sales_records(), registry)


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that become null when cast, so that they can be fixed upstream."""
    return feed_quality.cast_failures(Inputs(spark, data_dir).sales_records())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys in the feeds, distinguishing exact duplicates from conflicting records."""
    return feed_quality.duplicate_keys(Inputs(spark, data_dir).sales_records())


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, lengths and distinct values of every raw column, to help choose types and rules."""
    return feed_quality.column_profile(Inputs(spark, data_dir).sales_records())


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or unusually sized nightly deliveries, which a successful load status does not reveal."""
    inputs = Inputs(spark, data_dir)
    return feed_quality.delivery_anomalies(
        {name: inputs.table(f"raw_{name}") for name in RETAIL_FEEDS}
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hot customer and product keys in the order feed: all with at least 1% of rows, none below 0.5%."""
    orders = cleaning.cast_records(Inputs(spark, data_dir).records(ORDERS), ORDERS)
    return estimates.estimate_hot_keys(orders, ["customer_id", "product_id"])


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid orders excluded from the fact table by a missing product or customer, and their value."""
    inputs = Inputs(spark, data_dir)
    return order_fates.orphan_orders(
        inputs.silver(ORDERS), inputs.judged(PRODUCTS), inputs.judged(CUSTOMERS)
    )


def recoverable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders to reload because deduplication kept an invalid first record over a valid later one."""
    return order_fates.recoverable_orders(Inputs(spark, data_dir).records(ORDERS))


def order_funnel_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each store's raw order rows from ingestion through to the fact table."""
    inputs = Inputs(spark, data_dir)
    return order_fates.funnel_by_store(
        inputs.records(ORDERS), inputs.silver(PRODUCTS), inputs.silver(CUSTOMERS)
    )


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every fact row back to its raw order, product and customer records."""
    return order_fates.fact_lineage(*map(Inputs(spark, data_dir).silver, SALES_FEEDS))


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of valid orders, which indicates when a day's revenue can be considered complete."""
    return order_fates.late_arrivals(Inputs(spark, data_dir).silver(ORDERS))
