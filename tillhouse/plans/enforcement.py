"""Enforce additional quality rules on existing silver tables and propagate the changes to gold."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import column
from tillhouse.operators.changes import DELETED, filter_by_batch_keys
from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.operators.rules import ALL_RULES, REJECTED, RULE_ID, filter_by_outcome
from tillhouse.plans import audit, cleaning, gold, incremental, silver
from tillhouse.plans.control import Configuration
from tillhouse.plans.feeds import SALES_FEEDS, Feed
from tillhouse.run import Run, in_parallel
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Store


def enforce_all_rules(store: Store, run: Run) -> DataFrame:
    """Move silver orders, products and customers that violate a configured rule to reject tables, and update gold.

    A rejected record is not replaced by a duplicate, and a record is kept if a rule evaluates to null. Inapplicable
    rules are logged in `audit/skipped_rules`. Returns each sale removed from the fact table, with the lowest
    violated rule id for each of its order, product and customer.
    """
    configuration = Configuration.stored(store)
    feeds = [configuration.feed(feed.name, ALL_RULES) for feed in SALES_FEEDS]
    in_parallel(store.spark, lambda feed: _reject_invalid_rows(store, feed, run), feeds)
    audit.log_skipped_rules(
        store, run, configuration, {feed.name: feed for feed in feeds}
    )
    removed_df = (
        incremental.merge_fact(store).filter("new IS NULL").select("order_id", "old.*")
    )
    gold.refresh_from_fact(store)

    def add_rule_id(sales_df: DataFrame, feed: Feed) -> DataFrame:
        (key,) = feed.keys
        rejected_df = store.read("reject", feed.name).select(
            key, F.col(RULE_ID).alias(key.replace("_id", "_rule_id"))
        )
        return lookup(sales_df, rejected_df, [key], "left")

    rule_columns = "order_rule_id", "product_rule_id", "customer_rule_id"
    return reduce(add_rule_id, SALES_FEEDS, removed_df).select(
        "order_id", "order_date", "sales_amount", *rule_columns
    )


def _reject_invalid_rows(store: Store, feed: Feed, run: Run) -> None:
    """Move silver rows that violate a rule to the reject table.

    Validation reads bronze because some rules need the raw text. Silver is written last, so this is safe to retry.
    """
    silver_table = store.table("silver", feed.name)
    reject_table = store.table("reject", feed.name)
    validated_df = silver.add_audit_columns(
        _validate_keys_with_violations(store.read("bronze", feed.name), feed), run
    )
    join_keys = [*feed.keys, *cleaning.arrival_order_columns(validated_df.columns)]
    rejected_df = materialize(filter_by_outcome(validated_df, REJECTED))
    to_move_df = materialize(
        null_safe_join(
            rejected_df,
            silver_table.rows_for(rejected_df, feed.keys),
            join_keys,
            "left_semi",
        )
    )
    incremental.note_pending(store, feed, to_move_df)
    reject_table.merge(to_move_df, feed.keys)
    silver_table.merge(
        to_move_df.select(*feed.keys, F.lit(True).alias(DELETED)), feed.keys
    )


def _validate_keys_with_violations(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate and validate only the keys with at least one rejected record, to avoid shuffling the rest."""
    typed_df = cleaning.cast_records(raw_df, feed)
    # Use a generator because a filter would be pushed down below the casts and re-evaluate them for every rule.
    key_if_rejected = F.inline(
        F.when(F.col("outcome") == REJECTED, F.array(F.struct(*map(column, feed.keys))))
    )
    rejected_keys_df = materialize(
        cleaning.validate_rows(typed_df, feed).select(key_if_rejected).distinct()
    )
    return cleaning.validate_rows(
        cleaning.deduplicate_typed(
            filter_by_batch_keys(typed_df, rejected_keys_df, feed.keys), feed
        ),
        feed,
    )
