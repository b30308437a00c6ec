"""Identity resolution: cluster customer accounts that belong to the same person or household."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import salted_lookup
from tillhouse.plans import cleaning
from tillhouse.plans.feeds import CUSTOMERS
from tillhouse.sources.scratch import materialize


def identity_clusters(records: DataFrame) -> DataFrame:
    """Return each account with its cluster ID (the smallest customer ID in the cluster) and cluster size.

    Accounts are linked if any of their records, including outdated or invalid ones, share a valid email or phone.
    Links are transitive. Accounts that share a contact are linked to the smallest ID among them rather than
    pairwise, so a contact shared by a million accounts produces only a million edges.
    """
    typed = cleaning.cast_records(records, CUSTOMERS).filter(
        F.col("customer_id").isNotNull()
    )
    contact = F.explode(
        F.array(normalize_email(F.col("email")), normalize_phone(F.col("phone")))
    )
    contacts = materialize(
        typed.select("customer_id", contact.alias("contact")).distinct()
    )
    stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("a"), F.count("*").alias("accounts")
    )
    edges = salted_lookup(
        contacts, stats.filter("accounts > 1"), ["contact"]
    ).withColumnRenamed("customer_id", "b")

    members = materialize(connected_components(edges.filter("a != b")))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered = salted_lookup(members, clusters, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        contacts.select("customer_id")
        .distinct()
        .join(clustered, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def normalize_email(email: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Return null if the value contains no @."""
    return F.when(
        email.contains("@"),
        F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase),
    )


def normalize_phone(phone: Column) -> Column:
    """Keep only ASCII digits. Return null unless there are ten and they are not a placeholder such as 0000000000."""
    digits = F.regexp_replace(phone, r"\D", "")
    return F.when(digits.rlike(r"\A(?!(\d)\1{9})\d{10}\z"), digits)
