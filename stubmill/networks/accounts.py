"""Identity resolution: link accounts that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    posexplode,
    regexp_replace,
    translate,
    trim,
)

from stubmill.functions.amounts import or_zero, total, sum_or_zero
from stubmill.operators.graphs import connected_components
from stubmill.operators.joins import lookup
from stubmill.operators.scratch import materialize, materialize_for_size_stats
from stubmill.sources import Sources


def build_account_edges(users: DataFrame) -> DataFrame:
    """Link each account to the lowest account id that shares its normalized email or phone digits.

    Only A to Z are lowercased, so the result is locale-independent. Linking to the lowest id rather than
    to every other account avoids a quadratic number of edges when many accounts share a contact.
    """
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    phone = regexp_replace("phone", "[^0-9]", "")
    exploded = users.select(
        "user_id", posexplode(array(email, phone)).alias("kind", "contact")
    )
    contacts = exploded.filter(col("contact") != "")
    groups = contacts.groupBy("kind", "contact").agg(
        F.min("user_id").alias("first_id"), count("*").alias("accounts")
    )
    shared_contacts = materialize_for_size_stats(
        groups.filter("accounts > 1").drop("accounts")
    )
    return lookup(contacts, shared_contacts, ["kind", "contact"], "inner").select(
        "user_id", "first_id"
    )


def resolve_identities(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Map each account to a person (the lowest id in its connected component), with their account count and spend."""
    components = connected_components(
        build_account_edges(users), "user_id", "first_id"
    ).toDF("user_id", "first_id")
    spend = sales.groupBy(col("buyer_id").alias("user_id")).agg(
        total("price_paid").alias("spent")
    )
    accounts = materialize(
        users.join(components, "user_id", "left")
        .join(spend, "user_id", "left")
        .selectExpr("user_id", "coalesce(first_id, user_id) AS person_id", "spent")
    )
    person_totals = accounts.groupBy("person_id").agg(
        count("*").alias("accounts"), sum_or_zero("spent").alias("joint")
    )
    return lookup(
        accounts,
        materialize_for_size_stats(person_totals.filter("accounts > 1")),
        "person_id",
    ).select(
        "user_id",
        "person_id",
        expr("coalesce(accounts, 1) AS accounts"),
        or_zero(coalesce("joint", "spent")).alias("person_spent"),
    )


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or phone, directly or transitively, and total each person's spend."""
    sources = Sources(spark, data_dir)
    return resolve_identities(sources.users, sources.sales)
