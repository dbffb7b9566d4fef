"""Finding the customer meant by an order whose customer key is written differently.

Two keys are the same if both are the letter C in either case followed by digits of the
same number; surrounding white space and leading zeros do not matter. Each distinct key
is looked up once, so a very busy customer costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_white_space
from .joins import join_dimension


def key_digits(key: Column | str) -> Column:
    """The digits of a customer key without leading zeros; null if the text is no such key."""
    text = strip_white_space(key)
    return F.when(text.rlike(r"^[Cc][0-9]+\z"), F.regexp_replace(text, "^[Cc]0*", ""))


def reconcile_customer_keys(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order row with ``matched_customer_id`` and how it was found.

    ``match`` is ``missing``, ``exact``, ``repaired``, ``ambiguous`` (several customers share
    the key) or ``unknown``.
    """
    keys = orders.select("customer_id").where("customer_id <> ''").distinct().withColumn("_digits", key_digits("customer_id"))
    ids = customers.select(F.col("customer_id").alias("_id")).where("_id is not null").distinct()
    alike = ids.groupBy(key_digits("_id").alias("_digits")).agg(F.count(F.lit(1)).alias("_found"), F.min("_id").alias("_only")) \
        .where("_digits is not null")
    match = F.when(F.col("_id").isNotNull(), "exact").when(F.col("_found") == 1, "repaired") \
        .when(F.col("_found") > 1, "ambiguous").otherwise("unknown")
    matched = keys.join(ids, F.col("customer_id") == F.col("_id"), "left").join(alike, "_digits", "left") \
        .select("customer_id", match.alias("match"),
                F.coalesce("_id", F.when(F.col("_found") == 1, F.col("_only"))).alias("matched_customer_id"))
    return join_dimension(orders.select("order_id", "customer_id"), matched, "customer_id", "left") \
        .select("order_id", "customer_id", "matched_customer_id", F.coalesce("match", F.lit("missing")).alias("match"))
