"""Per-person views: activity profiles, leaders and two-way connections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.timestamps import local_date
from mailscope.operators.deliveries import distinct_ids, is_direct_raw, address_list


def all_recipient_ids():
    """Distinct non-null ids over to, cc and bcc together."""
    return distinct_ids(F.concat(address_list("to"), address_list("cc"), address_list("bcc")))


def direct_and_broadcast_leaders(messages: DataFrame) -> DataFrame:
    """The person or people who received the most direct messages, and who
    sent the most broadcast messages (all ties).

    A message is direct with exactly one distinct recipient of any type and
    broadcast with two or more. Both roles are counted in one aggregation; the
    per-role maximum is a table of at most two rows, joined back by broadcast.
    """
    rc = all_recipient_ids()
    sender = F.col("header.from.id")
    per_message = messages.select(
        F.when(F.size(rc) == 1, F.lit("direct_receiver"))
        .when(F.size(rc) >= 2, F.lit("broadcast_sender"))
        .alias("role"),
        F.when(F.size(rc) == 1, F.get(rc, 0)).otherwise(sender).alias("person"),
    ).where(F.col("role").isNotNull() & F.col("person").isNotNull())
    counts = per_message.groupBy("role", "person").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("role").agg(F.max("n").alias("n"))
    # `top` has one row per role, so its size is bounded by the two roles.
    return counts.join(F.broadcast(top), ["role", "n"]).select("role", "person", "n")


def reciprocal_connections(deliveries: DataFrame) -> DataFrame:
    """Pairs of people who each sent mail to the other, with the number of
    distinct messages each way (``person_a`` < ``person_b``)."""
    pairs = (
        deliveries.where(
            F.col("sender").isNotNull()
            & F.col("receiver").isNotNull()
            & (F.col("sender") != F.col("receiver"))
            & F.col("id").isNotNull()
        )
        .select("sender", "receiver", "id")
        .distinct()
    )
    a = F.least("sender", "receiver")
    b = F.greatest("sender", "receiver")
    return (
        pairs.groupBy(a.alias("person_a"), b.alias("person_b"))
        .agg(
            F.count_if(F.col("sender") < F.col("receiver")).alias("a_to_b"),
            F.count_if(F.col("sender") > F.col("receiver")).alias("b_to_a"),
        )
        .where((F.col("a_to_b") >= 1) & (F.col("b_to_a") >= 1))
    )


def person_activity(
    messages: DataFrame, deliveries: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """A profile of every address seen as a sender or a receiver.

    sent: messages from it; received: distinct (id, receiver) receipts, a
    null id counting as one value; direct_received: deliveries to it with
    ``is_direct``; broadcast_sent: its messages that are not direct by raw
    lists; first_date / last_date: dates in ``zone`` of its earliest and
    latest sent message or delivery. One union and one aggregation by address.
    """
    sent = messages.select(
        F.col("header.from.id").alias("address"),
        F.lit(1).alias("sent"),
        (~is_direct_raw()).cast("int").alias("broadcast"),
        F.lit(0).alias("direct"),
        F.lit(None).cast("string").alias("receipt_id"),
        F.lit(0).alias("null_receipt"),
        F.col("header.timestamp").alias("ts"),
    )
    got = deliveries.select(
        F.col("receiver").alias("address"),
        F.lit(0).alias("sent"),
        F.lit(0).alias("broadcast"),
        F.col("is_direct").cast("int").alias("direct"),
        F.col("id").alias("receipt_id"),
        F.col("id").isNull().cast("int").alias("null_receipt"),
        F.col("tstamp").alias("ts"),
    )
    rows = sent.unionByName(got).where(F.col("address").isNotNull())
    return rows.groupBy("address").agg(
        F.sum("sent").cast("bigint").alias("sent"),
        (F.count_distinct("receipt_id") + F.max("null_receipt")).cast("bigint").alias("received"),
        F.sum("direct").cast("bigint").alias("direct_received"),
        F.sum("broadcast").cast("bigint").alias("broadcast_sent"),
        local_date(F.min("ts"), zone).alias("first_date"),
        local_date(F.max("ts"), zone).alias("last_date"),
    )
