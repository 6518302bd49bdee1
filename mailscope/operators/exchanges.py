"""Back-and-forth between two people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailscope.operators.deliveries import address_list, distinct_ids
from mailscope.sources.store import first_usable_copies


def pair_exchanges(messages: DataFrame, gap_seconds: int = 86400) -> DataFrame:
    """Mail between every two people, split where both fall silent.

    A pause longer than ``gap_seconds`` ends an exchange. Only exchanges in which
    both wrote are returned: person_a (the smaller id), person_b, started_at,
    ended_at, n_messages and n_turns (changes of sender). A message to several
    people belongs to several pairs; mail to oneself belongs to none.
    """
    lists = F.concat(*[address_list(n) for n in ("to", "cc", "bcc")])
    pairs = (
        first_usable_copies(messages, distinct_ids(lists).alias("people"))
        .withColumn("other", F.explode("people"))
        .where("sender != other")
        .select(
            F.least("sender", "other").alias("person_a"),
            F.greatest("sender", "other").alias("person_b"),
            "sender",
            "timestamp",
            "id",
        )
    )
    in_order = Window.partitionBy("person_a", "person_b").orderBy("timestamp", "id")
    pause = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(in_order))
    marked = pairs.select(
        "*",
        (F.coalesce(pause, F.lit(0)) > gap_seconds * 1_000_000).cast("int").alias("starts"),
        (F.lag("sender").over(in_order) != F.col("sender")).alias("turn"),
    )
    numbered = marked.withColumn("exchange", F.sum("starts").over(in_order))
    return (
        numbered.groupBy("person_a", "person_b", "exchange")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count(F.lit(1)).alias("n_messages"),
            # The first message of an exchange answers none in it.
            F.count_if((F.col("starts") == 0) & F.col("turn")).alias("n_turns"),
        )
        .where("n_turns > 0")
        .drop("exchange")
    )
