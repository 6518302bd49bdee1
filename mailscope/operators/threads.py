"""Conversation threads keyed by normalised subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.subjects import thread_key
from mailscope.operators.deliveries import address_list
from mailscope.operators.graph import connected_components
from mailscope.operators.responses import matched_responses_all, narrowed
from mailscope.sources.store import dedupe_messages


def _keyed(messages: DataFrame) -> DataFrame:
    return messages.withColumn("thread_key", thread_key(F.col("header.subject.text"))).where(
        F.col("thread_key").isNotNull()
    )


def thread_exchanges(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` threads with the most distinct Message-IDs, counting
    originals, replies and forwards together."""
    return (
        _keyed(messages)
        .groupBy("thread_key")
        .agg(F.count_distinct("header.id").alias("n"))
        .orderBy(F.desc("n"), F.asc("thread_key"))
        .limit(k)
    )


def thread_summary(messages: DataFrame) -> DataFrame:
    """Every thread: messages, replies, forwards, participants and time span.

    Participants are counted from an exploded (thread, person) table rather
    than by collecting sets per thread, so a huge thread never has to fit in
    one task's memory.
    """
    keyed = _keyed(messages)
    main = keyed.groupBy("thread_key").agg(
        F.count_distinct("header.id").alias("n_messages"),
        F.count_if(F.col("header.subject.is_reply")).alias("n_replies"),
        F.count_if(F.col("header.subject.is_forward")).alias("n_forwards"),
        F.min("header.timestamp").alias("first_ts"),
        F.max("header.timestamp").alias("last_ts"),
    )
    people = F.concat(
        F.array(F.col("header.from.id")),
        F.transform(
            F.concat(address_list("to"), address_list("cc"), address_list("bcc")),
            lambda a: a["id"],
        ),
    )
    parts = (
        keyed.select("thread_key", F.explode(people).alias("person"))
        .groupBy("thread_key")
        .agg(F.count_distinct("person").alias("n_participants"))
    )
    return main.join(parts, "thread_key", "left").select(
        "thread_key",
        "n_messages",
        "n_replies",
        "n_forwards",
        F.coalesce("n_participants", F.lit(0)).cast("bigint").alias("n_participants"),
        "first_ts",
        "last_ts",
    )


def thread_reconstruction(messages: DataFrame) -> DataFrame:
    """A thread id for every message, following response links transitively.

    Links are the (original, response) pairs of
    :func:`~mailscope.operators.responses.matched_responses_all`; threads are
    their connected components, labelled by the smallest Message-ID. A message
    without links is its own thread.
    """
    ids = messages.select(F.col("header.id").alias("id")).where(F.col("id").isNotNull())
    links = matched_responses_all(messages).select(
        F.col("original_id").alias("a"), F.col("response_id").alias("b")
    )
    return connected_components(ids, links).select(
        "id", F.col("component").alias("thread_id"), F.col("component_size").alias("thread_size")
    )


def thread_participants(messages: DataFrame, threads: DataFrame) -> DataFrame:
    """Per reconstructed thread of two or more messages and per person: how
    many of the thread's messages the person sent and received.

    ``threads`` is the output of :func:`thread_reconstruction`. Messages are
    taken one per Message-ID (as in the reconstruction); a person is counted
    once per message as a receiver, whichever lists name them.
    """
    m = dedupe_messages(narrowed(messages).drop("subject")).select(
        F.col("header.id").alias("id"), "sender", "rcpts"
    )
    joined = m.join(threads.where(F.col("thread_size") >= 2), "id")
    roles = joined.select(
        "thread_id",
        F.explode(
            F.concat(
                F.array(F.struct(F.col("sender").alias("person"), F.lit(1).alias("sent"),
                                 F.lit(0).alias("received"))),
                F.transform(
                    "rcpts",
                    lambda p: F.named_struct(
                        F.lit("person"), p, F.lit("sent"), F.lit(0), F.lit("received"), F.lit(1)
                    ),
                ),
            )
        ).alias("r"),
    ).select("thread_id", "r.*")
    return (
        roles.where(F.col("person").isNotNull())
        .groupBy("thread_id", "person")
        .agg(
            F.sum("sent").cast("bigint").alias("sent"),
            F.sum("received").cast("bigint").alias("received"),
        )
    )
