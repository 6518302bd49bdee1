"""The mail archive as an import for a chat service.

People who mail each other get a direct chat, larger groups a channel, and
everyone who only ever received blind copies of a message watches it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.subjects import thread_key
from mailscope.operators.deliveries import address_list, distinct_ids
from mailscope.session import stored
from mailscope.sources.store import first_usable_copies

HOUR_MICROS = 3_600_000_000


def chat_messages(messages: DataFrame) -> DataFrame:
    """One chat message for each usable Message-ID, placed in its conversation.

    A conversation is all messages with the same ``members`` (sender, to and cc),
    in order of time, then id; ``position`` counts from 1. ``thread_id`` is the
    conversation's first message with the same subject, prefixes aside, or the
    message itself if it has no subject. ``watchers`` got blind copies only.

    Texts are shuffled to choose among copies and to join the result; the rest
    works on ids. Positions are counted within each hour and then moved by the
    earlier hours' totals, so no task sorts a whole busy conversation.
    """
    named = F.concat(F.array("header.from"), address_list("to"), address_list("cc"))
    posts = stored(
        first_usable_copies(
            messages,
            F.array_sort(distinct_ids(named)).alias("members"),
            distinct_ids(address_list("bcc")).alias("blind"),
            thread_key(F.col("header.subject.text")).alias("thread_key"),
            F.col("body.text").alias("text"),
        ),
        "chat-posts",
    )
    # JSON keeps lists apart whatever their ids contain.
    conversation = F.sha2(F.to_json("members"), 256).alias("conversation")
    hour = F.floor(F.unix_micros("timestamp") / F.lit(HOUR_MICROS)).alias("hour")
    places = posts.select("id", "timestamp", "thread_key", conversation, hour)
    in_hour = Window.partitionBy("conversation", "hour").orderBy("timestamp", "id")
    earlier = Window.partitionBy("conversation").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hours = (
        places.groupBy("conversation", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("conversation", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    threads = (
        places.where("thread_key IS NOT NULL")
        .groupBy("conversation", "thread_key")
        .agg(F.min(F.struct("timestamp", "id"))["id"].alias("thread_id"))
    )
    placed = (
        places.withColumn("place", F.row_number().over(in_hour))
        .join(hours, ["conversation", "hour"])
        .join(threads, ["conversation", "thread_key"], "left")
        .select("id", (F.col("before") + F.col("place")).alias("position"), "thread_id")
    )
    return posts.join(placed, "id").select(
        "id",
        F.when(F.size("members") <= 2, "direct").otherwise("channel").alias("kind"),
        "members",
        F.array_sort(F.array_except("blind", "members")).alias("watchers"),
        "position",
        F.coalesce("thread_id", "id").alias("thread_id"),
        "sender",
        "timestamp",
        "text",
    )


def unusable_messages(messages: DataFrame) -> DataFrame:
    """Messages that no chat can take, unchanged, with the ``reasons``."""
    missing = {
        "missing_id": "header.id",
        "missing_sender": "header.from.id",
        "missing_timestamp": "header.timestamp",
    }
    reasons = F.array_compact(
        F.array(*[F.when(F.col(field).isNull(), reason) for reason, field in missing.items()])
    )
    return messages.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def write_chat_import(messages: DataFrame, path: str) -> None:
    """Write the chat import under ``path``, a new folder: ``messages``, and in
    ``unusable`` what was set aside."""
    chat_messages(messages).write.parquet(f"{path}/messages")
    unusable_messages(messages).write.parquet(f"{path}/unusable")
