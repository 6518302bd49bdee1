"""Finding the messages that replies quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.subjects import thread_key

MINUTE = 60
# Zones lie between 12 hours behind and 14 hours ahead of UTC, in quarters of an hour.
BEHIND, AHEAD, STEP = 12 * 60, 14 * 60, 15
# Originals of a reply lie in two neighbouring buckets of this many seconds.
BUCKET = (BEHIND + AHEAD + 1) * MINUTE


def _people(*lists: str) -> Column:
    ids = [F.transform(F.coalesce(F.col(c), F.array()), lambda a: F.lower(a["id"])) for c in lists]
    return F.array_compact(F.array_distinct(F.concat(*ids)))


def link_quoted_originals(messages: DataFrame) -> DataFrame:
    """The original of each reply that quotes one, and the true response time.

    ``messages`` has path, timestamp, from, to, cc, bcc, subject (its text), and
    sent_at and quoted_subject of the quoted block. A quoted send time names no zone,
    so it may differ from the original's minute by any zone's offset. The original
    is an earlier message from one of the reply's recipients to the reply's sender,
    with the quoted subject, at such an offset; of several, the latest, then the one
    with the smallest path. Addresses are compared in lower case.

    This is an as-of join. Offsets are multiples of 15 minutes, so the minute within
    the quarter is known and part of the key, as are the two people, the subject and
    a bucket of time as long as the range of offsets. A busy pair never meets as a whole.
    """
    at = F.unix_micros("timestamp")
    base = messages.where("timestamp IS NOT NULL AND `from` IS NOT NULL").select(
        "path",
        at.alias("at"),
        F.lower("from.id").alias("sender"),
        _people("to", "cc", "bcc").alias("people"),
        thread_key(F.col("subject")).alias("subject"),
        thread_key(F.col("quoted_subject")).alias("quoted"),
        F.unix_seconds("sent_at").alias("sent"),
    )
    originals = base.where("subject IS NOT NULL").select(
        F.col("sender").alias("writer"),
        F.explode("people").alias("reader"),
        "subject",
        F.pmod(F.floor(F.col("at") / 60_000_000), F.lit(STEP)).alias("minute"),
        F.floor(F.col("at") / (BUCKET * 1_000_000)).alias("bucket"),
        "at",
        F.struct("at", "path").alias("original"),
    )
    # The original's time lies before the reply's and before the end of the last minute
    # that an offset allows.
    until = F.least(F.col("at"), (F.col("sent") + (BEHIND + 1) * MINUTE) * 1_000_000)
    bucket = F.floor(F.col("until") / (BUCKET * 1_000_000))
    replies = (
        base.where("quoted IS NOT NULL AND sent IS NOT NULL")
        .withColumn("until", until)
        .select(
            F.explode("people").alias("writer"),
            F.col("sender").alias("reader"),
            F.col("quoted").alias("subject"),
            F.pmod(F.floor(F.col("sent") / MINUTE), F.lit(STEP)).alias("minute"),
            F.explode(F.array(bucket, bucket - 1)).alias("bucket"),
            F.col("until").alias("at"),
            F.struct("path", "at", "sent").alias("reply"),
        )
    )
    # Replies come before originals of the same instant, which are no earlier; of
    # equally late originals the smallest path comes last.
    order = [F.col("at"), F.col("reply").isNull(), F.col("original.path").desc()]
    before = Window.partitionBy("writer", "reader", "subject", "minute", "bucket").orderBy(*order)
    offset = F.col("sent") / MINUTE - F.floor(F.col("original.at") / 60_000_000)
    found = (
        originals.unionByName(replies, allowMissingColumns=True)
        .withColumn("original", F.last("original", ignorenulls=True).over(before))
        .where("reply IS NOT NULL AND original IS NOT NULL")
        .select("reply.*", "original")
        .withColumn("offset_minutes", offset.cast("int"))
        .where(F.col("offset_minutes") <= AHEAD)
    )
    latest = found.groupBy("path").agg(
        F.min(F.struct(-F.col("original.at"), "original.path", "offset_minutes", "at")).alias("best")
    )
    return latest.select(
        "path",
        F.col("best.path").alias("original_path"),
        "best.offset_minutes",
        F.floor((F.col("best.at") + F.col("best.col1")) / 1000).cast("long").alias("response_time_in_millis"),
    )
