"""Checks on the message store and on the file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.timestamps import parse_iso_instant
from mailscope.schema import ADDRESS_LIST


def duplicate_message_ids(messages: DataFrame) -> DataFrame:
    """Message-IDs stored under more than one path, and how far the copies'
    instants disagree (distinct instants, earliest and latest)."""
    ts = F.col("header.timestamp")
    return (
        messages.where(F.col("header.id").isNotNull())
        .groupBy(F.col("header.id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct(ts).alias("n_instants"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )
        .where(F.col("n_copies") >= 2)
    )


def store_validation(store: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row counting stored messages that break the store's expectations.

    Reads the store as written (instants as text). The per-row checks and the
    repeated-id check share one aggregation by id followed by a global sum, so
    the store is scanned once and shuffled once, by id, after map-side
    combining.
    """
    h = "header."
    ts = F.col(h + "timestamp")
    if dict(store.select(h + "timestamp").dtypes)["timestamp"] == "string":
        ts = parse_iso_instant(ts, zone)
    lists = [F.col(h + n) for n in ("to", "cc", "bcc")]
    sender = F.col(h + "from.id")
    all_ids = F.concat(*[F.coalesce(lst, F.array().cast(ADDRESS_LIST)) for lst in lists])
    flags = store.select(
        F.col(h + "id").alias("id"),
        F.col(h + "id").isNull().cast("int").alias("null_id"),
        ts.isNull().cast("int").alias("bad_timestamp"),
        sender.isNull().cast("int").alias("null_sender"),
        (F.size(all_ids) == 0).cast("int").alias("no_recipients"),
        F.greatest(*[lst.isNull() for lst in lists]).cast("int").alias("null_lists"),
        F.col(h + "subject").isNull().cast("int").alias("null_subject"),
        F.coalesce(F.exists(all_ids, lambda a: a["id"] == sender), F.lit(False))
        .cast("int")
        .alias("self_mail"),
    )
    names = ["null_id", "bad_timestamp", "null_sender", "no_recipients", "null_lists",
             "null_subject", "self_mail"]
    per_id = flags.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(n).alias(n) for n in names]
    )
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names[:6]],
        F.coalesce(
            F.sum(F.when(F.col("id").isNotNull() & (F.col("rows") >= 2), F.col("rows"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("repeated_id"),
        F.coalesce(F.sum("self_mail"), F.lit(0)).cast("bigint").alias("self_mail"),
    )
