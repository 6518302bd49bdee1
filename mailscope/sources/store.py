"""The message store: loading, de-duplicating and writing parsed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.timestamps import parse_iso_instant
from mailscope.schema import HEADER_FIELDS, STORED_MESSAGE


def _as_instant(col: Column, zone: str) -> Column:
    return parse_iso_instant(col, zone)


def load_message_store(store: DataFrame, zone: str = "UTC") -> DataFrame:
    """Stored messages in the shape every report reads.

    ``header.timestamp`` and ``body.sent_at`` become instants (ISO 8601 text
    with ``Z``, ``+hh:mm`` or ``+hhmm``; text without an offset is read in
    ``zone``; anything else, such as a date without a time, is null). Repeated
    Message-IDs are kept. A null recipient list is read as empty by every
    operator. Inputs whose instants are already timestamps pass through.
    """
    ts = F.col("header.timestamp")
    if dict(store.select("header.timestamp").dtypes)["timestamp"] == "string":
        ts = _as_instant(ts, zone)
    sent = F.col("body.sent_at")
    if dict(store.select("body.sent_at").dtypes)["sent_at"] == "string":
        sent = _as_instant(sent, zone)
    # The parsed instants are computed in their own projection, and the structs
    # are then rebuilt from plain field references only. That keeps the rebuilt
    # structs cheap, so the optimizer folds them into each report and the scan
    # reads only the nested columns the report uses.
    parsed = store.select("path", "header", "body", ts.alias("_ts"), sent.alias("_sent"))
    header = F.struct(
        *[
            (F.col("_ts") if name == "timestamp" else F.col(f"header.{name}")).alias(name)
            for name in HEADER_FIELDS
        ]
    )
    body = F.struct(F.col("body.text").alias("text"), F.col("_sent").alias("sent_at"))
    return parsed.select("path", header.alias("header"), body.alias("body"))


def read_messages(
    spark: SparkSession, path: str, fmt: str = "parquet", zone: str = "UTC"
) -> DataFrame:
    """Read a message store written by :func:`write_messages` (or any table of
    the stored schema) and load it with :func:`load_message_store`."""
    reader = spark.read.schema(STORED_MESSAGE)
    raw = reader.json(path) if fmt == "json" else reader.parquet(path)
    return load_message_store(raw, zone)


def _iso_text(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def to_stored(messages: DataFrame) -> DataFrame:
    """Messages with their instants rendered as ISO 8601 text (other columns
    are kept)."""
    header = F.col("header").withField("timestamp", _iso_text(F.col("header.timestamp")))
    body = F.col("body").withField("sent_at", _iso_text(F.col("body.sent_at")))
    return messages.withColumns({"header": header, "body": body})


def write_messages(
    messages: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by_month: bool = False,
) -> None:
    """Write a new store at ``path``, one record per message; an existing one is an error.

    Instants are written as ISO 8601 text with their offset. ``fmt`` is
    ``parquet`` (columnar, for large archives) or ``json`` (JSON Lines). With
    ``partition_by_month`` the store is split into ``month=yyyy-MM`` folders so
    that readers filtering on time prune whole folders.
    """
    out = to_stored(messages.select("path", "header", "body"))
    writer_df = out
    if partition_by_month:
        writer_df = out.withColumn("month", F.substring("header.timestamp", 1, 7))
    writer = writer_df.write
    if partition_by_month:
        writer = writer.partitionBy("month")
    if fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One message per non-null Message-ID.

    Among copies of an id, the one with the earliest timestamp wins (null
    timestamps last), then the smallest path. Messages without an id are kept
    as they are. Project to the needed columns before calling: the copies are
    shuffled by id, so narrower rows mean a smaller shuffle.
    """
    cols = messages.columns
    has_id = messages.where(F.col("header.id").isNotNull())
    no_id = messages.where(F.col("header.id").isNull())
    order_key = F.struct(
        F.col("header.timestamp").isNull().alias("ts_missing"),
        F.col("header.timestamp").alias("ts"),
        F.col("path").alias("path"),
    )
    best = has_id.groupBy(F.col("header.id").alias("_id")).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("_m")
    )
    kept = best.select(*[F.col(f"_m.{c}").alias(c) for c in cols])
    return kept.unionByName(no_id)


def first_usable_copies(messages: DataFrame, *columns: Column) -> DataFrame:
    """(id, timestamp, path, sender, then ``columns``) of messages with an id, a
    sender and a time, one row for each id.

    Of several copies the earliest counts, then the one with the smallest path.
    """
    usable = messages.select(
        F.col("header.id").alias("id"),
        F.col("header.timestamp").alias("timestamp"),
        "path",
        F.col("header.from.id").alias("sender"),
        *columns,
    ).where("id IS NOT NULL AND sender IS NOT NULL AND timestamp IS NOT NULL")
    copy = F.struct(*[c for c in usable.columns if c != "id"])
    return usable.groupBy("id").agg(F.min(copy).alias("first")).select("id", "first.*")
