"""Exact duplicates, and an extendible-hash index of all different texts on shared files.

Equal texts are found by grouping on the whole text, and documents meet their
group in a join on the text's SHA-256; neither looks anything up in the index.
The index holds one entry for each different text. Entries lie in buckets named
by the leading bits of a text's hash; a bucket with too many entries is split by
one more bit, which doubles the directory there. Buckets are therefore ranges
of the hash, and each writing task owns some of these ranges. Different texts
with one hash form a chain: Spark compares the whole texts, byte by byte, when
it groups them, so a shared hash alone never makes two texts equal.

Copies are counted before anything is shuffled, so a text that fills a third of
the corpus reaches its owner as one row for each scanning task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.operators.graph import join_by_key
from mailscope.session import stored

# Leading hash bits that the directory can tell apart: at most 65,536 slots.
DIRECTORY_BITS = 16

# Any run of white space other than a single space.
BLANKS = r"(?:[\x09-\x0D]|\x20(?=[\x20\x09-\x0D]))[\x20\x09-\x0D]*"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def split_directory(entries: DataFrame, bucket_size: int) -> DataFrame:
    """(slot, depth): how many leading bits name the bucket of each directory slot.

    A bucket is split until it holds at most ``bucket_size`` entries or all
    directory bits are used.
    """
    slots = entries.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    paths = slots.select(
        "slot", "n", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)"))
    held = Window.partitionBy("depth", "prefix")
    return (
        paths.withColumn("held", F.sum("n").over(held))
        .where((F.col("held") <= bucket_size) | (F.col("depth") == DIRECTORY_BITS))
        .groupBy("slot")
        .agg(F.min("depth").alias("depth"))
    )


def build_index(documents: DataFrame, bucket_size: int = 1 << 20, hash_bits: int = 64) -> DataFrame:
    """The index of all different texts, as a table on shared files.

    Columns: bucket (its leading bits as text), hash, link (place in the hash's
    chain, from 1), text_sha256, keep_id (smallest doc_id; null if all are) and
    group_size. ``hash_bits`` below 64 makes chains longer.
    """
    text = normalised(F.col("text"))
    entries = stored(
        documents.select("doc_id", text.alias("text"))
        .withColumn("hash", F.shiftrightunsigned(F.xxhash64("text"), 64 - hash_bits))
        .groupBy("hash", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(
            F.shiftrightunsigned(F.shiftleft("hash", 64 - hash_bits), 64 - DIRECTORY_BITS)
            .cast("int")
            .alias("slot"),
            "hash",
            F.sha2("text", 256).alias("text_sha256"),
            "keep_id",
            "group_size",
        ),
        "text-entries",
    )
    directory = split_directory(entries, bucket_size)
    chain = Window.partitionBy("slot", "hash").orderBy("text_sha256")
    bucket = F.expr(f"substring(lpad(bin(slot), {DIRECTORY_BITS}, '0'), 1, depth)")
    return stored(
        entries.join(F.broadcast(directory), "slot")
        .withColumn("bucket", bucket)
        .repartitionByRange("slot")
        .withColumn("link", F.row_number().over(chain))
        .select("bucket", "hash", "link", "text_sha256", "keep_id", "group_size"),
        "text-index",
    )


def find_copies(documents: DataFrame, **options) -> DataFrame:
    """For every document, the copy that stays among those with an equal text.

    Texts are equal when they are identical after each run of ASCII white space
    is replaced by one space; a null text counts as empty. Columns: doc_id,
    keep_id (smallest doc_id of the group), group_size, kept, text_sha256.

    Every row gives one row. Rows with a null doc_id are counted and never
    stay, unless the whole group has none. Repeated rows share their doc_id and
    stay together. Other columns are ignored; an empty table gives an empty one.
    """
    digests = stored(
        documents.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")),
        "text-digests",
    )
    index = build_index(documents, **options).select("text_sha256", "keep_id", "group_size")
    return join_by_key(digests, index, "text_sha256", "group_size", digests.count()).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


# The same result in DuckDB.
EXACT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS h
    FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER g AS kept, h AS text_sha256
FROM t WINDOW g AS (PARTITION BY h)
"""
