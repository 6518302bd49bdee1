"""Phrases whose words stand together far more often than apart.

Phrases are counted by dynamic itemset counting (Brin et al., "Dynamic itemset
counting and implication rules for market basket data", SIGMOD 1997). The corpus
lies in shards that are scanned in turn, again and again. All lengths are counted
side by side: a phrase joins in as soon as both phrases that it has without its
first and without its last word have reached the threshold, and leaves after one
full cycle, when it has met every shard once.

Which phrases have reached the threshold, and since which scan, is kept in a table
of fixed size with a slot for each of their hashes. It goes to every task. Phrases
that share a slot share its earliest scan, so some are counted without need, but
each one that is counted meets every shard exactly once, and its count is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.session import scratch_folder, stored

BLANKS = b" \t"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LOWER = bytes(range(256)).lower()
KINDS = bytes(1 if b in BLANKS else 2 if b in PIECE_ENDS else 0 for b in range(256))

# Bytes of text that a task looks at together.
BUFFER_BYTES = 1 << 23

# A phrase's hash, first scan and number of words share one number, 48, 8 and 8 bits.
COUNTS = "lang string, phrase string, mark long, n long"
COUNT_NAMES = ["lang", "phrase", "mark", "n"]

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_stream(data: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word as a place in the dictionary of different words, that dictionary,
    and the number of the piece that the word stands in."""
    kinds = np.frombuffer(b" " + data.translate(KINDS) + b" ", np.uint8)
    inside = kinds == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    breaks = np.flatnonzero(kinds[1:] == 2)
    pieces = np.searchsorted(breaks, starts).astype(np.int32)
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    letters = data.translate(LOWER, BLANKS + PIECE_ENDS)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    words = pa.Array.from_buffers(pa.string(), len(starts), buffers).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, pieces


def word_hashes(dictionary: pa.Array, lang: str) -> np.ndarray:
    """A 64-bit hash for each word of a language: a polynomial in its bytes, mixed."""
    _, ends, letters = dictionary.buffers()
    offsets = np.frombuffer(ends, np.int32, len(dictionary) + 1)
    lengths = np.diff(offsets)
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    powers = np.cumprod(np.full(int(lengths.max()), MIX))
    terms = np.frombuffer(letters, np.uint8, offsets[-1]).astype(np.uint64) * powers[place]
    return _mixed(np.add.reduceat(terms, offsets[:-1]) ^ np.uint64(xxhash.xxh3_64_intdigest(lang)))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * MIX
    return hashes ^ hashes >> np.uint64(29)


def _slots(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - size.bit_length())).astype(np.int64)


def count_phrases(
    lang: str, data: bytes, reached: np.ndarray, step: int, shards: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of a text that take part in this scan.

    ``reached`` holds for each slot the first scan of the phrases that build on
    those in it, or 0. A row without words counts all words.
    """
    codes, dictionary, pieces = word_stream(data)
    if not len(codes):
        return
    word_hash = word_hashes(dictionary, lang)

    def batch(places: np.ndarray, n: np.ndarray, words: int, hashes, begins) -> pa.RecordBatch:
        parts = [dictionary.take(pa.array(codes[places + j])) for j in range(words)]
        phrase = pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""])
        mark = hashes >> np.uint64(16) << np.uint64(16) | begins.astype(np.uint64) << np.uint64(8) | np.uint64(words)
        columns = [pa.repeat(lang, len(n)), phrase, pa.array(mark.view(np.int64)), pa.array(n.astype(np.int64))]
        return pa.record_batch(columns, names=COUNT_NAMES)

    hashes = word_hash[codes]
    if step < shards:
        none = np.zeros(1, np.uint64)
        yield batch(none, np.array([len(codes)]), 0, none, none)
        place = np.empty(len(dictionary), np.int64)
        place[codes] = np.arange(len(codes))
        yield batch(place, np.bincount(codes), 1, word_hash, np.zeros(len(place)))
    begins = reached[_slots(word_hash, len(reached))][codes]
    for words in range(2, max_words + 1):
        if len(codes) < words or not begins.any():
            return
        whole = pieces[words - 1 :] == pieces[: 1 - words]
        both = whole & (begins[:-1] > 0) & (begins[1:] > 0)
        begins = np.where(both, np.maximum(begins[:-1], begins[1:]), 0)
        hashes = _mixed(hashes[:-1]) + word_hash[codes[words - 1 :]]
        places = np.flatnonzero(both & (begins <= step) & (step < begins.astype(np.int32) + shards))
        if len(places):
            ids = codes[places].astype(np.int64)
            for j in range(1, words):
                pairs = pa.array(ids << 32 | codes[places + j])
                ids = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
            n = np.bincount(ids)
            place = np.empty(len(n), np.int64)
            place[ids] = places
            yield batch(place, n, words, hashes[place], begins[place])
        # Phrases one word longer build on those of this length, and start no earlier.
        open_ = np.flatnonzero(both)
        since = reached[_slots(hashes[open_], len(reached))]
        begins[open_] = np.where(since > 0, np.maximum(since, begins[open_]), 0)


def _scan(reached, step: int, shards: int, max_words: int):
    """A task's part of one scan; reads its texts in buffers of one language each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0

        def counts() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                yield from count_phrases(lang, b"\n".join(texts), reached.value, step, shards, max_words)
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                held[lang.as_py()].append(text.as_buffer().to_pybytes())
                size += len(held[lang.as_py()][-1])
                if size >= BUFFER_BYTES:
                    yield from counts()
                    size = 0
        yield from counts()

    return scan


def frequent_phrases(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    shards: int = 2,
    slot_bits: int = 24,
) -> DataFrame:
    """(lang, words, phrase, n) of all phrases of up to ``max_words`` words that
    occur ``min_count`` times or more in texts of their language.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and
    pieces into words at spaces and tabs. Phrases don't cross pieces, and
    overlapping occurrences all count. A row with no words and an empty phrase
    counts the language's words. A null lang is ``und``, a null text is empty.

    The table of slots takes ``2 ** slot_bits`` bytes on the driver and in each
    worker, whatever the corpus. More phrases than slots cost more counting, and
    change no result.
    """
    spark = documents.sparkSession
    path = scratch_folder(spark, "phrase-shards")
    (
        documents.select(
            F.coalesce("lang", F.lit("und")).alias("lang"),
            F.coalesce("text", F.lit("")).alias("text"),
            (F.monotonically_increasing_id() % shards).alias("shard"),
        )
        .write.partitionBy("shard")
        .option("compression", "zstd")
        .parquet(path)
    )
    texts = spark.read.schema("lang string, text string, shard int").parquet(path)
    reached = np.zeros(1 << slot_bits, np.uint8)
    words = F.col("mark").bitwiseAND(255)
    running, finished, latest, step = None, [], 0, 0
    while step < latest + shards:
        table = spark.sparkContext.broadcast(reached)
        rows = (
            texts.where(F.col("shard") == step % shards)
            .select("lang", "text")
            .mapInArrow(_scan(table, step, shards, max_words), COUNTS)
        )
        counts = (
            (rows.unionByName(running) if running else rows)
            .groupBy("lang", "phrase")
            .agg(F.max("mark").alias("mark"), F.sum("n").alias("n"))
        )
        frequent = (F.col("n") >= min_count) | (words == 0)
        leaves = F.shiftright("mark", 8).bitwiseAND(255) + shards == step + 1
        counts = stored(counts.where(frequent | ~leaves), f"phrases-{step}")
        finished.append(counts.where(leaves))
        running = counts.where(~leaves)
        slots = (
            counts.where(frequent & words.between(1, max_words - 1))
            .select(F.shiftrightunsigned("mark", 64 - slot_bits).cast("int").alias("slot"))
            .distinct()
            .toArrow()["slot"]
            .to_numpy()
        )
        new = slots[reached[slots] == 0]
        step += 1
        if len(new):
            reached[new] = latest = step
        table.destroy()
    whole = finished[0]
    for part in finished[1:]:
        whole = whole.unionByName(part)
    return whole.select("lang", words.cast("int").alias("words"), "phrase", "n")


def _part(start: Column | int, length: Column | int) -> Column:
    """Words of the phrase from a place (from 1), joined again."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(phrases: DataFrame) -> DataFrame:
    """Scores of all phrases of two or more words, from the result of ``frequent_phrases``.

    Columns: lang, phrase, a (occurrences), l and r (occurrences of the two parts at
    the weakest cut, the earliest of equals), n (words of the language) and score:
    two million times a, divided by l + r and rounded down. Phrases that mostly
    (80%) stand inside one longer phrase are left out.
    """
    longer = phrases.where("words >= 2").withColumnRenamed("n", "a")
    known = phrases.select("lang", "phrase", "n")
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    left = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Decimals, as the products can pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = (
        cuts.withColumn("first", _part(F.lit(1), F.col("cut")))
        .withColumn("rest", _part(F.col("cut") + 1, F.col("words") - F.col("cut")))
        .join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    )
    inside = (
        longer.where("words >= 3")
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
        .withColumn("from", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
        .select("lang", _part(F.col("from"), F.col("size")).alias("phrase"), F.col("a").alias("around"))
        .groupBy("lang", "phrase")
        .agg(F.max("around").alias("around"))
    )
    totals = phrases.where("words = 0").select("lang", F.col("n"))
    return (
        weakest.join(inside, ["lang", "phrase"], "left")
        .where("around IS NULL OR 100 * around < 80 * a")
        .join(totals, "lang")
        .select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
    )


def top_collocations(scored: DataFrame, limit: int = 2000) -> DataFrame:
    """The first ``limit`` phrases of each language by score, then occurrences, then
    phrase, with their rank from 1. Ranked in parts first, so a language with most
    phrases doesn't fill one task."""
    order = "ORDER BY score DESC, a DESC, phrase"
    parts = scored.selectExpr(
        "*", f"row_number() OVER (PARTITION BY lang, pmod(hash(phrase), 64) {order}) AS place"
    ).where(F.col("place") <= limit)
    ranked = parts.selectExpr("*", f"CAST(row_number() OVER (PARTITION BY lang {order}) AS LONG) AS rank")
    return ranked.where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
