"""Removing lines that several documents share, through a sharded perfect hash.

Lines are known by two 64-bit hashes. Those found in more than one document go
into an index: shards by the first hash, each with a minimal perfect hash that
gives every line of the shard its own place in a few compact arrays: fingerprint
(the second hash), count of documents and smallest doc_id. A probe computes its
place, compares the fingerprint and reads the answer; no line is ever joined
with another line.

A shard's arrays have a bounded size and travel to the tasks that hold the
probes for this shard. Busy shards are copied to several tasks, so a line that
stands in a third of all documents does not fill one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.llm.arrow import map_rows
from mailscope.session import stored

BLANKS = b" \t\n\x0b\x0c\r"
SHARD_LINES = 1 << 18
NO_ID = (1 << 63) - 1


class PerfectHash:
    """Places 0 to n - 1 for n different 64-bit keys, at about 4 bits a key; equal keys are an error.

    Keys are thrown into a bit array; those alone in their slot keep it, the
    others go on to a smaller array with another hash (Limasset et al., "Fast
    and scalable minimal perfect hashing for massive key sets", SEA 2017).
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.sums = []
        before = 0
        for level in levels:
            bits = np.unpackbits(level)
            self.sums.append((before + np.cumsum(bits, dtype=np.int64) - 1, bits))
            before += int(bits.sum())
        self.size = before

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(29)
        return mixed % np.uint64(size)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("equal keys can't have places of their own")
        levels = []
        while len(keys):
            size = (len(keys) * 2 + 7) // 8 * 8
            slots = cls._slots(keys, len(levels), size).astype(np.int64)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone))
            keys = keys[~alone[slots]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; -1 or any place for keys that were not in the set."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (ranks, bits) in enumerate(self.sums):
            slots = self._slots(keys[open_], level, len(bits)).astype(np.int64)
            hit = bits[slots] == 1
            found[open_[hit]] = ranks[slots[hit]]
            open_ = open_[~hit]
        return found


def line_hashes(text: str | None, min_chars: int) -> list[tuple[int, int] | None]:
    """Two hashes for each line's key; None for a line too short to be dropped.

    A key is the line without white space at both ends, A-Z lower-cased.
    """
    found: list[tuple[int, int] | None] = []
    for line in (text or "").encode().split(b"\n"):
        key = line.strip(BLANKS).lower()
        if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
            found.append(None)
        else:
            both = xxhash.xxh3_128_intdigest(key)
            found.append((_signed(both >> 64), _signed(both & 0xFFFFFFFFFFFFFFFF)))
    return found


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _build_shard(lines: pa.Table) -> pa.Table:
    """One row with a shard's perfect hash and its arrays.

    Of different lines with the same first hash, one has the place; the others
    follow at the end of the arrays, where a probe that missed looks for them.
    """
    keys, first = np.unique(lines["place_hash"].to_numpy().view(np.uint64), return_index=True)
    placed = PerfectHash.build(keys)
    others = np.setdiff1d(np.arange(lines.num_rows), first)
    shared = placed.places(lines["place_hash"].to_numpy()[others].view(np.uint64)).astype("<i8")
    order = np.concatenate((first[np.argsort(placed.places(keys))], others))
    column = lambda name: lines[name].to_numpy()[order].astype("<i8").tobytes()
    return pa.table(
        {
            "shard": lines["shard"][:1],
            "levels": pa.array([[x.tobytes() for x in placed.levels]], pa.list_(pa.binary())),
            "prints": pa.array([column("print_hash")], pa.binary()),
            "counts": pa.array([column("n_documents")], pa.binary()),
            "owners": pa.array([column("owner")], pa.binary()),
            "shared": pa.array([shared.tobytes()], pa.binary()),
        }
    )


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers probes; each shard's arrays come before the probes for it."""
    shard, index = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        arrays = np.flatnonzero(batch["levels"].is_valid().to_numpy(zero_copy_only=False))
        bounds = np.unique(np.concatenate(([0], arrays, np.flatnonzero(np.diff(shards)) + 1, [len(shards)])))
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if batch["levels"][begin].is_valid:
                levels = [np.frombuffer(x, np.uint8) for x in batch["levels"][begin].as_py()]
                read = lambda name: np.frombuffer(batch[name][begin].as_py(), "<i8")
                shard, index = int(shards[begin]), (PerfectHash(levels), read("prints"), read("owners"), read("shared"))
                begin += 1
            if begin == end or shard != shards[begin]:
                continue
            part = batch.slice(begin, end - begin)
            placed, prints, owners, shared = index
            prints_asked = part["print_hash"].to_numpy()
            places = placed.places(part["place_hash"].to_numpy().view(np.uint64))
            for at, place in enumerate(shared, placed.size):
                places[(places == place) & (prints_asked == prints[at])] = at
            known = (places >= 0) & (prints[places] == prints_asked)
            dropped = known & (owners[places] != part["owner"].to_numpy())
            if dropped.any():
                yield pa.record_batch(
                    {"owner": part["owner"].filter(pa.array(dropped)), "print_hash": prints_asked[dropped]}
                )


def line_index(lines: DataFrame) -> tuple[DataFrame, int]:
    """The index over all lines that stand in two or more documents, and its number of shards."""
    shared = stored(
        lines.groupBy("place_hash", "print_hash")
        .agg(
            F.min("owner").alias("owner"),
            F.max("owner").alias("last"),
            F.count(F.lit(1)).alias("n_documents"),
        )
        .where("owner != last")
        .drop("last"),
        "shared-lines",
    )
    shards = 1 + shared.count() // SHARD_LINES
    index = stored(
        shared.withColumn("shard", F.pmod("place_hash", F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(
            _build_shard,
            "shard long, levels array<binary>, prints binary, counts binary, owners binary, shared binary",
        ),
        "line-index",
    )
    return index, shards


def drop_shared_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """The documents without the lines that an earlier document already has.

    Lines end at ``\\n``. Two lines are equal if they are the same without white
    space at both ends and with A-Z lower-cased. Lines of at least ``min_chars``
    characters that stand in two or more documents stay only in the one with the
    smallest doc_id, there as often as they occur; all other lines stay.

    Columns: row (a struct with all columns of ``documents``), kept (the text of
    the lines that stay), n_lines (before dropping) and n_dropped. Every row
    gives one row. A null or empty text is one empty line. Rows that share a
    doc_id count as one document, as do all rows without one, which come last.
    """
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    lines = stored(
        map_rows(
            documents.select(owner, "text"),
            lambda doc, text: [(*h, doc) for h in set(line_hashes(text, min_chars)) if h],
            "place_hash long, print_hash long, owner long",
        ),
        "line-hashes",
    )
    index, shards = line_index(lines)
    probes = lines.withColumn("shard", F.pmod("place_hash", F.lit(shards)))
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = lines.count()
    # Shards with more than a task's share of the probes; there are no more than tasks.
    share = F.floor(F.count(F.lit(1)) * tasks / max(1, total)).cast("int")
    busy = F.broadcast(probes.groupBy("shard").agg(share.alias("more")).where("more > 0"))
    more = F.coalesce("more", F.lit(0))
    met = (
        index.drop("counts")
        .join(busy, "shard", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), more)))
        .unionByName(
            probes.join(busy, "shard", "left").withColumn("copy", F.pmod(F.hash("owner"), more + 1)),
            allowMissingColumns=True,
        )
        .drop("more")
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("levels").isNull())
    )
    dropped = (
        met.mapInArrow(_probe, "owner long, print_hash long")
        .groupBy("owner")
        .agg(F.collect_set("print_hash").alias("prints"))
    )
    return (
        documents.select(owner.alias("owner"), F.struct("*").alias("row"))
        .join(dropped, "owner", "left")
        .withColumn("cut", _cut(min_chars)(F.col("row.text"), F.col("prints")))
        .select("row", "cut.kept", "cut.n_lines", "cut.n_dropped")
    )


def _cut(min_chars: int):
    """Drops the lines of a text whose fingerprint is listed.

    Marked as nondeterministic, so that a later filter on its result does not
    make Spark run it a second time, with workers of its own.
    """

    @F.arrow_udf("kept string, n_lines long, n_dropped long")
    def cut(texts: pa.Array, prints: pa.Array) -> pa.Array:
        rows = []
        for text, listed in zip(texts, prints, strict=True):
            text, listed = text.as_py() or "", set(listed.as_py() or ())
            lines = text.split("\n")
            if listed:
                hashes = line_hashes(text, min_chars)
                kept = [x for x, h in zip(lines, hashes, strict=True) if not (h and h[1] in listed)]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            else:
                rows.append((text, len(lines), 0))
        kept, n_lines, n_dropped = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            names=["kept", "n_lines", "n_dropped"],
        )

    return cut.asNondeterministic()


# The same result in DuckDB.
SHARED_LINES_SQL = r"""
WITH l AS (
    SELECT doc_id, i, line,
           translate(trim(line, E' \t\n\x0b\x0c\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), E'\n')) AS line,
                 generate_subscripts(string_split(coalesce(text, ''), E'\n'), 1) AS i
          FROM documents)
), k AS (
    SELECT key, min(doc_id) AS first FROM l WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) > 1
)
SELECT l.doc_id, count(*) AS n_lines, count(*) FILTER (k.first != l.doc_id) AS n_dropped,
       sha256(coalesce(string_agg(l.line, E'\n' ORDER BY i)
                       FILTER (k.first IS NULL OR k.first = l.doc_id), '')) AS kept_sha256
FROM l LEFT JOIN k ON l.key = k.key GROUP BY l.doc_id
"""
