"""Token ids in compressed files that can be searched.

Documents lie in ascending doc_id order and are written as shards. A shard is a
wavelet matrix (Claude et al., "The wavelet matrix", 2015): the ids as bit
planes, the highest bit first, where each plane is ordered by the bits of the
planes above it. With counts of ones at regular steps, a plane answers how many
ones stand before a place and where the n-th stands. From that follow the id at
any place, how often an id occurs in a range, and where its occurrences are,
without unpacking the shard.

Files are Parquet with one row for each shard, so Spark commits, retries and
prunes them as usual.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.arrow import map_rows
from mailscope.llm.tokens import END_ID, word_tokenizer

SHARD_TOKENS = 1 << 21
# Bits between two stored counts of ones.
STEP = 512

SHARD_SCHEMA = """part int, earlier long, n_tokens long, doc_ids array<long>, doc_ends array<long>,
alphabet binary, planes array<binary>, ones array<binary>"""


class WaveletMatrix:
    """A sequence of ids over the sorted ``alphabet`` of those that occur."""

    def __init__(self, length: int, alphabet: bytes, planes: list[bytes], ones: list[bytes]):
        self.length = length
        self.alphabet = np.frombuffer(alphabet, "<u4")
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, "<u4") for o in ones]
        self.zeros = [length - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        # Ids are places in a vocabulary, so a table of its size sorts them.
        present = np.zeros(int(ids.max()) + 1, bool)
        present[ids] = True
        alphabet = np.flatnonzero(present)
        codes = (np.cumsum(present, dtype=np.uint32) - np.uint32(1))[ids]
        planes, ones = [], []
        for level in range(max(0, len(alphabet) - 1).bit_length() - 1, -1, -1):
            bits = (codes >> np.uint32(level)) & np.uint32(1) == 1
            plane = np.packbits(bits)
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), STEP // 8))
            planes.append(plane.tobytes())
            ones.append(np.concatenate(([0], np.cumsum(counts))).astype("<u4").tobytes())
            codes = np.concatenate((codes[~bits], codes[bits]))
        return cls(len(ids), alphabet.astype("<u4").tobytes(), planes, ones)

    def parts(self) -> tuple[bytes, list[bytes], list[bytes]]:
        return (
            self.alphabet.tobytes(),
            [p.tobytes() for p in self.planes],
            [o.tobytes() for o in self.ones],
        )

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        codes = np.zeros(self.length, np.uint32)
        for level in range(len(self.planes)):
            plane = self.planes[len(self.planes) - 1 - level]
            bits = np.unpackbits(plane, count=self.length).astype(bool)
            above = np.empty_like(codes)
            zeros = self.length - int(np.count_nonzero(bits))
            above[~bits] = codes[:zeros]
            above[bits] = codes[zeros:] | np.uint32(1 << level)
            codes = above
        return self.alphabet[codes]

    def _rank(self, level: int, at: int) -> int:
        """Ones before a place of a plane."""
        whole = at // STEP
        plane = self.planes[level][whole * STEP // 8 : (at + 7) // 8]
        return int(self.ones[level][whole]) + int(np.unpackbits(plane, count=at - whole * STEP).sum())

    def _select(self, level: int, bit: int, n: int) -> int:
        """The place of the n-th (from 0) one or zero of a plane."""
        before = self.ones[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * STEP - before
            before[-1] = self.zeros[level]
        step = int(np.searchsorted(before, n, side="right")) - 1
        part = np.unpackbits(self.planes[level][step * STEP // 8 : (step + 1) * STEP // 8])
        return step * STEP + int(np.flatnonzero(part == bit)[n - int(before[step])])

    def __getitem__(self, at: int) -> int:
        """The id at one place."""
        code = 0
        for level in range(len(self.planes)):
            before = self._rank(level, at)
            bit = self._rank(level, at + 1) - before
            at = self.zeros[level] + before if bit else at - before
            code = 2 * code + bit
        return int(self.alphabet[code])

    def _range(self, token: int, start: int, end: int) -> tuple[int, int, int]:
        """The token's code and the range of its occurrences below the last plane."""
        code = int(np.searchsorted(self.alphabet, token))
        if code == len(self.alphabet) or self.alphabet[code] != token:
            return 0, 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if code >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return code, start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs in a range."""
        _, first, last = self._range(token, start, self.length if end is None else end)
        return last - first

    def find(self, token: int) -> list[int]:
        """All places of an id, in order."""
        code, first, last = self._range(token, 0, self.length)
        places = []
        for at in range(first, last):
            for level in range(len(self.planes) - 1, -1, -1):
                bit = code >> (len(self.planes) - 1 - level) & 1
                at = self._select(level, bit, at - self.zeros[level] if bit else at)
            places.append(at)
        return places


def _shards(tokenizer_path: str, end_id: int):
    """Encodes the documents of a task in order and packs them into shards."""
    end = end_id.to_bytes(4, "little")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path).encode
        part, earlier = TaskContext.get().partitionId(), 0
        texts, doc_ids, ends, size = [], [], [], 0
        for batch in chain(batches, [None]):
            rows = zip(batch["doc_id"], batch["text"], strict=True) if batch else [(None, None)]
            for doc_id, text in rows:
                if batch:
                    texts.append(encode(text.as_py()) + end)
                    size += len(texts[-1]) // 4
                    doc_ids.append(doc_id.as_py())
                    ends.append(size)
                if texts and (size >= SHARD_TOKENS or not batch):
                    matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), "<u4"))
                    alphabet, planes, ones = matrix.parts()
                    row = (part, earlier, size, doc_ids, ends, alphabet, planes, ones)
                    yield pa.record_batch([pa.array([v], t) for v, t in zip(row, TYPES, strict=True)], names=NAMES)
                    texts, doc_ids, ends, size, earlier = [], [], [], 0, earlier + size

    return build


NAMES = ["part", "earlier", "n_tokens", "doc_ids", "doc_ends", "alphabet", "planes", "ones"]
TYPES = [
    *(pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())),
    *(pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary())),
]


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID
) -> None:
    """Encode all documents and write their ids in ascending doc_id order.

    Each document is followed by the end id; a null or empty text is that alone.
    Rows without a doc_id come first. Repeated rows are all written. Other
    columns are ignored; an empty table gives files without shards.
    """
    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_shards(tokenizer_path, end_id), SHARD_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document, from the files.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers with the end id.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One sum for each writing task comes to the driver, not one for each shard.
    sums = {r["part"]: r["n"] for r in shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    starts, before = [], 0
    for part in sorted(sums):
        starts.append((part, before))
        before += sums[part]
    begins = F.broadcast(spark.createDataFrame(starts, "part int, begin long"))

    def documents(begin, n_tokens, doc_ids, doc_ends, alphabet, planes, ones) -> Iterator[tuple]:
        ids = WaveletMatrix(n_tokens, alphabet, planes, ones).ids().astype("<u4").tobytes()
        first = 0
        for doc_id, last in zip(doc_ids, doc_ends, strict=True):
            yield doc_id, begin + first, ids[4 * first : 4 * last]
            first = last

    columns = ["n_tokens", "doc_ids", "doc_ends", "alphabet", "planes", "ones"]
    return map_rows(
        shards.join(begins, "part").select(F.col("begin") + F.col("earlier"), *columns),
        documents,
        "doc_id long, start long, ids binary",
    )


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, n): the documents that hold an id and how often, from the bit planes."""

    def counts(n_tokens, doc_ids, doc_ends, alphabet, planes, ones) -> Iterator[tuple]:
        matrix = WaveletMatrix(n_tokens, alphabet, planes, ones)
        if matrix.count(token):
            owners = np.searchsorted(doc_ends, matrix.find(token), side="right")
            for at, n in zip(*np.unique(owners, return_counts=True), strict=True):
                yield doc_ids[at], int(n)

    columns = ["n_tokens", "doc_ids", "doc_ends", "alphabet", "planes", "ones"]
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select(*columns)
    return map_rows(shards, counts, "doc_id long, n long")
