"""Near duplicates by SimHash, with candidates found by pigeonring filtering.

A 64-bit fingerprint is cut into a ring of equal segments. If two fingerprints
differ in at most ``d`` of 64 bits, some segment starts a chain around the ring
in which the first ``l`` segments together differ in at most ``l * d / m`` bits,
for every ``l`` up to the ``m`` segments (Qin and Xiao, "Pigeonring: A Principle
for Faster Thresholded Similarity Search", VLDB 2018). Such a chain leaves some
of its first segments equal, and these serve as lookup keys. Within a key, pairs
whose chain breaks its budget are dropped before the full count of bits.

Equal fingerprints are one node, whatever the number of documents. Within a key
only enough links to connect its groups are emitted, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.llm.arrow import map_rows
from mailscope.operators.graph import component_roots, join_by_key
from mailscope.session import stored

SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
CHAIN = 5
SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64 bits; each is set if it is set in over half of the shingles' XXH64 values.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; a text without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), (ends[-last:] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 100_000):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def equal_segments(max_bits: int) -> list[tuple[int, tuple[int, ...]]]:
    """(start, equal segments) for every way a chain can keep its budgets.

    Each chain of ``CHAIN`` segments within budget leaves at least one of the
    listed sets of segments without any difference.
    """

    def viable(differing: tuple[int, ...]) -> bool:
        return all(
            sum(d < length for d in differing) <= length * max_bits // SEGMENTS
            for length in range(1, CHAIN + 1)
        )

    sets = [set(c) for n in range(CHAIN + 1) for c in combinations(range(CHAIN), n) if viable(c)]
    largest = [s for s in sets if not any(s < other for other in sets)]
    return [
        (start, tuple((start + i) % SEGMENTS for i in range(CHAIN) if i not in differing))
        for start in range(SEGMENTS)
        for differing in largest
    ]


def lookup_keys(bits: Column, max_bits: int) -> Column:
    """An array with one key for each set of segments that may be equal.

    The lowest byte of a key is the chain's first segment."""
    keys = []
    for n, (start, segments) in enumerate(equal_segments(max_bits)):
        key = F.lit(n).cast("long")
        for s in segments:
            part = F.shiftrightunsigned(bits, s * SEGMENT_BITS).bitwiseAND((1 << SEGMENT_BITS) - 1)
            key = F.shiftleft(key, SEGMENT_BITS).bitwiseOR(part)
        keys.append(F.shiftleft(key, 8).bitwiseOR(F.lit(start)))
    return F.array(*keys)


def linked(a: np.ndarray, b: np.ndarray, start: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Whether pairs keep the budgets of the chain from ``start`` and differ in few bits."""
    differing = a ^ b
    spent = np.zeros(len(differing), np.int64)
    fits = np.ones(len(differing), bool)
    for length in range(1, SEGMENTS + 1):
        segment = ((start + length - 1) % SEGMENTS * SEGMENT_BITS).astype(np.uint64)
        part = (differing >> segment) & np.uint64((1 << SEGMENT_BITS) - 1)
        spent += np.bitwise_count(part)
        fits &= spent * SEGMENTS <= length * max_bits
    return fits & (np.bitwise_count(differing) <= max_bits)


def links_of_group(group: np.ndarray, start: int, max_bits: int) -> Iterator[tuple]:
    """Links that connect whatever is connected in a group, one for each node reached."""
    rest = group
    origin = np.array([start])
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            node = front.pop()
            near = linked(np.full(len(rest), node), rest, origin, max_bits)
            if near.any():
                front.extend(rest[near])
                yield np.full(near.sum(), node), rest[near]
                rest = rest[~near]


def _links_of_keys(keys: np.ndarray, bits: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Links between fingerprints with the same key, over whole keys in order."""
    if not len(keys):
        return
    bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(bounds)
    pairs = bounds[:-1][sizes == 2]
    near = linked(bits[pairs], bits[pairs + 1], keys[pairs] & 255, max_bits)
    yield bits[pairs][near], bits[pairs + 1][near]
    for at in np.flatnonzero(sizes > 2):
        group = bits[bounds[at] : bounds[at + 1]]
        yield from links_of_group(group, int(keys[bounds[at]] & 255), max_bits)


def _links(max_bits: int):
    """Finds links in rows (key, bits) that come sorted by key."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate((keys, batch["key"].to_numpy()))
                bits = np.concatenate((bits, batch["bits"].to_numpy().view(np.uint64)))
            if not len(keys):
                continue
            # The last key may go on in the next batch.
            whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            found = list(_links_of_keys(keys[:whole], bits[:whole], max_bits))
            keys, bits = keys[whole:], bits[whole:]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
                yield pa.record_batch({"a": a, "b": b})

    return search


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document's fingerprint and the component it belongs to.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; a component is everything reachable over links. Columns:
    doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id in the component.

    Every row gives one row. Null, empty and blank texts have fingerprint zero
    and are linked like any other. Rows with a null doc_id take part; they name
    a component only if it has no other document. Other columns are ignored.
    """
    prints = stored(
        map_rows(
            documents.select("doc_id", "text"),
            lambda doc_id, text: [(doc_id, np.uint64(fingerprint(text, shingle)).astype(np.int64))],
            f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, bits long",
        ),
        "fingerprints",
    )
    nodes = stored(
        prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")),
        "fingerprint-nodes",
    )
    pairs = (
        nodes.select("bits", F.explode(lookup_keys(F.col("bits"), max_bits)).alias("key"))
        .repartition("key")
        .sortWithinPartitions("key")
        .select("key", "bits")
        .mapInArrow(_links(max_bits), "a long, b long")
    )
    named = stored(
        nodes.join(component_roots(pairs).withColumnRenamed("id", "bits"), "bits", "left").select(
            "bits", "n", "first_id", F.coalesce("component", "bits").alias("component")
        ),
        "fingerprint-roots",
    )
    first = named.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("size")
    )
    labels = stored(
        join_by_key(named.select("bits", "n", "component"), first, "component", "size", nodes.count()),
        "fingerprint-components",
    )
    return join_by_key(
        prints, labels.select("bits", "n", "component_id"), "bits", "n", prints.count()
    ).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: of each component, the smallest doc_id stays."""
    groups = near_duplicates(documents, **options)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("kept_id")
    ).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
