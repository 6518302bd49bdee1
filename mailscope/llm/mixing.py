"""Mixing sources to target weights with a splitting tree.

Every source is cut into blocks of documents, dealt by a hash. The mix takes
whole blocks, some of them several times, until each source has its target. How
many blocks of each source an output shard gets is decided by a tree: each node
splits its counts between its two halves as a random draw without replacement
would (a multivariate hypergeometric draw), so all shards have the mix's
proportions, the counts are exact, and no shard needs to know of the others. The
shards then take the next blocks of each source's permuted list, and each shard
orders its own documents.

There may be any number of sources. They stay in a table; groups of them, each
with a tree of its own, are planned in separate tasks. The driver only sees sums
over all sources.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from mailscope.operators.graph import join_by_key
from mailscope.session import stored

SHARDS = 64
BLOCKS = 256
# Sources that share a splitting tree.
TREE_SOURCES = 1000
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    """The number of runs without ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def in_order(sources: DataFrame) -> DataFrame:
    """The table with each source's place, from 0, in code point order with a null one last."""
    placed = stored(
        sources.repartitionByRange(F.col("source").asc_nulls_last())
        .sortWithinPartitions(F.col("source").asc_nulls_last())
        # The task's number, then 33 bits for the row's place in the task.
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("row", 33)),
        "mix-sources",
    )
    sizes = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    starts, before = [], 0
    for part in sorted(sizes):
        starts.append((part, before))
        before += sizes[part]
    begins = F.broadcast(sources.sparkSession.createDataFrame(starts, "part long, begin long"))
    place = F.col("begin") + F.col("row").bitwiseAND((1 << 33) - 1)
    return placed.join(begins, "part").withColumn("place", place).drop("part", "row", "begin")


def share_out(sources: DataFrame, weights: tuple[float, ...], max_repeats: int = MAX_REPEATS) -> Column:
    """Each source's target; the targets share the sum of all sizes by weight.

    No target exceeds ``max_repeats`` times its source's size; what is over goes
    to the others by weight, until none is above. ``sources`` has source_size and
    place; the weights are given in turn.
    """
    turn = F.col("place") % len(weights)
    weight = F.array(*[F.lit(float(w)) for w in weights])[turn.cast("int")]
    most = (F.col("source_size") * max_repeats).cast("double")
    level = 0.0  # words for a weight of one
    while True:
        sums = (
            sources.groupBy(turn.alias("turn"), (weight * level > most).alias("full"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("source_size").alias("size"))
            .orderBy("turn", "full")
            .collect()
        )
        left = sum(r["size"] * (1 - max_repeats * r["full"]) for r in sums)
        sharing = sum(r["n"] * weights[r["turn"]] for r in sums if not r["full"])
        if not sharing or left / sharing <= level:
            return F.least(weight * level, most)
        level = left / sharing


def choose_blocks(
    words: np.ndarray, target: float, order: np.ndarray, max_repeats: int = MAX_REPEATS
) -> np.ndarray:
    """How often to take each block so that the words taken come near the target.

    All blocks are taken equally often as long as that fits, then once more in the
    given order where they fit. What is still missing is filled with the largest
    blocks that fit, and at last with the smallest one if that comes nearer.
    """
    total = words.sum()
    times = np.zeros(len(words), np.int64)
    if not total:
        return times
    times += int(target / total + 1e-9)
    left = target - times[0] * total
    held = order[words[order] > 0]
    for block in (*held, *held[np.argsort(-words[held], kind="stable")]):
        if words[block] <= left and times[block] < max_repeats:
            times[block] += 1
            left -= words[block]
    spare = held[times[held] < max_repeats]
    if len(spare):
        least = spare[np.argmin(words[spare])]
        if abs(words[least] - left) < left:
            times[least] += 1
    return times


def split_counts(
    counts: np.ndarray, shards: int, seed: int, node: int = 1, tree: int = 0
) -> np.ndarray:
    """Counts for each shard (rows) and source (columns); the columns add up to ``counts``."""
    if shards == 1:
        return counts[None, :]
    left = shards // 2
    draw = np.random.default_rng([seed, node, tree]).multivariate_hypergeometric(
        counts, int(counts.sum()) * left // shards
    )
    return np.concatenate(
        (
            split_counts(draw, left, seed, 2 * node, tree),
            split_counts(counts - draw, shards - left, seed, 2 * node + 1, tree),
        )
    )


def _plan(max_repeats: int, shards: int, seed: int, schema: pa.Schema) -> Callable[[pa.Table], pa.Table]:
    """Plans the blocks of all sources that share a tree."""

    def plan(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        places = group["place"].to_pylist()
        orders, times = [], []
        columns = (group[c].to_pylist() for c in ("place", "words", "target"))
        for place, words, target in zip(*columns, strict=True):
            orders.append(np.random.default_rng([seed, 0, place]).permutation(len(words)))
            times.append(choose_blocks(np.array(words), target, orders[-1], max_repeats))
        tree = places[0] // TREE_SOURCES
        quotas = split_counts(np.array([t.sum() for t in times]), shards, seed, tree=tree)
        # Shards can differ by a few blocks; each tree begins with another shard.
        quotas = np.roll(quotas, tree, axis=0)
        taken = []
        for order, often, quota in zip(orders, times, quotas.T, strict=True):
            # The source's blocks in permuted order, once for each round through them.
            drawn = [b for n in range(max_repeats) for b in order.tolist() if often[b] > n]
            owners = np.repeat(np.arange(shards), quota).tolist()
            taken.append([[] for _ in order])
            for block, shard in zip(drawn, owners, strict=True):
                taken[-1][block].append(shard)
        field = schema.field("taken")
        return group.select(schema.names[:-1]).append_column(field, pa.array(taken, field.type))

    return plan


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shards: int = SHARDS,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document, and for which output shards.

    Sources in code point order, a null one last, get ``weights`` in turn and
    share the words of all documents; see :func:`share_out`. Columns: doc_id,
    size (words), source, source_size, target (of the source), taken (words,
    repeats counted) and shards (one output shard for each time the document is
    taken). A rerun gives the same mix.

    Every row gives one row; repeated rows are taken alike. Null and empty texts
    have no words. An empty table gives an empty one.
    """
    sized = stored(
        documents.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int").alias("block"),
        ),
        "document-sizes",
    )
    blocks = sized.groupBy("source", "block").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")
    )
    sources = in_order(
        blocks.groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            F.sort_array(F.collect_list(F.struct("block", "words", "n"))).alias("held"),
        )
        .select(
            "source",
            "source_size",
            F.col("held.block").alias("blocks"),
            F.col("held.words").alias("words"),
            F.col("held.n").alias("rows"),
        )
    )
    sources = sources.withColumn("target", share_out(sources, weights, max_repeats))
    planned = sources.select(*sources.columns, F.lit(None).cast("array<array<int>>").alias("taken")).schema
    chosen = stored(
        sources.groupBy(F.floor(F.col("place") / TREE_SOURCES))
        .applyInArrow(_plan(max_repeats, shards, seed, to_arrow_schema(planned)), planned)
        .select("source", "source_size", "target", F.explode(F.arrays_zip("blocks", "rows", "taken")).alias("b"))
        .select(
            F.struct("source", F.col("b.blocks").alias("block")).alias("key"),
            "source_size",
            "target",
            F.col("b.rows").alias("n"),
            F.col("b.taken").alias("shards"),
        ),
        "mix-plan",
    )
    keyed = sized.select("doc_id", "size", F.struct("source", "block").alias("key"))
    return join_by_key(keyed, chosen, "key", "n", sized.count()).select(
        "doc_id",
        "size",
        "key.source",
        "source_size",
        "target",
        (F.col("size") * F.size("shards")).alias("taken"),
        "shards",
    )


def draw_mix(documents: DataFrame, seed: int = 1, **options) -> DataFrame:
    """The mixed documents, each as often as the mix takes it, shuffled within output shards.

    The columns are those of ``documents``. Rows that share a doc_id are taken
    alike; rows without one are kept apart from all others.
    """
    chosen = (
        mix_sources(documents, seed=seed, **options)
        .select(F.col("doc_id").alias("mixed_id"), "shards")
        .dropDuplicates(["mixed_id"])
    )
    # Each output shard is written in slices, so tasks grow in number with the partitions.
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = 1 + partitions // options.get("shards", SHARDS)
    return (
        documents.select("doc_id", F.struct("*").alias("row"))
        .join(chosen, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
        .select("row", F.posexplode("shards").alias("round", "shard"))
        .withColumn("slice", F.pmod(F.xxhash64("round", "row.doc_id"), F.lit(slices)))
        .repartition("shard", "slice")
        .sortWithinPartitions("shard", "slice", F.xxhash64(F.lit(seed), "round", "row.doc_id"))
        .select("row.*")
    )
