"""Nearest neighbours by largest inner product, over balanced posting lists.

Vectors are kept in lists around centroids (Chen et al., "SPANN", NeurIPS 2021).
The lists are balanced, as each centroid comes from halving a sample again and
again. A vector near the boundary is kept in several lists. A query takes every
list whose centroid is at most a given ratio farther than the nearest one, and
further lists if these hold too few vectors; a small graph that links near centroids finds them from a few entry points.

Centroids and the ratio are fitted on a bounded sample; every vector is indexed.
The ratio is the one at which the sample's own queries find the wanted share of
their true neighbours, so it adapts to data with and without clusters.

Equal vectors are one entry with the smallest ids that a result can hold, so a
vector that fills a third of the table does not fill a list. Long lists, and
lists asked by many queries, are searched in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.operators.graph import join_by_key
from mailscope.session import stored

SAMPLE = 20_000
MAX_LISTS = 1024
# Lists for each square root of the number of vectors.
LIST_SHARE = 0.25
COPIES = 4
BOUNDARY = 1.05
WANTED = 0.98
BLOCK = 4096
PARTS = 8
DEGREE = 16
ENTRIES = 8


@dataclass(frozen=True)
class Centroids:
    """Centroids in the space with one more dimension, in which nearness by distance
    is nearness by inner product; and the graph that links each to its nearest."""

    points: np.ndarray
    graph: np.ndarray
    longest: float
    ratio: float = 1.0
    # Vectors that have each list as their nearest one, and how many of them a query needs.
    sizes: np.ndarray | None = None
    needed: int = 0

    def lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Vectors get the coordinate that makes all of them equally long; queries get zero."""
        spare = np.maximum(0, self.longest**2 - (vectors**2).sum(1))
        return np.column_stack((vectors, np.zeros(len(vectors)) if query else np.sqrt(spare)))

    def near(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distances from points (rows) to centroids; infinite for those beyond the ratio.

        The search starts at the entry points and goes on from each centroid
        that is the nearest so far or within the ratio of it.
        """
        distance = np.full((len(points), len(self.points)), np.inf)
        rows = np.repeat(np.arange(len(points)), min(ENTRIES, len(self.points)))
        nodes = np.tile(np.linspace(0, len(self.points) - 1, min(ENTRIES, len(self.points))).astype(int), len(points))
        while len(rows):
            distance[rows, nodes] = np.sqrt(((points[rows] - self.points[nodes]) ** 2).sum(1))
            best = distance.min(1)
            onward = distance[rows, nodes] <= ratio * best[rows]
            linked = self.graph[nodes[onward]]
            reached = np.zeros(distance.shape, bool)
            reached[rows[onward][:, None], linked] = True
            rows, nodes = np.divmod(np.flatnonzero(reached & np.isinf(distance)), len(self.points))
        distance[distance > ratio * distance.min(1, keepdims=True)] = np.inf
        return distance

    def lists(self, vectors: np.ndarray, query: bool) -> list[list[int]]:
        """The lists to search for queries, or to keep vectors in, nearest first."""
        found: list[list[int]] = []
        for part in np.array_split(vectors, 1 + len(vectors) // 256):
            distance = self.near(self.lifted(part, query), self.ratio if query else BOUNDARY)
            order = np.argsort(distance, axis=1, kind="stable")
            counts = np.isfinite(distance).sum(1)
            if query and self.sizes is not None:
                order, counts = self._enough(part, order, counts)
            found.extend(o[: n if query else min(n, COPIES)].tolist() for o, n in zip(order, counts, strict=True))
        return found


    def _enough(self, vectors: np.ndarray, order: np.ndarray, counts: np.ndarray):
        """Let queries with too few vectors in reach go on to the next nearest lists."""
        held = np.cumsum(self.sizes[order], axis=1)
        short = np.flatnonzero(held[np.arange(len(order)), counts - 1] < self.needed)
        if len(short):
            apart = ((self.lifted(vectors[short], True)[:, None] - self.points[None]) ** 2).sum(2)
            order[short] = np.argsort(apart, axis=1, kind="stable")
            held = np.cumsum(self.sizes[order[short]], axis=1)
            counts[short] = np.maximum(counts[short], 1 + (held < self.needed).sum(1)).clip(max=len(self.points))
        return order, counts


def balanced_centroids(points: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """Means of equally large parts, made by halving along the line between two means."""
    if lists <= 1 or len(points) < 2:
        return points.mean(0, keepdims=True)
    pair = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(5):
        side = points @ (pair[1] - pair[0])
        second = side > np.quantile(side, 1 - (lists // 2) / lists)
        if second.all() or not second.any():
            break
        pair = np.stack((points[~second].mean(0), points[second].mean(0)))
    order = np.argsort(points @ (pair[1] - pair[0]), kind="stable")
    cut = max(1, len(points) * (lists - lists // 2) // lists)
    return np.concatenate(
        (
            balanced_centroids(points[order[:cut]], lists - lists // 2, rng),
            balanced_centroids(points[order[cut:]], lists // 2, rng),
        )
    )


def fit_centroids(sample: np.ndarray, longest: float, lists: int, k: int, seed: int = 1) -> Centroids:
    """Centroids, their graph and the ratio that finds the wanted share of neighbours."""
    rng = np.random.default_rng(seed)
    bare = Centroids(np.empty((0, 0)), np.empty((0, 0), int), longest)
    points = balanced_centroids(bare.lifted(sample, False), lists, rng)
    apart = ((points[:, None] - points[None]) ** 2).sum(2) if len(points) <= 256 else np.stack(
        [((points - p) ** 2).sum(1) for p in points]
    )
    near = np.argsort(apart, axis=1, kind="stable")[:, 1 : DEGREE + 1]
    # A ring through all centroids keeps the graph in one piece.
    ring = (np.arange(len(points))[:, None] + 1) % len(points)
    fitted = Centroids(points, np.concatenate((near, ring), axis=1), longest)
    kept = fitted.lists(sample, False)
    needed = []
    for at in rng.choice(len(sample), min(200, len(sample)), replace=False):
        to = np.sqrt(((points - fitted.lifted(sample[at : at + 1], True)) ** 2).sum(1))
        scores = sample @ sample[at]
        scores[at] = -np.inf
        needed.extend(to[kept[i]].min() / to.min() for i in np.argsort(-scores)[: min(k, len(sample) - 1)])
    ratio = float(np.quantile(needed, WANTED)) if needed else 1.0
    return Centroids(points, fitted.graph, longest, ratio * (1 + 1e-9))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compact(table: DataFrame) -> Column:
    """Embeddings as they are if single precision, which takes half the bytes; others as doubles."""
    given = table.schema["embedding"].dataType.simpleString()
    return F.col("embedding").cast(given if given == "array<float>" else "array<double>")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of doubles, without negative zeros."""
    joined = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return joined.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float) + 0.0


def _with_lists(vectors: DataFrame, centroids: Centroids, query: bool) -> DataFrame:
    """Vectors with the lists to keep them in, or to search for them, nearest first."""

    @F.arrow_udf("array<int>")
    def lists(column: pa.Array) -> pa.Array:
        found = centroids.lists(_matrix(column), query) if len(column) else []
        return pa.array(found, pa.list_(pa.int32()))

    return vectors.withColumn("lists", lists(F.col("vector")))


def _search(k: int):
    """For each query of a block, the best ``k`` ids in a block of vectors, as one row."""
    pairs = pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())]))

    def best(asked: np.ndarray, points: np.ndarray, ids: pa.ListArray) -> pa.Array:
        scores, n = asked @ points.T, min(k, len(points))
        # The n-th of the highest scores of some parts is at most the n-th score of all,
        # and found without ordering them all.
        each = max(1, len(points) // (6 * n))
        tops = scores[:, : len(points) // each * each].reshape(len(asked), each, -1).max(1)
        edges = np.partition(tops, tops.shape[1] - n, axis=1)[:, tops.shape[1] - n]
        # Every score at the edge is kept, so that ties are settled by id.
        row, at = np.divmod(np.flatnonzero(scores >= edges[:, None] - 1e-12), len(points))
        exact = np.concatenate(
            [
                (points[at[i : i + BLOCK]] * asked[row[i : i + BLOCK]]).sum(1)
                for i in range(0, len(at), BLOCK)
            ]
        )
        own = ids.take(pa.array(at))
        times, vec_id = own.value_lengths().to_numpy(), own.flatten().to_numpy()
        row, away = np.repeat(row, times), np.repeat(-exact, times)
        order = np.lexsort((vec_id, away, row))
        row, begins = row[order], np.searchsorted(row[order], np.arange(len(asked)))
        first = np.arange(len(row)) - begins[row] < k
        found = pa.StructArray.from_arrays(
            [pa.array(away[order][first]), pa.array(vec_id[order][first], pa.int64())], ["away", "vec_id"]
        )
        ends = np.searchsorted(row[first], np.arange(len(asked) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        rows = []
        if len(vectors) and len(queries):
            points, asked = _matrix(vectors["vector"]), _matrix(queries["vector"])
            ids = vectors["ids"].combine_chunks()
            rows = [best(asked[i : i + 128], points, ids) for i in range(0, len(asked), 128)]
        found = pa.chunked_array(rows, pairs)
        return pa.table({"query": queries["query"][: len(found)], "found": found})

    return search


def _merged(found: DataFrame, k: int, *by: str) -> DataFrame:
    """The first ``k`` findings of each group; those of a vector that is in several lists count once."""
    merged = found.groupBy(*by).agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
    # Equal structs are neighbours after sorting; array_distinct would compare each with all others.
    fresh = F.filter("found", lambda x, i: ~x.eqNullSafe(F.get("found", i - 1)))
    return merged.withColumn("found", F.slice(fresh, 1, k))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 1) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, as far as found.

    Both tables have vec_id and embedding; a vector with the query's own vec_id is
    no candidate. Columns: query_id, rank (from 1), vec_id and score, in double
    precision. Ties go to the smaller vec_id; a query has fewer rows only if there
    are fewer candidates.

    Rows take no part if vec_id is null or the vector is null, empty, zero or
    holds null or non-finite components, or has another length than most have.
    Repeated rows count once. Other columns are ignored.
    """
    rows = vectors.select("vec_id", _compact(vectors).alias("vector")).where(usable(F.col("vector"))).dropna()
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size")
    width = (sizes.first() or [0])[0]
    # 128 bits tell all vectors apart. Sorting by the vectors would compare them number by number.
    key = ["key_1", "key_2"]
    same = Window.partitionBy(*key).orderBy("vec_id")
    entries = stored(
        rows.where(F.size("vector") == width)
        .select("*", *[F.xxhash64(F.lit(i), "vector").alias(name) for i, name in enumerate(key)])
        .withColumn("n", F.dense_rank().over(same))
        .where(F.col("n") <= k + 1)
        .groupBy(*key)
        .agg(F.first("vector").alias("vector"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
        .drop(*key),
        "distinct-vectors",
    )
    asked = stored(
        queries.select("vec_id", _compact(queries).alias("vector"))
        .where(usable(F.col("vector")) & (F.size("vector") == width))
        .dropna()
        .distinct(),
        "query-vectors",
    )
    as_double = F.col("vector").cast("array<double>")
    length = F.sqrt(F.aggregate(as_double, F.lit(0.0), lambda total, x: total + x * x))
    n, longest = entries.agg(F.count(F.lit(1)), F.max(length)).first()
    spark = vectors.sparkSession
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not n:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    # Hashes are even, so the lowest ones, twice as many as needed, hold the sample.
    lowest = min(2**63 - 1, 2**65 * SAMPLE // n - 2**63)
    sample = (
        entries.select("vector", F.xxhash64(F.lit(seed), as_double).alias("hash"))
        .where(F.col("hash") <= lowest)
        .orderBy("hash", "vector")
        .select("vector")
        .limit(SAMPLE)
    )
    centroids = fit_centroids(
        _matrix(sample.toArrow()["vector"]), longest, min(MAX_LISTS, 1 + int(LIST_SHARE * n**0.5)), k, seed
    )

    kept = stored(_with_lists(entries, centroids, query=False), "posting-lists")
    nearest = kept.groupBy(F.get("lists", F.lit(0)).alias("list")).count().collect()
    sizes = np.zeros(len(centroids.points), int)
    sizes[[r["list"] for r in nearest]] = [r["count"] for r in nearest]
    centroids = replace(centroids, sizes=sizes, needed=k + 1)
    wanted = stored(
        asked.groupBy("vector")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("query", F.monotonically_increasing_id()),
        "distinct-queries",
    )
    sought = stored(_with_lists(wanted, centroids, query=True), "sought-lists")

    def blocks(table: DataFrame) -> Column:
        """How many blocks each list is searched in."""
        held = {r["list"]: r["count"] for r in table.groupBy("list").count().collect()}
        return F.get(F.array(*[F.lit(1 + held.get(i, 0) // BLOCK) for i in range(len(centroids.points))]), F.col("list"))

    kept, sought = (table.withColumn("list", F.explode("lists")).drop("lists") for table in (kept, sought))
    vector_blocks, query_blocks = blocks(kept), blocks(sought)
    own = lambda count: F.pmod(F.xxhash64("vector"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    kept = kept.withColumn("v", own(vector_blocks)).withColumn("q", every(query_blocks))
    sought = sought.withColumn("q", own(query_blocks)).withColumn("v", every(vector_blocks))
    found = (
        kept.groupBy("list", "v", "q")
        .cogroup(sought.groupBy("list", "v", "q"))
        .applyInArrow(_search(k + 1), "query long, found array<struct<away: double, vec_id: long>>")
    )
    # A query's findings meet in two steps, so that no row gathers all blocks' at once.
    parts = found.withColumn("part", F.pmod(F.xxhash64("found"), F.lit(PARTS)))
    results = stored(
        _merged(_merged(parts, k + 1, "query", "part"), k + 1, "query")
        .join(wanted, "query")
        .select("vector", "n", "found"),
        "query-results",
    )
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        join_by_key(
            asked.select(F.col("vec_id").alias("query_id"), "vector"),
            results, "vector", "n", asked.count(),
        )
        .select("query_id", F.posexplode(others).alias("at", "found"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", (-F.col("found.away")).alias("score"))
    )
