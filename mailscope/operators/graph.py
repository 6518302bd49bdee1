"""Connected components of mail graphs, computed with DataFrame joins.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step
is a grouped minimum and a join over the edge list, the edge list never grows
beyond its input size, and the number of rounds is logarithmic in the number
of nodes, so long chains (reply threads) converge quickly. Every round's edge
list is written to the shared checkpoint folder and read back, which cuts the
lineage and lets a job survive lost executors without recomputing earlier rounds.

At the fixed point the edges form one star per component, rooted at the
component's smallest id (binary string order), which becomes its label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.session import stored


# A key is hot when it holds more than this share of all rows. There are fewer
# than twice as many hot keys as the share's inverse, which bounds the broadcast.
HOT_SHARE = 1 / 1024


def join_by_key(rows: DataFrame, facts: DataFrame, key: str, n: str, total: int) -> DataFrame:
    """Join ``rows`` with ``facts``, which has one row for each ``key``.

    ``n`` names the column of ``facts`` that counts the key's rows, ``total`` is
    the count of all rows. The rows of a hot key stay where they are and meet
    the broadcast facts of the few hot keys; only the others are shuffled.
    """
    limit = total * HOT_SHARE
    hot = facts.where(F.col(n) > limit)
    cold = facts.where(F.col(n) <= limit)
    spread = rows.join(F.broadcast(hot), key)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return spread.unionByName(rest.join(cold, key))


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = sym.groupBy("u").agg(F.min("v").alias("mv"), F.count(F.lit(1)).alias("n"))
    return (
        join_by_key(sym.where(F.col("v") > F.col("u")), mins, "u", "n", 2 * total)
        .select(F.col("v").alias("a"), F.least("mv", "u").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    # Edges are oriented a > b, so each node's smaller neighbours are its b's.
    mins = edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    leaves = (
        join_by_key(edges, mins, "a", "n", total)
        .where(F.col("b") != F.col("m"))
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
    )
    return leaves.unionByName(mins.select("a", F.col("m").alias("b"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every child has a single parent and no parent is a child."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("child")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("child"))
    )
    bad = (
        roles.groupBy("node")
        .agg(F.sum("child").alias("nc"), F.count_if(F.col("child") == 0).alias("np"))
        .where((F.col("nc") > 1) | ((F.col("nc") >= 1) & (F.col("np") >= 1)))
    )
    return bad.isEmpty()


def component_roots(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(id, component) for every node that is not the smallest of its component.

    ``edges`` has columns ``a`` and ``b`` (undirected; self-loops and nulls are
    ignored). The component is the smallest id in it.
    """
    e = stored(
        edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    for _ in range(max_rounds):
        if _is_star_forest(e):
            return e.select(F.col("a").alias("id"), F.col("b").alias("component"))
        total = e.count()
        starred = stored(_large_star(e, total), "large-star")
        e = stored(_small_star(starred, total), "small-star")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(
    vertices: DataFrame, edges: DataFrame, max_rounds: int = 200
) -> DataFrame:
    """(id, component, component_size) for every vertex.

    ``vertices`` has a column ``id``; ``edges`` is as in ``component_roots``. A
    vertex without edges is its own component.
    """
    v = vertices.select("id").where(F.col("id").isNotNull()).distinct()
    labelled = stored(
        v.join(component_roots(edges, max_rounds), "id", "left").select(
            "id", F.coalesce("component", "id").alias("component")
        ),
        "component-labels",
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return join_by_key(
        labelled, sizes, "component", "component_size", labelled.count()
    ).select("id", "component", "component_size")


def contact_components(deliveries: DataFrame) -> DataFrame:
    """Groups of people connected by any chain of mail, in either direction.

    Each delivery with a known sender and receiver links the two; self-mail
    adds no link but keeps the person.
    """
    # Distinct directed pairs, materialised once: both the people and the
    # links come from them, so the deliveries are read a single time.
    d = stored(
        deliveries.where(F.col("sender").isNotNull() & F.col("receiver").isNotNull())
        .select("sender", "receiver")
        .distinct(),
        "contacts",
    )
    people = d.select(F.col("sender").alias("id")).unionByName(
        d.select(F.col("receiver").alias("id"))
    )
    links = d.select(F.col("sender").alias("a"), F.col("receiver").alias("b"))
    return connected_components(people, links).select(
        F.col("id").alias("address"), "component", "component_size"
    )
