"""Connected components against a brute-force union-find, and approximate
answers against exact ones."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from mailscope.operators import approx as ap
from mailscope.operators.deliveries import explode_recipients, reply_latencies
from mailscope.operators.graph import connected_components
from mailscope.sources.archive import read_table
from mailscope.sources.store import load_message_store

from .conftest import folder


def brute_components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_long_chain_and_stars(spark):
    # A 300-node path given in shuffled order, a star, a cycle, an isolated
    # node, a self-loop and repeated edges (node names made up for the test).
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(299)]
    chain = chain[::2] + chain[1::2]
    star = [("s-hub", f"s{i:02d}") for i in range(20)]
    cycle = [("y1", "y2"), ("y2", "y3"), ("y3", "y1"), ("y3", "y1")]
    loops = [("z", "z")]
    edges = chain + star + cycle + loops
    vertices = sorted({v for e in edges for v in e} | {"lonely"})
    e_df = spark.createDataFrame(edges, "a string, b string")
    v_df = spark.createDataFrame([(v,) for v in vertices], "id string")
    got = {r["id"]: (r["component"], r["component_size"])
           for r in connected_components(v_df, e_df).collect()}
    assert got == brute_components(vertices, [e for e in edges if e[0] != e[1]])


def test_contact_components_on_archive(spark):
    d = explode_recipients(load_message_store(read_table(spark, folder("odd"), "mail_store")))
    from mailscope.operators.graph import contact_components

    got = {r["address"]: (r["component"], r["component_size"])
           for r in contact_components(d).collect()}
    pairs = d.where(F.col("sender").isNotNull() & F.col("receiver").isNotNull()).select(
        "sender", "receiver").distinct().collect()
    vertices = {p[0] for p in pairs} | {p[1] for p in pairs}
    assert got == brute_components(sorted(vertices), [tuple(p) for p in pairs if p[0] != p[1]])


def test_approx_distinct_within_bounds(spark):
    d = explode_recipients(load_message_store(read_table(spark, folder("sf0.1"), "mail_store")))
    est = {r["sender"]: r["receivers_est"] for r in ap.approx_distinct_correspondents(d).collect()}
    exact = {r["sender"]: r["n"] for r in d.where(F.col("sender").isNotNull())
             .groupBy("sender").agg(F.count_distinct("receiver").alias("n")).collect()}
    assert set(est) == set(exact)
    ok = sum(1 for s, n in exact.items()
             if (abs(est[s] - n) <= 1 if n < 20 else abs(est[s] - n) <= 0.05 * n))
    assert ok >= 0.98 * len(exact)
    assert all(v >= 1 for v in est.values())
    daily = {r["date"]: r["receivers_est"]
             for r in ap.approx_daily_distinct_receivers(d).collect()}
    exact_daily = {r["date"]: r["n"] for r in d.groupBy(F.to_date("tstamp").alias("date"))
                   .agg(F.count_distinct("receiver").alias("n")).collect()}
    ok = sum(1 for k, n in exact_daily.items()
             if (abs(daily[k] - n) <= 1 if n < 20 else abs(daily[k] - n) <= 0.05 * n))
    assert ok >= 0.98 * len(exact_daily)


def test_approx_quantiles_rank_error(spark):
    m = load_message_store(read_table(spark, folder("sf0.1"), "mail_store"))
    row = ap.approx_response_time_quantiles(m).first()
    values = sorted(r[0] for r in reply_latencies(m).where("response_time_in_millis >= 0")
                    .select("response_time_in_millis").collect())
    n = len(values)
    assert row["n"] == n
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        assert v in values
        at_or_below = sum(1 for x in values if x <= v)
        assert abs(at_or_below - q * n) <= 0.01 * n + 1


def test_heavy_connections_exact(spark):
    d = explode_recipients(load_message_store(read_table(spark, folder("sf0.01"), "mail_store")))
    kept = d.where(F.col("sender").isNotNull() & F.col("receiver").isNotNull())
    n = kept.count()
    counts = {(r[0], r[1]): r[2] for r in kept.groupBy("sender", "receiver").count().collect()}
    got = {(r[0], r[1]): r[2] for r in ap.approx_heavy_connections(d, 0.001, 0.0002).collect()}
    assert {k for k, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[k] >= (0.001 - 0.0002) * n for k in got)
    assert all(counts[k] - 0.0002 * n <= v <= counts[k] for k, v in got.items())
