"""Exact copies, near copies and shared lines against plain-Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash

from mailscope.llm import exact_dedup, line_dedup, simhash
from tests.compare import rows_of_duck, same_multiset
from tests.conftest import folder

BLANK = r"[\x20\x09-\x0D]"


def pairs(table):
    return [(r["doc_id"], r["text"]) for r in table.select("doc_id", "text").collect()]


def smallest(ids):
    return min((i for i in ids if i is not None), default=None)


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_exact_copies(odd, corpus, hash_bits):
    for table in (odd, corpus):
        groups = defaultdict(list)
        for doc_id, text in pairs(table):
            groups[re.sub(BLANK + "+", " ", text or "")].append(doc_id)
        expected = Counter()
        for text, ids in groups.items():
            for i in ids:
                digest = hashlib.sha256(text.encode()).hexdigest()
                expected[i, smallest(ids), len(ids), i == smallest(ids), digest] += 1
        found = exact_dedup.find_copies(table, bucket_size=4, hash_bits=hash_bits)
        assert Counter(tuple(r) for r in found.collect()) == expected


def test_index_buckets_hold_ranges_of_hashes(corpus):
    index = exact_dedup.build_index(corpus, bucket_size=8).collect()
    sizes = Counter(r["bucket"] for r in index)
    assert max(sizes.values()) <= 8 and len(sizes) > 8
    for r in index:
        assert format(r["hash"] & (1 << 64) - 1, "064b").startswith(r["bucket"])


def test_colliding_texts_form_a_chain(corpus):
    index = exact_dedup.build_index(corpus, hash_bits=1).collect()
    links = defaultdict(list)
    for r in index:
        links[r["hash"]].append(r["link"])
    assert set(links) == {0, 1}
    assert all(sorted(found) == list(range(1, len(found) + 1)) for found in links.values())


def test_exact_copies_equal_reference_sql(spark, corpus):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder('sf0.001')}/documents.parquet'")
    found = [tuple(r) for r in exact_dedup.find_copies(corpus).collect()]
    assert same_multiset(found, rows_of_duck(con, exact_dedup.EXACT_COPIES_SQL)) == (True, "")


def plain_fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle]), 42)
        for i in range(max(1, len(words) - shingle + 1))
    ]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(table, max_bits):
    rows = [(i, plain_fingerprint(t)) for i, t in pairs(table)]
    parent = list(range(len(rows)))

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][1] ^ rows[b][1]).bit_count() <= max_bits:
                parent[root(a)] = root(b)
    members = defaultdict(list)
    for a, (i, _) in enumerate(rows):
        members[root(a)].append(i)
    return Counter((i, f"{f:016x}", smallest(members[root(a)])) for a, (i, f) in enumerate(rows))


@pytest.mark.parametrize("max_bits", [4, 3])
def test_near_copies(odd, corpus, max_bits):
    for table in (odd, corpus):
        found = simhash.near_duplicates(table, max_bits=max_bits)
        assert Counter(tuple(r) for r in found.collect()) == plain_components(table, max_bits)


def test_every_close_pair_shares_a_key_and_keeps_its_budget():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = [np.bitwise_or.reduce([np.uint64(1) << np.uint64(b) for b in rng.choice(64, rng.integers(1, 5), False)]) for _ in a]
    b = a ^ np.array(flips, np.uint64)
    hit = np.zeros(len(a), bool)
    for start, segments in simhash.equal_segments(4):
        mask = np.uint64(sum(255 << 8 * s for s in segments))
        hit |= ((a & mask) == (b & mask)) & simhash.linked(a, b, np.array([start]), 4)
    assert hit.all()


def test_links_connect_a_group_without_all_pairs():
    group = np.arange(0, 2048, dtype=np.uint64) << np.uint64(50)
    links = list(simhash.links_of_group(group, 0, 4))
    assert sum(len(a) for a, _ in links) < len(group)


def plain_line_dedup(table, min_chars=10):
    documents = pairs(table)
    last = 1 << 63
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(last if i is None else i)
    result = Counter()
    for i, text in documents:
        own = last if i is None else i
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or min(holders[key(x)]) == own]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        result[i, len(lines), len(lines) - len(kept), digest] += 1
    return result


def test_shared_lines(odd, corpus, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 16)
    for table in (odd, corpus):
        found = Counter(
            (r["row"]["doc_id"], r["n_lines"], r["n_dropped"], hashlib.sha256(r["kept"].encode()).hexdigest())
            for r in line_dedup.drop_shared_lines(table).collect()
        )
        assert found == plain_line_dedup(table)


def test_shared_lines_equal_reference_sql(corpus):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder('sf0.001')}/documents.parquet'")
    found = [
        (r["row"]["doc_id"], r["n_lines"], r["n_dropped"], hashlib.sha256(r["kept"].encode()).hexdigest())
        for r in line_dedup.drop_shared_lines(corpus).collect()
    ]
    assert same_multiset(found, rows_of_duck(con, line_dedup.SHARED_LINES_SQL)) == (True, "")


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_gives_every_key_its_own_place(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 64, n, dtype=np.uint64))
    places = line_dedup.PerfectHash.build(keys).places(keys)
    assert sorted(places.tolist()) == list(range(len(keys)))


def test_empty_tables(no_documents):
    assert exact_dedup.find_copies(no_documents).count() == 0
    assert simhash.near_duplicates(no_documents).count() == 0
    assert line_dedup.drop_shared_lines(no_documents).count() == 0


def test_different_lines_with_the_same_first_hash(spark):
    """Made-up hashes, as no two lines are known to share one."""
    lines = [(5, 1, 100), (5, 2, 200), (5, 3, 300), (6, 1, 400), (-7, 9, 500)]
    names = ["place_hash", "print_hash", "owner"]
    shard = pa.table({n: pa.array([r[i] for r in lines], pa.int64()) for i, n in enumerate(names)})
    shard = shard.append_column("shard", pa.array([0] * 5, pa.int64())).append_column("n_documents", pa.array([2] * 5, pa.int64()))
    index = line_dedup._build_shard(shard)
    asked = [(5, 1, 100), (5, 1, 900), (5, 2, 900), (5, 3, 900), (5, 4, 900), (6, 2, 900), (-7, 9, 900), (8, 9, 900)]
    probes = pa.table({n: pa.array([r[i] for r in asked], pa.int64()) for i, n in enumerate(names)})
    probes = probes.append_column("shard", pa.array([0] * len(asked), pa.int64()))
    batch = pa.concat_tables([index, probes], promote_options="default").combine_chunks().to_batches()
    found = [(r["owner"], r["print_hash"]) for b in line_dedup._probe(iter(batch)) for r in b.to_pylist()]
    assert found == [(900, 1), (900, 2), (900, 3), (900, 9)]


def test_common_line_with_more_shards_than_tasks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 8)
    rows = [(i, f"the line that all documents share\nline number {i % 60} of a few") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["row"]["doc_id"]: r["n_dropped"] for r in line_dedup.drop_shared_lines(table).collect()}
    assert found == {i: (i > 0) + (i >= 60) for i in range(600)}
