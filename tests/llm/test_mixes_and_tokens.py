"""Source mixes, packing, token files and the stages from documents to sequences."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailscope.llm import mixing, packing, token_files
from mailscope.llm.tokens import word_tokenizer
from mailscope.session import scratch_folder
from tests.conftest import folder


def word_counts(table):
    return Counter(
        (r["doc_id"], r["source"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")))
        for r in table.select("doc_id", "source", "text").collect()
    )


def test_mix_comes_near_its_targets(spark, odd, corpus):
    large = spark.read.parquet(f"{folder('sf0.1')}/documents.parquet")
    for table, near in ((odd, None), (corpus, 0.2), (large, 0.01)):
        rows = mixing.mix_sources(table).collect()
        assert Counter((r["doc_id"], r["source"], r["size"]) for r in rows) == word_counts(table)
        sources = defaultdict(list)
        for r in rows:
            assert r["taken"] == r["size"] * len(r["shards"]) <= 3 * r["size"]
            sources[r["source"]].append(r)
        names = sorted(sources, key=lambda s: (s is None, s))
        total = sum(r["size"] for r in rows)
        targets = {s: sources[s][0]["target"] for s in names}
        assert abs(sum(targets.values()) - total) < 1e-6 * total
        shares = set()
        for i, s in enumerate(names):
            size = sum(r["size"] for r in sources[s])
            assert {(r["source_size"], r["target"]) for r in sources[s]} == {(size, targets[s])}
            assert targets[s] <= 3 * size + 1e-6
            if targets[s] < 3 * size - 1e-6:
                shares.add(round(targets[s] / (1, 2, 3)[i % 3], 3))
            if near:
                assert abs(sum(r["taken"] for r in sources[s]) - targets[s]) <= near * targets[s]
        assert len(shares) == 1


def plain_targets(sizes, weights):
    full = set()
    while True:
        left = sum(sizes) - 3 * sum(sizes[i] for i in full)
        sharing = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [3 * s if i in full else left * w / sharing for i, (s, w) in enumerate(zip(sizes, weights, strict=True))]
        above = {i for i, t in enumerate(targets) if i not in full and t > 3 * sizes[i]}
        if not above:
            return targets
        full |= above


def test_mix_of_very_many_sources(spark):
    table = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "IF(id % 6007 = 0, NULL, concat('site-', id % 6007, '.example')) AS source",
        "repeat('word ', int(1 + id % 6007 % 40)) AS text",
    )
    rows = mixing.mix_sources(table).collect()
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in rows) == word_counts(table)
    sources = {r["source"]: r for r in rows}
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    names = sorted(sources, key=lambda s: (s is None, s))
    assert len(names) == 6007 and all(sources[s]["source_size"] == sizes[s] for s in names)
    expected = plain_targets([sizes[s] for s in names], [1 + i % 3 for i in range(len(names))])
    assert np.allclose([sources[s]["target"] for s in names], expected)
    # A source's documents have one size here, so its target is missed by less than one of them.
    assert all(abs(taken[s] - sources[s]["target"]) <= sources[s]["size"] for s in names)
    blocks = Counter(shard for r in rows for shard in r["shards"])
    assert len(blocks) == 64 and max(blocks.values()) < 1.2 * min(blocks.values())


def test_mix_is_the_same_on_a_rerun(corpus):
    first, second = (
        sorted(map(tuple, mixing.mix_sources(t).select("doc_id", "taken", "shards").collect()))
        for t in (corpus, corpus.repartition(7))
    )
    assert first == second


def test_splitting_tree_gives_exact_counts():
    counts = np.array([1000, 0, 37, 5])
    split = mixing.split_counts(counts, 7, seed=3)
    assert split.shape == (7, 4) and (split >= 0).all() and (split.sum(0) == counts).all()
    assert np.ptp(split.sum(1)) <= 7


def test_drawn_documents_are_repeated_as_planned(odd, corpus):
    for table in (odd, corpus):
        planned = Counter()
        for r in mixing.mix_sources(table).collect():
            planned[r["doc_id"]] += len(r["shards"])
        drawn = mixing.draw_mix(table)
        assert drawn.columns == table.columns
        assert Counter(r["doc_id"] for r in drawn.collect()) == +planned


def ids_of(tokenizer, text):
    plain = word_tokenizer(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*plain, 1], "<u4").tobytes()


def test_word_by_word_ids_equal_those_of_whole_texts(odd, corpus, tokenizer):
    encode = word_tokenizer(tokenizer).encode
    assert word_tokenizer(tokenizer).by_word
    for table in (odd, corpus):
        for (text,) in table.select("text").collect():
            assert encode(text) + b"\1\0\0\0" == ids_of(tokenizer, text)


def test_tokenizers_that_keep_spaces_encode_whole_texts(tokenizer):
    other = word_tokenizer(tokenizer.replace("word_bpe_49k", "byte_bpe_50k"))
    text = "two  words\nand more"
    assert not other.by_word and other.encode(text) == other.whole(text)


def test_packing_round_trip(odd, corpus, tokenizer):
    for table in (odd, corpus):
        documents = table.select("doc_id", "text").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
        pieces = defaultdict(list)
        sequences = set()
        for r in packing.pack_documents(documents, tokenizer).collect():
            assert r["length"] <= 2048 and r["length"].bit_count() == 1 and 4 * r["length"] == len(r["ids"])
            pieces[r["doc_id"]].append(r)
            sequences.add(r["sequence_id"])
        assert len(sequences) == sum(map(len, pieces.values()))
        for doc_id, text in documents.collect():
            own = sorted(pieces[doc_id], key=lambda r: r["start"])
            joined = b"".join(bytes(r["ids"]) for r in own)
            assert joined == ids_of(tokenizer, text)
            assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
            assert {r["doc_tokens"] for r in own} == {len(joined) // 4}


def test_buckets_hold_one_length_each(spark, corpus, tokenizer):
    path = scratch_folder(spark, "buckets")
    packing.write_buckets(packing.pack_documents(corpus, tokenizer, max_length=64), path)
    for r in spark.read.parquet(path).select("length", "ids").collect():
        assert len(r["ids"]) == 4 * r["length"] <= 256
    with pytest.raises(ValueError):
        packing.pack_documents(corpus, tokenizer, max_length=100)


def test_token_files_round_trip(spark, odd, corpus, tokenizer):
    for table in (odd, corpus):
        path = scratch_folder(spark, "tokens")
        token_files.write_token_files(table, path, tokenizer)
        found = [(r["start"], r["doc_id"], bytes(r["ids"])) for r in token_files.read_token_files(spark, path).collect()]
        found.sort()
        assert Counter((i, zlib.crc32(ids)) for _, i, ids in found) == Counter(
            (i, zlib.crc32(ids_of(tokenizer, text))) for i, text in table.select("doc_id", "text").collect()
        )
        assert [start for start, _, _ in found] == np.cumsum([0, *(len(ids) // 4 for _, _, ids in found)])[:-1].tolist()
        order = [i for _, i, _ in found if i is not None]
        assert order == sorted(order) and all(i is None for _, i, _ in found[: len(found) - len(order)])
        token = int.from_bytes(found[-1][2][:4], "little")
        counts = Counter()
        for _, i, ids in found:
            counts[i] += np.frombuffer(ids, "<u4").tolist().count(token)
        listed = Counter()
        for r in token_files.count_token(spark, path, token).collect():
            listed[r["doc_id"]] += r["n"]
        assert listed == +counts


@pytest.mark.parametrize("n, kinds", [(1, 1), (700, 1), (5000, 2), (5000, 300), (1500, 40_000)])
def test_wavelet_matrix(n, kinds):
    ids = np.random.default_rng(n).integers(0, kinds, n).astype("<u4") * 3
    matrix = token_files.WaveletMatrix(n, *token_files.WaveletMatrix.build(ids).parts())
    assert (matrix.ids() == ids).all()
    for at in (0, n // 2, n - 1):
        token = int(ids[at])
        assert matrix[at] == token
        assert matrix.find(token) == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, n // 3, n - n // 5) == (ids[n // 3 : n - n // 5] == token).sum()
    assert matrix.count(1) == 0 and matrix.find(1) == []


def test_empty_tables(spark, no_documents, tokenizer):
    assert mixing.mix_sources(no_documents).count() == 0
    assert mixing.draw_mix(no_documents).count() == 0
    assert packing.pack_documents(no_documents, tokenizer).count() == 0
    path = scratch_folder(spark, "no-tokens")
    token_files.write_token_files(no_documents, path, tokenizer)
    assert token_files.read_token_files(spark, path).count() == 0
