"""Phrase counts and scores against a plain-Python count of everything."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailscope.llm import collocations


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def all_phrases(rows, max_words=4):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            if words:
                counts[lang, 0, ""] += len(words)
            for k in range(1, max_words + 1):
                for i in range(len(words) - k + 1):
                    counts[lang, k, " ".join(words[i : i + k])] += 1
    return counts


def scores(counts, min_count, limit):
    f = {(lang, p): n for (lang, k, p), n in counts.items() if k}
    candidates = {(lang, p): n for (lang, k, p), n in counts.items() if k > 1 and n >= min_count}
    found = {}
    for (lang, phrase), a in candidates.items():
        words = phrase.split(" ")
        cuts = []
        for k in range(1, len(words)):
            l, r = f[lang, " ".join(words[:k])], f[lang, " ".join(words[k:])]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        inside = any(
            100 * n >= 80 * a
            for (other, longer), n in candidates.items()
            if other == lang and longer != phrase and f" {phrase} " in f" {longer} "
        )
        if not inside:
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, phrase.encode(), phrase, a, l, r, counts[lang, 0, ""], score))
    return {
        (lang, rank, *row[3:]) for lang, rows in found.items() for rank, row in enumerate(sorted(rows)[:limit], 1)
    }


def test_a_word_right_after_a_piece_end_starts_a_piece():
    codes, words, pieces = collocations.word_stream(b".one two,three four\n\nfive ;six")
    assert [words[c].as_py() for c in codes.tolist()] == ["one", "two", "three", "four", "five", "six"]
    assert pieces.tolist() == [1, 1, 2, 2, 4, 5]


@pytest.mark.parametrize("shards, slot_bits", [(1, 10), (2, 24), (5, 4)])
def test_counts_are_whole_for_any_shards_and_slots(odd, corpus, shards, slot_bits):
    for table, least in ((odd, 2), (corpus, 30)):
        counts = all_phrases(table.select("lang", "text").collect())
        expected = {(*k, n) for k, n in counts.items() if n >= least or k[1] == 0}
        found = collocations.frequent_phrases(table, least, shards=shards, slot_bits=slot_bits)
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected


def test_scores_and_ranks(odd, corpus):
    for table, least, limit in ((odd, 2, 3), (corpus, 10, 50)):
        counts = all_phrases(table.select("lang", "text").collect())
        scored = collocations.collocations(collocations.frequent_phrases(table, least))
        found = collocations.top_collocations(scored, limit).collect()
        assert {tuple(r) for r in found} == scores(counts, least, limit) and found


def test_products_beyond_64_bits(spark):
    big = 9 * 10**17
    rows = [("en", 0, "", 4 * big), ("en", 1, "a", big), ("en", 1, "b", big + 1), ("en", 2, "a b", big)]
    phrases = spark.createDataFrame(rows, "lang string, words int, phrase string, n long")
    found = collocations.collocations(phrases).first()
    assert found["score"] == 2_000_000 * big // (2 * big + 1) == 999_999


def test_no_documents(no_documents):
    phrases = collocations.frequent_phrases(no_documents)
    assert phrases.isEmpty()
    assert collocations.top_collocations(collocations.collocations(phrases)).isEmpty()
