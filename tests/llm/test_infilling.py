"""Rearranged texts against a plain-Python version, and back again."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from mailscope.llm import infilling


def expected(doc_id, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, text, n, "plain", text, None, None
    if h4 % 100 < 20:
        return doc_id, text, n, "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return doc_id, text, n, "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_texts_are_cut_between_units(spark, odd, corpus):
    # Made up for this test: markers, parts of markers, dollars and backslashes.
    marked = ["a <P> b", "<S", "M> <", "<M", "cost $1 \\2 \\", "\n\n", "\U0001f600a\U0001f600", "<<P", "x\r\ny z"]
    made = spark.createDataFrame([(i, marked[i % len(marked)]) for i in range(400)], "doc_id long, text string")
    for table in (odd, corpus, made):
        rows = table.select("doc_id", "text").collect()
        found = infilling.fill_in_middle(table)
        assert Counter(map(tuple, found.collect())) == Counter(expected(*r) for r in rows)
        back = infilling.restored(found["output"], found["form"])
        assert found.where(~back.eqNullSafe(found["text"])).isEmpty()


def test_very_long_text_and_no_documents(spark, no_documents):
    long = spark.range(4).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab 1"), 500_000).alias("text"))
    found = infilling.fill_in_middle(long, plain_percent=0)
    assert found.where(infilling.restored(found["output"], found["form"]) != found["text"]).isEmpty()
    assert {r["n"] for r in found.select("n").collect()} == {1_500_000}
    assert infilling.fill_in_middle(no_documents).isEmpty()
