"""Each stage of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import os

import corpus_pipeline as pipeline
from mailscope.llm import simhash
from tests.conftest import folder

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def texts(table):
    return {r["doc_id"]: r["text"] for r in table.collect()}


def test_lines_leave_no_blank_documents(spark, odd):
    rows = [(1, "a line that two share\nand more", 9), (2, "A line that two share \n", 9), (3, None, 0), (4, "\t\n", 2), (5, "short", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    kept = pipeline.drop_shared_lines(spark, docs, "")
    assert texts(kept) == {1: "a line that two share\nand more", 5: "short"}
    assert kept.columns == docs.columns and {r["n_chars"] for r in kept.collect()} == {30, 5}
    assert pipeline.drop_shared_lines(spark, odd, "").columns == odd.columns


def test_first_of_near_copies_stays(spark, odd, no_documents):
    long = [" ".join(WORDS[(i * k) % 19] for i in range(1, 400)) for k in (3, 7)]
    rows = [(4, long[0]), (2, long[0] + " end"), (9, long[1]), (None, long[1]), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert texts(simhash.keep_first(docs, shingle=4, max_bits=4)) == {2: long[0] + " end", 9: long[1], 7: None}
    assert simhash.keep_first(odd, shingle=4, max_bits=4).columns == odd.columns
    assert simhash.keep_first(no_documents, shingle=4, max_bits=4).isEmpty()


def test_all_stages_one_after_the_other(spark, tokenizer):
    data = folder("sf0.001")
    docs = spark.read.parquet(os.path.join(data, "documents.parquet"))
    sizes = [docs.count()]
    for _, stage in pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, data).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > 0 and sizes[4] > 0
    packed = pipeline.run(spark, data)
    assert {r["length"] & (r["length"] - 1) for r in packed.collect()} == {0}
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), data).isEmpty()
