"""Jobs over a corpus folder: one function for each, taking the session and the folder.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality), ``pages.parquet`` (page_id, url, html) and
``embeddings.parquet`` (vec_id, embedding). ``TOKENIZER_DIR`` names the folder
with tokenizer files unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm import (
    collocations,
    exact_dedup,
    html_text,
    infilling,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    token_files,
    url_rules,
)
from mailscope.session import scratch_folder

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the one that stays."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate components."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector id."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the address of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of power-of-two lengths, by piece and checksum."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's checksum."""
    path = scratch_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_path())
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def _held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by their id, from which no labels are learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    labels = table(spark, folder, "labels").where(~_held_out())
    return quality.fit_quality(table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score and class for every document."""
    scored = quality.score_quality(table(spark, folder, "documents"), quality_model(spark, folder))
    held_out = F.coalesce(_held_out(), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because an earlier one has them."""
    return line_dedup.drop_shared_lines(table(spark, folder, "documents"), min_chars=10).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, by length and checksum."""
    filled = infilling.fill_in_middle(table(spark, folder, "documents"))
    return filled.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    phrases = collocations.frequent_phrases(table(spark, folder, "documents"))
    return collocations.top_collocations(collocations.collocations(phrases))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    return html_text.extract_text(table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
