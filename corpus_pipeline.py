"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the stage before
kept. Results are written as Parquet between the stages, so a later stage never
repeats an earlier one, whatever is lost meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm import jobs, line_dedup, mixing, packing, quality, simhash
from mailscope.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, jobs.quality_model(spark, folder))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document has; documents without any words go."""
    cut = line_dedup.drop_shared_lines(docs, min_chars=10)
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return cut.where(F.col("kept").rlike(r"[^\x20\x09-\x0D]")).select(
        *[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns]
    )


def keep_first_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents, some of them several times, until sources have their weights."""
    return mixing.draw_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and cut it into sequences of power-of-two lengths."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("shared lines", drop_shared_lines),
    ("near copies", keep_first_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
