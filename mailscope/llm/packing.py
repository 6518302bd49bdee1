"""Packing documents into training sequences of power-of-two lengths.

A document is cut into pieces whose lengths are powers of two: as many of the
longest as fit, then the binary digits of what is left. Each piece is a sequence
of its own, and sequences of one length form a bucket. So no sequence crosses
documents and none is padded (Pouransari et al., "Dataset Decomposition", 2024).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.llm.arrow import map_rows
from mailscope.llm.tokens import END_ID, word_tokenizer

MAX_LENGTH = 2048


def binary_pieces(tokens: int, max_length: int = MAX_LENGTH) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document, longest first.

    ``max_length`` is a power of two.
    """
    start, length = 0, max_length
    while start < tokens:
        while length > tokens - start:
            length //= 2
        yield start, length
        start += length


def pack_documents(
    documents: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """The sequences of all documents, one row for each.

    Columns: doc_id, start (ids of the document before this piece), length (also
    the sequence's bucket), ids (little-endian unsigned 32-bit), doc_tokens (with
    the end id) and sequence_id.

    A null or empty text is the end id alone. Each row is packed for itself, also
    with a null or repeated doc_id. Other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = end_id.to_bytes(4, "little")

    def pieces(doc_id, text) -> Iterator[tuple]:
        ids = word_tokenizer(tokenizer_path).encode(text) + end
        tokens = len(ids) // 4
        for start, length in binary_pieces(tokens, max_length):
            yield doc_id, start, length, ids[4 * start : 4 * (start + length)], tokens

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(
        documents.select("doc_id", "text"),
        pieces,
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long",
    ).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences as Parquet, a folder for each length."""
    sequences.write.partitionBy("length").parquet(path)
