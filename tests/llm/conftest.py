"""Documents with odd rows, made up for the tests, and the documents of a table."""

from __future__ import annotations

import os

import pytest

from tests.conftest import folder

COLUMNS = """doc_id long, text string, source string, lang string, n_chars int, row int, hash int,
bits int, owner int, kept int, n int, size int, key string, block int, name string"""


def clash(*first):
    """A row whose other columns, named like inner columns of the operators, hold nulls or values."""
    return (*first, *([7] * 7), "k", 7, None) if first[0] and first[0] % 2 else (*first, *([None] * 10))


ODD_ROWS = [
    clash(1, "Once upon a time there was a shared line\nShort\nand one more  thing to say", "b", "en", 9),
    clash(2, "Once  upon\ta time there was a shared line\nShort\nand one more thing to say", "b", None, 1),
    clash(3, "  once upon A TIME there was a shared line \r\nShort\n\n", None, "en", None),
    clash(4, None, "a", "en", 0),
    clash(5, "", "a", "en", 0),
    clash(6, " \n\t\n ", "a", "en", 5),
    clash(7, "mit", "ü", "en", 3),
    clash(8, "word " * 30_000 + "end", "b", "en", 150_003),
    clash(9, "x" * 100_000, "b", "en", 100_000),
    clash(10, "Published under the MIT-License; under the mit license. Apache License, Version 2!", "c", "en", 1),
    clash(10, "Published under the MIT-License; under the mit license. Apache License, Version 2!", "c", "en", 1),
    clash(11, "<|endoftext|> Été ΣΑΣ 你好，世界 a\x1cb \U0001f600 don't I'M 12.5", "c", "fr", 1),
    clash(12, "été été ... ,., cc-by-nc CC BY NC cc by nc", "c", "fr", 1),
    clash(None, "a text of a document without an id, a shared line", "a", None, None),
    clash(None, "another text\na text of a document without an id, a shared line", None, None, None),
    clash(13, "a text of a document without an id, a shared line\nA text of a document without an id, a shared line", "b", None, None),
    *(clash(100 + i, "one text that many documents copy word for word", "b", "en", 1) for i in range(40)),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def corpus(spark):
    """The documents of the small test table and its folder."""
    return spark.read.parquet(f"{folder('sf0.001')}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
