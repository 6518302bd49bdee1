"""Tokenizing whole texts inside Spark tasks, a word at a time.

A tokenizer whose vocabulary marks word ends and drops white space gives every
word the same ids wherever it stands. So a text's ids are its words' ids in a
row, and a worker needs to run the tokenizer only for words it has not met.
Other tokenizers encode each text as a whole.
"""

from __future__ import annotations

import functools
import os
import string
import struct
import unicodedata

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

# Words remembered by one worker process, about 150 bytes each; as many older
# ones stay until the next change.
REMEMBERED_WORDS = 500_000

END_ID = 1

PUNCTUATION = string.punctuation.encode()


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable ones as they are,
    the others as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer(dict):
    """Encodes texts as little-endian unsigned 32-bit ids, without adding special tokens.

    The mapping itself holds the ids of the words met so far, with A-Z lower-cased.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = self.tokenizer.model.tokenize
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        probe = ["Straße", "don't", "été", "x1.", "naïveté", "word"]
        marked = all(token.strip(PUNCTUATION) != token and len(token.split()) == 1 for token in self.added)
        self.by_word = marked and self.whole(" \n".join(probe) + "\t") == b"".join(
            self.whole(word) for word in probe
        ) and all(self[word.encode().lower()] == self.whole(word) for word in probe)

    def whole(self, text: str) -> bytes:
        """The ids of a text, by the tokenizer's own full path."""
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            core = word.rstrip(PUNCTUATION)
            if core and len(core) < len(word) and self._plain(core):
                # A rare word is remembered once, not again with each mark behind it.
                rare = core not in self and core not in self.older
                ids = self[core] + self[word[len(core) :]]
                if rare:
                    return ids
            else:
                ids = self._new(word)
        self[word] = ids
        return ids

    @staticmethod
    def _plain(word: bytes) -> bool:
        """Only Latin letters, which the tokenizer parts from marks behind them."""
        if word.isalpha():  # ASCII letters only
            return True
        letters = word.decode()
        return letters.isalpha() and max(letters) < "ɐ"

    def _new(self, word: bytes) -> bytes:
        if word.isalpha():
            return _packed([t.id for t in self.pieces(word.lower().decode())])
        if self._plain(word):
            letters = word.decode().lower()
            if letters.isalpha() and unicodedata.is_normalized("NFC", letters):
                piece = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
                return _packed([t.id for t in self.pieces(piece)])
        return self.whole(word.decode())

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or blank one."""
        if not text:
            return b""
        if not self.by_word:
            return self.whole(text)
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        data = text.encode()
        lowered = data.lower()
        # An added token must stand as it is written, so such texts keep their case.
        if any(token in lowered for token in self.added):
            lowered = data
        return b"".join(map(self.__getitem__, lowered.split()))


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process; its words stay known between tasks."""
    return WordTokenizer(path)
