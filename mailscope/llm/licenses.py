"""Finding licence notices with a positional index of rare words.

Licence texts are short, and most of their words are common. So a file is only
looked up by the words that are rarest in the corpus: for each notice, where its
rarest words stand in the file tells where the notice would begin. Places on
which enough of them nearly agree are compared with the whole notice, whose words
must follow in order; some may be missing and others may stand between them. It
counts only if its mandatory phrases are there. A short phrase is a notice of
which all words are mandatory.

How rare a word is, is counted over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mailscope.llm.arrow import map_rows

# Rare words that must vote for the place of a notice, besides those it may lack.
VOTES = 4
# Words of a notice that must follow in order, and the length of text they may
# be spread over, both as a share of its own length.
COVERAGE = 0.8
SPREAD = 1.5

# Everything in ASCII but letters and digits separates words; A-Z become a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, lower-cased."""
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Notice:
    """A licence notice; without ``required`` phrases, all of its words are mandatory."""

    label: str
    text: str
    required: tuple[str, ...] = ()


PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

# Opening sentences of widely used licences.
NOTICES = (
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this"
        " software and associated documentation files the software to deal in the software"
        " without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Notice(
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file"
        " except in compliance with the license",
        ("apache license version 2", "in compliance with the license"),
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are"
        " permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "following conditions are met"),
    ),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms"
        " of the gnu general public license as published by the free software foundation",
        ("gnu general public license",),
    ),
    Notice(
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ("mozilla public license",),
    ),
)


def places_of(words: list[bytes], word: bytes) -> Iterator[int]:
    at = -1
    try:
        while True:
            at = words.index(word, at + 1)
            yield at
    except ValueError:
        return


def holds(words: list[bytes], phrase: list[bytes]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in places_of(words, phrase[0]))


class Pattern:
    """A notice's words, prepared for finding them in order.

    ``rare`` are its rarest words with their positions. It has so many of them
    that ``votes`` are left in any text that lacks no more than ``lacking`` words.
    """

    def __init__(self, notice: Notice, rarity: dict[bytes, float]):
        self.notice = notice
        self.words = words_of(notice.text)
        self.required = [words_of(phrase) for phrase in notice.required]
        size = len(self.words)
        self.lacking = size - math.ceil(COVERAGE * size) if self.required else 0
        self.votes = min(VOTES, size - self.lacking) if self.required else 1
        # Rarest first; ties by position.
        ranked = sorted(enumerate(self.words), key=lambda x: (-rarity.get(x[1], math.inf), x[0]))
        self.rare = [(w, i) for i, w in ranked[: self.lacking + self.votes]]
        self.room = int(SPREAD * size)
        self.bits: dict[bytes, int] = {}
        for i, w in enumerate(self.words):
            self.bits[w] = self.bits.get(w, 0) | 1 << i

    def begins(self, words: list[bytes], known: list[tuple[bytes, int]]) -> list[int]:
        """Where a passage may begin: near it, enough rare words stand about in their place."""
        offsets = sorted(at - i for w, i in known for at in places_of(words, w))
        extra = self.room - len(self.words) + self.lacking
        first_words = set(self.words[: self.lacking + 1])
        found: list[int] = []
        after = 0
        for first, last in zip(offsets, offsets[self.votes - 1 :], strict=False):
            span = range(max(after, last - extra), min(len(words), first + self.lacking + 1))
            found.extend(at for at in span if words[at] in first_words)
            after = max(after, span.stop)
        return found

    def in_order(self, passage: list[bytes]) -> tuple[int, int]:
        """The most words of the notice that follow in order, and where the last of them ends.

        This is the longest common subsequence, one bit for each of the notice's words.
        """
        every = (1 << len(self.words)) - 1
        free, most, end = every, 0, 0
        for at, word in enumerate(passage, 1):
            hits = free & self.bits.get(word, 0)
            if hits:
                free = (free + hits | free - hits) & every
                n = len(self.words) - free.bit_count()
                if n > most:
                    most, end = n, at
        return most, end


class NoticeIndex:
    """Postings (word, notice, position), ordered by how rare the words are."""

    def __init__(self, notices: tuple[Notice, ...], rarity: dict[bytes, float]):
        self.patterns = [Pattern(notice, rarity) for notice in notices]

    def search(self, words: list[bytes]) -> Iterator[tuple[Notice, int, float]]:
        """(notice, first word, share of its words in order) for every place of a notice.

        A longer notice may be given several times for one passage, with different first words.
        """
        present = set(words)
        for pattern in self.patterns:
            own = pattern.words
            known = [(w, i) for w, i in pattern.rare if w in present]
            if len(known) < pattern.votes:
                continue
            if not pattern.required:
                ((word, i),) = known
                for at in places_of(words, word):
                    if at >= i and words[at - i : at - i + len(own)] == own:
                        yield pattern.notice, at - i, 1.0
                continue
            if not all(holds(words, phrase) for phrase in pattern.required):
                continue
            for begin in pattern.begins(words, known):
                passage = words[begin : begin + pattern.room]
                placed, end = pattern.in_order(passage)
                if placed >= len(own) - pattern.lacking and all(
                    holds(passage[:end], phrase) for phrase in pattern.required
                ):
                    yield pattern.notice, begin, placed / len(own)


def word_rarity(documents: DataFrame, notices: tuple[Notice, ...]) -> dict[bytes, float]:
    """The inverse document frequency of every word of the notices, over all documents."""
    vocabulary = {w for notice in notices for w in words_of(notice.text)}
    counts = (
        map_rows(
            documents.select("text"),
            lambda text: [(w.decode(),) for w in vocabulary.intersection(words_of(text))],
            "word string",
        )
        .groupBy("word")
        .count()
    )
    held = {r["word"].encode(): r["count"] for r in counts.collect()}
    return {w: -math.log1p(held.get(w, 0)) for w in vocabulary}


def scan_licenses(
    documents: DataFrame,
    phrases: tuple[Notice, ...] = PHRASES,
    notices: tuple[Notice, ...] = NOTICES,
) -> DataFrame:
    """Licences named in every document.

    Columns: doc_id, n_words, n_base (places of all phrases), first_word and
    last_word (their smallest and largest first word, from 0; null without any),
    base_labels (of phrases), labels (also of longer notices; both distinct,
    sorted and joined by commas) and score (the largest share of a phrase's or
    notice's words found in order, 0 without any).

    Every row gives one row, also with a null doc_id or repeated. A null text is
    an empty one. Other columns are ignored.
    """
    index = NoticeIndex((*phrases, *notices), word_rarity(documents, (*phrases, *notices)))
    base = set(phrases)

    def scan(doc_id, text) -> Iterator[tuple]:
        words = words_of(text)
        found = list(index.search(words))
        begins = [begin for notice, begin, _ in found if notice in base]
        yield (
            doc_id,
            len(words),
            len(begins),
            min(begins, default=None),
            max(begins, default=None),
            ",".join(sorted({notice.label for notice, _, _ in found if notice in base})),
            ",".join(sorted({notice.label for notice, _, _ in found})),
            max((share for _, _, share in found), default=0.0),
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(
        documents.select("doc_id", "text"),
        scan,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double",
    )
