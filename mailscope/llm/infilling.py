"""Rearranging documents so that a model learns to fill in their middle.

A text is a row of units: runs of letters and single other characters. Two cuts
between units part it into prefix, middle and suffix. Counting the units gives
the range of the cuts, and a pattern made for the row, with counted possessive
groups, takes all three parts in one match and writes them in their new order.
Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Marked texts by form, with the groups that a match takes.
REPLACEMENTS = {
    "psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2",
    "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2",
}


def drawn_numbers(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 from the key's SHA-256, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20
) -> DataFrame:
    """Each document as a training text with its middle moved to the end.

    Columns: doc_id, text (never null), n (its units), form, output, prefix_chars
    and middle_chars. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) for ``spm_percent`` of the rearranged texts, or
    ``plain``: the text as it is, for ``plain_percent`` of all documents, empty
    texts and those that hold one of the markers. Lengths count code points and
    are null for plain texts.

    Draws depend on the doc_id alone, so repeated rows give equal results. A null
    text counts as empty, a null doc_id as an empty one. Other columns are ignored.
    """
    cut_a, cut_b, plain, spm = drawn_numbers(F.col("doc_id"), seed)
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    counted = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n")
    )
    cuts = counted.select(
        "*",
        F.least(cut_a % (F.col("n") + 1), cut_b % (F.col("n") + 1)).alias("first"),
        F.greatest(cut_a % (F.col("n") + 1), cut_b % (F.col("n") + 1)).alias("second"),
        F.when((F.col("text") == "") | marked | (plain % 100 >= 100 - plain_percent), "plain")
        .when(spm % 100 < spm_percent, "spm")
        .otherwise("psm")
        .alias("form"),
    )
    # A run of letters is possessive too, so a group never gives back part of a unit.
    unit = "(?:[A-Za-z]++|[^A-Za-z])"
    pattern = F.concat(
        F.lit(f"^({unit}{{"), "first", F.lit(f"}}+)({unit}{{"), F.col("second") - F.col("first"), F.lit("}+)((?s).*+)$")
    )
    replacement = F.when(F.col("form") == "spm", REPLACEMENTS["spm"]).otherwise(REPLACEMENTS["psm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", pattern, replacement)
    )
    parts = cuts.select("doc_id", "text", "n", "form", output.alias("output"))
    first, second = (F.length(part) for part in _parts(F.col("output"), F.col("form"))[:2])
    rearranged = F.col("form") != "plain"
    return parts.select(
        "*",
        F.when(rearranged, first.cast("long")).alias("prefix_chars"),
        F.when(rearranged, second.cast("long")).alias("middle_chars"),
    )


def _parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text, which holds each marker once."""
    front, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    spm = form == "spm"

    def front_part(place: int) -> Column:
        return F.when(spm, F.substring_index(front, PREFIX, place)).otherwise(
            F.substring_index(front, SUFFIX, place)
        )

    one, two = F.substr(front_part(1), F.lit(1 + len(PREFIX))), front_part(-1)
    return F.when(spm, two).otherwise(one), middle, F.when(spm, one).otherwise(two)


def restored(output: Column, form: Column) -> Column:
    """The original text, from a training text and its form."""
    return F.when(form == "plain", output).otherwise(F.concat(*_parts(output, form)))
