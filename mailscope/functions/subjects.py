"""Subject-line expressions: reply and forward flags, thread keys and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions.text import trim_blanks

# Every leading 're:', 'fw:' or 'fwd:' (any case) with the white space after it.
_LEADING_PREFIXES = r"(?i)^(?:(?:re|fwd?):\s*+)++"
# Runs of Unicode letters and decimal digits.
_WORD = r"[\p{L}\p{Nd}]+"


def classify_subject(value: Column) -> Column:
    """struct(text, is_forward, is_reply) of a raw Subject value (null stays null).

    Flags test the trimmed, lower-cased value for a leading 're:' or 'fw:'
    (so 'Fwd: x' is neither and 'Re: FW: x' is only a reply); the text drops
    one such prefix and is trimmed again.
    """
    v = trim_blanks(value)
    low = F.lower(v)
    stripped = trim_blanks(F.regexp_replace(v, r"(?i)^(?:re|fw):", ""))
    return F.when(
        value.isNotNull(),
        F.struct(
            stripped.alias("text"),
            low.startswith("fw:").alias("is_forward"),
            low.startswith("re:").alias("is_reply"),
        ),
    )


def strip_prefixes(text: Column) -> Column:
    """Lower-cased subject without any leading reply/forward prefixes."""
    return F.regexp_replace(F.lower(text), _LEADING_PREFIXES, "")


def thread_key(text: Column) -> Column:
    """Normalised subject grouping a conversation: lower case, every leading
    're:'/'fw:'/'fwd:' removed, white space collapsed, trimmed; null if empty."""
    collapsed = F.trim(F.regexp_replace(strip_prefixes(text), r"\s+", " "))
    return F.nullif(collapsed, F.lit(""))


def subject_words(text: Column) -> Column:
    """Distinct lower-cased words (runs of letters and digits) of a subject,
    after removing leading reply/forward prefixes. Null text gives []."""
    words = F.regexp_extract_all(strip_prefixes(text), F.lit(_WORD), 0)
    return F.coalesce(F.array_distinct(words), F.array().cast("array<string>"))
