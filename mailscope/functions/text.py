"""Small text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unix_newlines(col: Column) -> Column:
    """Turn CRLF line ends into LF."""
    return F.regexp_replace(col, "\r\n", "\n")


def trim_blanks(col: Column) -> Column:
    """Trim spaces and tabs (only) from both ends."""
    return F.btrim(col, F.lit(" \t"))


def empty_to_null(col: Column) -> Column:
    """An empty string becomes null."""
    return F.nullif(col, F.lit(""))


def regex_quote(text: str) -> str:
    """Quote text for use inside a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"
