"""Header-section parsing: unfolding, field lists and field lookup."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions.text import trim_blanks

# A header field name: printable ASCII without spaces or colons.
FIELD_NAME = r"^[!-9;-~]+$"
# The line that ends the header section: empty or white space only. Matched on
# the text with a newline prepended, so the first line is covered too; a blank
# last line without a line end also counts.
HEADER_END = r"\n[^\S\n]*\n|\n[^\S\n]+\z"


def section_parts(text: Column) -> Column:
    """[header text with a leading newline, body] of a message with LF line
    ends, or just [header text] when no line ends the header section.

    The header ends at the first empty or whitespace-only line. Compute this
    once per message (it scans the whole text) and then take
    :func:`header_section` and :func:`body_section` from it.
    """
    return F.split(F.concat(F.lit("\n"), text), HEADER_END, 2)


def header_section(parts: Column) -> Column:
    return F.substring(F.get(parts, 0), 2, 1 << 30)


def body_section(parts: Column) -> Column:
    """Everything after the header-ending line (one trailing line end
    dropped), or null when there is no such line."""
    return F.when(F.size(parts) == 2, F.regexp_replace(F.get(parts, 1), r"\n\z", ""))


def header_fields(head: Column, skip_names: Iterable[str] = ()) -> Column:
    """array<struct<name, value>> of a header section, in file order.

    Continuation lines (starting with a space or tab) are appended to the
    previous line with their leading white space. A line ``NAME:VALUE`` gives
    a field with the lower-cased name and the value trimmed of spaces and
    tabs; other lines are ignored, as are names in ``skip_names``
    (case-insensitive). Repeated names are all kept here; see
    :func:`first_per_name`.
    """
    unfolded = F.regexp_replace(head, r"\n(?=[ \t])", "")
    lines = F.split(unfolded, "\n")
    skip = [n.lower() for n in skip_names]

    def parse(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        ok = line.contains(":") & name.rlike(FIELD_NAME)
        value = F.substring(line, F.length(name) + 2, 1 << 30)
        return F.named_struct(
            F.lit("name"), F.when(ok, F.lower(name)), F.lit("value"), trim_blanks(value)
        )

    parsed = F.transform(lines, parse)
    if not skip:
        return F.filter(parsed, lambda f: f["name"].isNotNull())
    skipped = F.array(*[F.lit(n) for n in skip])
    return F.filter(
        parsed, lambda f: f["name"].isNotNull() & ~F.array_contains(skipped, f["name"])
    )


def has_repeated_names(fields: Column) -> Column:
    names = F.transform(fields, lambda f: f["name"])
    return F.size(F.array_distinct(names)) < F.size(names)


def sorted_by_name(fields: Column) -> Column:
    """Fields sorted by (name, position in the file)."""
    return F.array_sort(
        F.transform(
            fields,
            lambda f, i: F.named_struct(
                F.lit("name"), f["name"], F.lit("pos"), i, F.lit("value"), f["value"]
            ),
        )
    )


def first_per_name(fields: Column, by_name: Column) -> Column:
    """The first field of each name, in file order.

    ``by_name`` is null when no name repeats (``fields`` is then returned as
    it is), else :func:`sorted_by_name` of ``fields`` computed in an earlier
    projection; the first of each run of equal names is kept and the file
    order restored by sorting on position. O(n log n) in the number of fields.
    """
    firsts = F.filter(
        by_name, lambda f, i: (i == 0) | (F.get(by_name, i - 1)["name"] != f["name"])
    )
    in_order = F.array_sort(
        F.transform(
            firsts,
            lambda f: F.named_struct(
                F.lit("pos"), f["pos"], F.lit("name"), f["name"], F.lit("value"), f["value"]
            ),
        )
    )
    deduped = F.transform(
        in_order,
        lambda f: F.named_struct(F.lit("name"), f["name"], F.lit("value"), f["value"]),
    )
    return F.when(by_name.isNull(), fields).otherwise(deduped)


def field_value(headers: Column, name: str) -> Column:
    """Value of the named field (lower-case name), or null when absent."""
    return F.get(F.filter(headers, lambda h: h["name"] == name), 0)["value"]
