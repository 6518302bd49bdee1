"""Ingestion: raw message files to the nested message table.

Every step is a DataFrame-to-DataFrame transformation built from column
expressions, so a whole corpus is parsed in one narrow stage: no shuffle, no
Python, one pass over the text. The only shuffle is the choice of each file's
current version. Steps with short results choose it after parsing, so that no
text is shuffled; the others choose it before.

The parser rules (header names that start a known field, header names to
ignore) come from a small configuration table that is read once, with its
size checked, and folded into the expressions as literals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.addresses import address_list, as_address, dropped_tokens, first_address
from mailscope.functions.headers import (
    body_section,
    field_value,
    first_per_name,
    has_repeated_names,
    header_fields,
    header_section,
    section_parts,
    sorted_by_name,
)
from mailscope.functions.subjects import classify_subject
from mailscope.functions.text import empty_to_null, regex_quote, trim_blanks, unix_newlines
from mailscope.functions.timestamps import parse_date_header, parse_quoted_sent
from mailscope.session import stored

MAX_RULES = 10_000


@dataclass(frozen=True)
class IngestOptions:
    """Choices the message table can be built with.

    ``attachment_header``: the header naming an attachment (by default
    ``X-FileName``, which in exported archives names the mailbox file).
    ``lowercase_addresses``: fold addresses to lower case (kept as written by
    default, so the same person may appear under differently cased ids).
    ``line_sep``: separator between kept body lines (``""`` runs them
    together into one line).
    """

    attachment_header: str = "x-filename"
    lowercase_addresses: bool = False
    line_sep: str = "\n"


DEFAULT_OPTIONS = IngestOptions()
QUOTE_MARKER = "-----Original Message-----"


@dataclass(frozen=True)
class ParserRules:
    """Header-handling rules: names that start a known field (``keywords``),
    names to ignore (``skips``) and the fields to extract (``fields``, all if
    none is listed)."""

    keywords: tuple[str, ...] = ()
    skips: tuple[str, ...] = ()
    fields: tuple[str, ...] = ()

    def extracts(self, field: str) -> bool:
        return not self.fields or field in {f.lower() for f in self.fields}


def load_parser_rules(rules: DataFrame, max_rows: int = MAX_RULES) -> ParserRules:
    """Read the rules table (kind, name, seq) into a :class:`ParserRules`.

    The table is configuration, not data: it is collected only after checking
    that it has at most ``max_rows`` rows.
    """
    rows = rules.select("kind", "name", "seq").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"parser rules table has more than {max_rows} rows")

    def names(kind: str) -> tuple[str, ...]:
        of_kind = sorted((r for r in rows if r["kind"] == kind), key=lambda r: r["seq"])
        return tuple(r["name"] for r in of_kind)

    return ParserRules(keywords=names("keyword"), skips=names("skip"), fields=names("field"))


def current_mail_files(files: DataFrame) -> DataFrame:
    """The current version of each message file.

    Keeps paths ending in ``txt`` (so ``.txt.bak`` and ``.cats`` are dropped),
    then one row per path: the greatest ``modified_at``, ties broken by the
    largest ``raw``. Exact repeats collapse on the way. This shuffles the raw
    texts; for short results of the files, :func:`of_current_files` doesn't.
    """
    latest = (
        files.where(F.col("path").endswith("txt"))
        # Few files have several versions, so sorting texts to combine them
        # before the shuffle would gain nothing. The grouping reuses this one.
        .repartition("path")
        .groupBy("path")
        .agg(F.max(F.struct("modified_at", "raw")).alias("v"))
    )
    return latest.select(
        "path", F.col("v.raw").alias("raw"), F.col("v.modified_at").alias("modified_at")
    )


def _split(files: DataFrame, skip_names=(), keep=()) -> DataFrame:
    # Separate projections, so that each expensive intermediate (the split
    # of the whole text, the raw field list, its sorted copy) is computed
    # once per message.
    parts = files.select(
        "path", "modified_at", *keep, section_parts(unix_newlines(F.col("raw"))).alias("_parts")
    )
    sections = parts.select(
        "path",
        "modified_at",
        *keep,
        header_fields(header_section(F.col("_parts")), skip_names).alias("_fields"),
        body_section(F.col("_parts")).alias("body_raw"),
    )
    fields = F.col("_fields")
    sorted_fields = sections.select(
        "*", F.when(has_repeated_names(fields), sorted_by_name(fields)).alias("_by_name")
    )
    return sorted_fields.select(
        "path",
        "modified_at",
        *keep,
        first_per_name(fields, F.col("_by_name")).alias("headers"),
        "body_raw",
    )


def split_headers_body(files: DataFrame, skip_names=()) -> DataFrame:
    """(path, headers, body_raw) of each message file.

    CRLF and LF are alike. See :func:`mailscope.functions.headers.header_fields`
    for the field rules; only the first field of each name is kept, and names
    in ``skip_names`` are dropped.
    """
    return _split(files, skip_names).select("path", "headers", "body_raw")


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed before any later filter.

    Catalyst pushes filters below projections by inlining the projected
    expressions into the condition; for the parsing expressions that would
    run the whole parse twice. A filter cannot move below a generator whose
    output it reads, so the columns are passed through a one-element
    ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def of_all_versions(files: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A parsing ``step`` applied to every version of each message file.

    In the result, ``path`` also holds the version: its time and the text's digest.
    """
    version = F.struct("path", "modified_at", F.sha2("raw", 256).alias("digest")).alias("path")
    mail = files.where(F.col("path").endswith("txt"))
    return step(split_headers_body(mail.select(version, "modified_at", "raw")))


def of_current_files(files: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A parsing ``step`` applied to the current version of each message file.

    Returns path, modified_at and the step's other columns. The current version is
    that of :func:`current_mail_files`, but the step runs first, so only its results
    are shuffled. Texts are read again, and compared, just where different ones of
    a file have the same time.
    """
    results = stored(of_all_versions(files, step), "file-versions")
    columns = [c for c in results.columns if c != "path"]
    versions = results.select("path.*", F.struct(*columns).alias("result"))
    same_time = ["path", "modified_at"]
    tied = (
        versions.groupBy(*same_time)
        .agg((F.min("digest") != F.max("digest")).alias("differ"))
        .where("differ")
        .select(*same_time)
    )
    if not tied.isEmpty():
        # Once written, its size is known: Spark broadcasts it if it is small.
        largest = (
            files.join(stored(tied, "tied-versions"), same_time, "left_semi")
            .groupBy(*same_time)
            .agg(F.sha2(F.max("raw"), 256).alias("largest"))
        )
        versions = versions.join(largest, same_time, "left").where(
            "largest IS NULL OR digest = largest"
        )
    latest = versions.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        F.max_by("result", F.struct("modified_at", "digest")).alias("result"),
    )
    return latest.select("path", "modified_at", "result.*")


def _value(name: str) -> Column:
    return field_value(F.col("headers"), name)


def metadata_columns(
    message_id: Column | None = None, ctype: Column | None = None, filename: Column | None = None
) -> list[Column]:
    """id, content_type, charset and attachment, from the raw header values
    (looked up in ``headers`` when not given)."""
    message_id = _value("message-id") if message_id is None else message_id
    ctype = _value("content-type") if ctype is None else ctype
    filename = _value("x-filename") if filename is None else filename
    charset = F.regexp_replace(
        trim_blanks(F.regexp_extract(ctype, r"(?i)charset=([^;]*)", 1)), r'^"|"$', ""
    )
    return [
        empty_to_null(message_id).alias("id"),
        empty_to_null(trim_blanks(F.substring_index(ctype, ";", 1))).alias("content_type"),
        F.when(ctype.rlike("(?i)charset="), empty_to_null(trim_blanks(charset))).alias("charset"),
        empty_to_null(filename).alias("attachment"),
    ]


def participant_columns(
    values: dict[str, Column] | None = None, lowercase: bool = False
) -> list[Column]:
    """from, to, cc, bcc and dropped (tokens without an address), from the
    raw header values (looked up in ``headers`` when not given)."""
    values = values or {n: _value(n) for n in ("from", "to", "cc", "bcc")}
    if lowercase:
        values = {n: F.lower(v) for n, v in values.items()}
    sender = first_address(values["from"])
    lists = {n: values[n] for n in ("to", "cc", "bcc")}
    return [
        F.when(sender.isNotNull(), as_address(sender)).alias("from"),
        *[address_list(v).alias(n) for n, v in lists.items()],
        sum((dropped_tokens(v) for v in lists.values()), F.lit(0)).cast("int").alias("dropped"),
    ]


def body_text(body: Column, drop_names, line_sep: str = "\n") -> Column:
    """The body without its leading blank and header-like lines.

    Drops lines from the start while each is blank (spaces or tabs only) or
    starts, case-insensitively, with one of ``drop_names`` and a colon.
    Anchored at the start and possessive, so the regex never backtracks.
    """
    names = "|".join(regex_quote(n) for n in drop_names)
    header_like = f"(?i:(?:{names})):[^\\n]*" if names else None
    line = f"(?:[ \\t]*|{header_like})" if header_like else "[ \\t]*"
    text = F.regexp_replace(body, f"^(?:{line}(?:\\n|\\z))*+", "")
    return text if line_sep == "\n" else F.replace(text, F.lit("\n"), F.lit(line_sep))


def quoted_block(body: Column) -> Column:
    """The non-blank lines after the first line holding the quote marker.

    All repeats are possessive, so the regex neither backtracks nor recurses,
    however long the quote."""
    return F.regexp_extract(
        body, regex_quote(QUOTE_MARKER) + r"[^\n]*+((?:\n[^\S\n]*+\S[^\n]*+)*+)", 1
    )


def quoted_columns(zone: str = "UTC", block: Column | None = None) -> list[Column]:
    """sent_at, quoted_from, quoted_to and quoted_subject of the first quoted
    original (``block`` as from :func:`quoted_block`, by default of
    ``body_raw``). Only ``\\n`` ends a line."""
    block = quoted_block(F.col("body_raw")) if block is None else block

    def quoted(name: str) -> Column:
        found = F.regexp_extract_all(block, F.lit(f"(?imd)^{name}:[ \\t]*([^\\n]*)$"), 1)
        return trim_blanks(F.get(found, 0))

    sent = quoted("sent")
    return [
        parse_quoted_sent(sent, zone).alias("sent_at"),
        quoted("from").alias("quoted_from"),
        quoted("to").alias("quoted_to"),
        quoted("subject").alias("quoted_subject"),
    ]


def has_quote() -> Column:
    return F.coalesce(F.col("body_raw").contains(QUOTE_MARKER), F.lit(False))


# One job per ingestion step, each over the current message files.


def extract_message_metadata(split: DataFrame) -> DataFrame:
    return split.select("path", *metadata_columns())


def normalize_message_times(split: DataFrame, zone: str = "UTC") -> DataFrame:
    date_text = _value("date")
    return split.select(
        "path", date_text.alias("date_text"), parse_date_header(date_text, zone).alias("timestamp")
    )


def extract_participants(split: DataFrame) -> DataFrame:
    return split.select("path", *participant_columns())


def classify_subjects(split: DataFrame) -> DataFrame:
    return split.select("path", classify_subject(_value("subject")).alias("subject"))


def extract_body_text(split: DataFrame, rules: ParserRules) -> DataFrame:
    return split.select(
        "path", body_text(F.col("body_raw"), rules.keywords + rules.skips).alias("text")
    )


def extract_quoted_originals(split: DataFrame, zone: str = "UTC") -> DataFrame:
    blocks = split.where(has_quote()).select("path", quoted_block(F.col("body_raw")).alias("_q"))
    return blocks.select("path", *quoted_columns(zone, F.col("_q")))


def quoting_messages(split: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each message file's time, people and subject, beside what it quotes."""
    quotes = split.select(
        "path", "headers", F.when(has_quote(), quoted_block(F.col("body_raw"))).alias("_q")
    )
    return computed_once(
        quotes.select(
            "path",
            parse_date_header(_value("date"), zone).alias("timestamp"),
            *participant_columns(),
            classify_subject(_value("subject"))["text"].alias("subject"),
            *quoted_columns(zone, F.col("_q")),
        )
    )


def parse_messages(
    files: DataFrame,
    rules: ParserRules,
    zone: str = "UTC",
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Every current message file parsed into (path, header, body, issues,
    accepted).

    ``issues`` names what is missing among id, timestamp and sender, plus a
    note when recipient tokens held no address. A message is accepted when
    none of the three is missing.
    """
    return parse_files(current_mail_files(files), rules, zone, options=options).drop(
        "modified_at"
    )


def parse_files(
    files: DataFrame,
    rules: ParserRules,
    zone: str = "UTC",
    keep=(),
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Parse file rows as they are (no version reduction); also keeps
    ``modified_at`` and the columns named in ``keep``. Row-level, so it works
    on streams too. A field that the rules don't extract counts as absent."""
    split = _split(files, rules.skips, keep)
    attachment = options.attachment_header.lower()
    headers = {
        "id": "message-id", "date": "date", "from": "from", "to": "to", "cc": "cc", "bcc": "bcc",
        "subject": "subject", "content_type": "content-type", "attachment": attachment,
    }
    # Raw values first, in their own projection, so that each header lookup
    # and the quoted block run once per message rather than once per use.
    values = split.select(
        "path",
        "modified_at",
        *keep,
        "body_raw",
        *[
            (_value(header) if rules.extracts(field) else F.lit(None).cast("string")).alias(f"_v_{field}")
            for field, header in headers.items()
        ],
        F.when(has_quote(), quoted_block(F.col("body_raw"))).alias("_q"),
    )

    def v(name: str) -> Column:
        return F.col(f"_v_{name}")

    parts = values.select(
        "path",
        "modified_at",
        *keep,
        *metadata_columns(v("id"), v("content_type"), v("attachment")),
        parse_date_header(v("date"), zone).alias("timestamp"),
        *participant_columns(
            {n: v(n) for n in ("from", "to", "cc", "bcc")}, options.lowercase_addresses
        ),
        classify_subject(v("subject")).alias("subject"),
        body_text(F.col("body_raw"), rules.keywords + rules.skips, options.line_sep).alias("text"),
        quoted_columns(zone, F.col("_q"))[0].alias("sent_at"),
    )
    header = F.struct(
        "id", "timestamp", "from", "to", "cc", "bcc", "subject", "content_type", "charset",
        "attachment",
    )
    issues = F.array_compact(
        F.array(
            F.when(F.col("id").isNull(), F.lit("missing_id")),
            F.when(F.col("timestamp").isNull(), F.lit("missing_timestamp")),
            F.when(F.col("from").isNull(), F.lit("missing_sender")),
            F.when(F.col("dropped") > 0, F.concat(F.lit("dropped_recipients:"), F.col("dropped"))),
        )
    )
    accepted = F.col("id").isNotNull() & F.col("timestamp").isNotNull() & F.col("from").isNotNull()
    return computed_once(parts).select(
        "path",
        "modified_at",
        *keep,
        header.alias("header"),
        F.struct("text", "sent_at").alias("body"),
        issues.alias("issues"),
        accepted.alias("accepted"),
    )


def ingest_mail_corpus(
    files: DataFrame,
    rules: ParserRules,
    zone: str = "UTC",
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Accepted messages (path, header, body), with typed instants."""
    return (
        parse_messages(files, rules, zone, options)
        .where("accepted")
        .select("path", "header", "body")
    )


def rejected_messages(files: DataFrame, rules: ParserRules, zone: str = "UTC") -> DataFrame:
    """Message files without an id, a timestamp or a sender, with the reasons."""
    return parse_messages(files, rules, zone).where(~F.col("accepted")).select("path", "issues")


def ingest_to_store(
    files: DataFrame,
    rules: ParserRules,
    out_path: str,
    zone: str = "UTC",
    options: IngestOptions = DEFAULT_OPTIONS,
) -> None:
    """Parse once and write both outcomes under ``out_path``, a new folder:
    ``status=accepted`` (the message store, instants as ISO text) and
    ``status=rejected`` (with ``issues``)."""
    from mailscope.sources.store import to_stored

    parsed = parse_messages(files, rules, zone, options)
    (
        to_stored(parsed.select("path", "header", "body", "issues", "accepted"))
        .withColumn("status", F.when(F.col("accepted"), "accepted").otherwise("rejected"))
        .drop("accepted")
        .write.partitionBy("status")
        .parquet(out_path)
    )


def late_arrivals(
    files: DataFrame, zone: str = "UTC", threshold_seconds: int = 86400
) -> DataFrame:
    """Current message files written more than ``threshold_seconds`` after
    their own Date, with the delay in whole seconds (rounded down)."""
    timed = of_current_files(files, lambda split: normalize_message_times(split, zone))
    delay = F.floor(
        (F.unix_micros(F.col("modified_at")) - F.unix_micros(F.col("timestamp"))) / 1_000_000
    ).cast("bigint")
    return (
        timed.where(F.col("timestamp").isNotNull())
        .select("path", "timestamp", "modified_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > threshold_seconds)
    )
