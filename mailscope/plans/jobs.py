"""Jobs over an archive folder.

Each job takes a session and the folder holding the archive's Parquet tables
(``mail_files``, ``mail_store``, ``mail_categories``, ``parser_rules``) and
returns the result as a lazy DataFrame. Jobs set the session time zone to UTC
so that collected instants read as UTC; day and hour buckets use the explicit
``zone`` argument either way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators import approx as ap
from mailscope.operators import chats as ch
from mailscope.operators import deliveries as dv
from mailscope.operators import exchanges as ex
from mailscope.operators import graph as gr
from mailscope.operators import influence as inf
from mailscope.operators import ingest as ig
from mailscope.operators import leaks as lk
from mailscope.operators import people as pe
from mailscope.operators import planning as pl
from mailscope.operators import quality as qa
from mailscope.operators import quotes as qu
from mailscope.operators import reports as rp
from mailscope.operators import responses as rs
from mailscope.operators import shares as sh
from mailscope.operators import teams as te
from mailscope.operators import threads as th
from mailscope.operators import topics as tp
from mailscope.operators import trends as tr
from mailscope.plans import catalog as ct
from mailscope.session import scratch_folder, stored, use_utc
from mailscope.sources import views as vw
from mailscope.streaming import reports as sr
from mailscope.streaming.buckets import BucketTable
from mailscope.sources.archive import (
    MAIL_CATEGORIES,
    MAIL_FILES,
    MAIL_STORE,
    PARSER_RULES,
    read_table,
    scan_corpus,
    table_glob,
)
from mailscope.sources import store as st


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's stored messages, loaded (typed instants, non-null lists)."""
    use_utc(spark)
    return st.load_message_store(read_table(spark, folder, MAIL_STORE))


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's delivery table."""
    return dv.explode_recipients(messages(spark, folder))


# Tables


def explode_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries: one row per message, recipient type and distinct address."""
    return deliveries(spark, folder)


def classify_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per message: sender, direct flag by raw lists, recipient slots."""
    return dv.classify_messages(messages(spark, folder))


def reply_latencies(spark: SparkSession, folder: str) -> DataFrame:
    """Replies with a quoted send time, and how long each took."""
    return dv.reply_latencies(messages(spark, folder))


# Numbered reports


def daily_received_per_person(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Distinct messages each person received, per day."""
    return rp.daily_received_per_person(deliveries(spark, folder), zone)


def top_direct_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone ranked by direct messages received."""
    return rp.top_direct_receivers(messages(spark, folder))


def top_broadcast_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Every sender ranked by recipient slots of non-direct mail."""
    return rp.top_broadcast_senders(messages(spark, folder))


def fastest_responses(
    spark: SparkSession, folder: str, k: int = 5, include_negative: bool = False
) -> DataFrame:
    """The k fastest reply latencies, without negative ones unless asked for."""
    return rp.fastest_responses(messages(spark, folder), k, include_negative)


def daily_volume(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Recipient slots per calendar day."""
    return rp.daily_volume(messages(spark, folder), zone)


def hourly_volume(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Recipient slots per hour of day."""
    return rp.hourly_volume(messages(spark, folder), zone)


def daily_direct_sent(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Direct deliveries per sender and day."""
    return rp.daily_direct_sent(messages(spark, folder), zone)


def daily_indirect_sent(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Indirect deliveries per sender and day."""
    return rp.daily_indirect_sent(messages(spark, folder), zone)


def hourly_direct_sent(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Direct deliveries per sender and hour of day."""
    return rp.hourly_direct_sent(messages(spark, folder), zone)


def hourly_indirect_sent(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Indirect deliveries per sender and hour of day."""
    return rp.hourly_indirect_sent(messages(spark, folder), zone)


def daily_direct_received(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Direct deliveries per receiver and day."""
    return rp.daily_direct_received(deliveries(spark, folder), zone)


def daily_indirect_received(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Indirect deliveries per receiver and day."""
    return rp.daily_indirect_received(deliveries(spark, folder), zone)


def hourly_direct_received(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Direct deliveries per receiver and hour of day."""
    return rp.hourly_direct_received(deliveries(spark, folder), zone)


def hourly_indirect_received(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Indirect deliveries per receiver and hour of day."""
    return rp.hourly_indirect_received(deliveries(spark, folder), zone)


def bcc_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bcc deliveries against all deliveries, one row."""
    return rp.bcc_counts(deliveries(spark, folder))


def domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries within and leaving the sender's domain, one row."""
    return rp.domain_counts(deliveries(spark, folder))


def top_charsets(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k charsets of the most delivered messages."""
    return rp.top_charsets(messages(spark, folder), k)


def attachment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages naming an attachment against all messages, one row."""
    return rp.attachment_counts(messages(spark, folder))


def top_threads(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k subject lines with the most replies."""
    return rp.top_threads(messages(spark, folder), k)


def top_connections(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k directed pairs with the most distinct messages."""
    return rp.top_connections(deliveries(spark, folder), k)


# Shares and breakdowns


def traffic_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Bcc, cross-domain and attachment traffic as percentages."""
    m = messages(spark, folder)
    return sh.traffic_shares(m, dv.explode_recipients(m))


def cross_domain_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries leaving the sender's domain, per domain pair."""
    return sh.cross_domain_flows(deliveries(spark, folder))


def bcc_share_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender: bcc deliveries, all deliveries and the share."""
    return sh.bcc_share_by_sender(deliveries(spark, folder))


def cross_domain_share_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender domain: deliveries kept and leaving, share leaving."""
    return sh.cross_domain_share_by_domain(deliveries(spark, folder))


def attachment_share_by_month(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Per month: messages naming an attachment and all messages."""
    return sh.attachment_share_by_month(messages(spark, folder), zone)


def weekday_hour_volume(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Messages and recipient slots per weekday and hour."""
    return sh.weekday_hour_volume(messages(spark, folder), zone)


# People, threads and responses


def direct_and_broadcast_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Who received the most direct and sent the most broadcast mail."""
    return pe.direct_and_broadcast_leaders(messages(spark, folder))


def reciprocal_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs who mailed each other, with counts each way."""
    return pe.reciprocal_connections(deliveries(spark, folder))


def person_activity(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """A profile of every address seen as sender or receiver."""
    m = messages(spark, folder)
    return pe.person_activity(m, dv.explode_recipients(m), zone)


def thread_exchanges(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k threads with the most distinct messages."""
    return th.thread_exchanges(messages(spark, folder), k)


def thread_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every thread: messages, replies, forwards, participants, time span."""
    return th.thread_summary(messages(spark, folder))


def thread_reconstruction(spark: SparkSession, folder: str) -> DataFrame:
    """A thread id for every message, from response links."""
    return th.thread_reconstruction(messages(spark, folder))


def contact_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of people connected by any chain of mail."""
    return gr.contact_components(deliveries(spark, folder))


def contact_influence(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """How central each person is, counting mail from central people for more."""
    return inf.contact_influence(deliveries(spark, folder), damping)


def pair_exchanges(spark: SparkSession, folder: str, gap_seconds: int = 86400) -> DataFrame:
    """Back-and-forth between every two people, split at long pauses."""
    return ex.pair_exchanges(messages(spark, folder), gap_seconds)


def matched_responses_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every original with its earliest matched response."""
    return rs.matched_responses_all(messages(spark, folder))


def matched_responses(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k fastest matched responses."""
    return rs.matched_responses(messages(spark, folder), k)


def responder_latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per responder: responses sent and how fast."""
    return rs.responder_latency_summary(rs.matched_responses_all(messages(spark, folder)))


# Store checks


def duplicate_message_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Message-IDs stored more than once, and how their times differ."""
    return qa.duplicate_message_ids(messages(spark, folder))


def store_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of stored messages breaking the store's expectations."""
    use_utc(spark)
    return qa.store_validation(read_table(spark, folder, MAIL_STORE))


# Approximate answers


def approx_distinct_correspondents(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender, an estimate of distinct receivers."""
    return ap.approx_distinct_correspondents(deliveries(spark, folder))


def approx_daily_distinct_receivers(
    spark: SparkSession, folder: str, zone: str = "UTC"
) -> DataFrame:
    """Per day, an estimate of distinct receivers."""
    return ap.approx_daily_distinct_receivers(deliveries(spark, folder), zone)


def approx_response_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile reply latencies."""
    return ap.approx_response_time_quantiles(messages(spark, folder))


def approx_heavy_connections(
    spark: SparkSession, folder: str, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Directed pairs carrying at least a share of all deliveries."""
    return ap.approx_heavy_connections(deliveries(spark, folder), share, error)


# Ingestion


def _files(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, MAIL_FILES)


def _rules(spark: SparkSession, folder: str) -> ig.ParserRules:
    return ig.load_parser_rules(read_table(spark, folder, PARSER_RULES))


def _current_split(spark: SparkSession, folder: str, skips=()) -> DataFrame:
    return ig.split_headers_body(ig.current_mail_files(_files(spark, folder)), skips)


def _of_current_files(spark: SparkSession, folder: str, step) -> DataFrame:
    return ig.of_current_files(_files(spark, folder), step).drop("modified_at")


def current_mail_files(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each message file."""
    return ig.current_mail_files(_files(spark, folder))


def split_headers_body(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields and raw body of each message file."""
    return _current_split(spark, folder, _rules(spark, folder).skips)


def extract_message_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Message-ID, media type, charset and attachment per file."""
    return _of_current_files(spark, folder, ig.extract_message_metadata)


def normalize_message_times(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """The Date header of each file as a UTC instant."""
    return _of_current_files(
        spark, folder, lambda split: ig.normalize_message_times(split, zone)
    )


def extract_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Sender and recipient lists of each file."""
    return _of_current_files(spark, folder, ig.extract_participants)


def classify_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Reply/forward flags and stripped subject of each file."""
    return _of_current_files(spark, folder, ig.classify_subjects)


def extract_body_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's body without leading blank and header-like lines."""
    rules = _rules(spark, folder)
    return ig.extract_body_text(_current_split(spark, folder, rules.skips), rules)


def extract_quoted_originals(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Sender, time, recipients and subject of quoted originals."""
    return ig.extract_quoted_originals(_current_split(spark, folder), zone)


def link_quoted_originals(spark: SparkSession, folder: str) -> DataFrame:
    """The message each reply quotes, and its true response time."""
    return qu.link_quoted_originals(ig.quoting_messages(_current_split(spark, folder)))


def ingest_mail_corpus(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Accepted messages of the current message files."""
    return ig.ingest_mail_corpus(_files(spark, folder), _rules(spark, folder), zone)


def rejected_messages(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Message files the ingestion rejects, with reasons."""
    return ig.rejected_messages(_files(spark, folder), _rules(spark, folder), zone)


def late_arrivals(
    spark: SparkSession, folder: str, zone: str = "UTC", threshold_seconds: int = 86400
) -> DataFrame:
    """Files written long after their own Date."""
    return ig.late_arrivals(_files(spark, folder), zone, threshold_seconds)


def load_archive_and_report(
    spark: SparkSession,
    folder: str,
    report: int | str = "daily_received_per_person",
    raw_folder: str | None = None,
    zone: str = "UTC",
    options: ig.IngestOptions = ig.DEFAULT_OPTIONS,
) -> DataFrame:
    """Load raw mail into a new message store and run one numbered report on it.

    Files come from the archive's listing or, with ``raw_folder``, from the
    ``.txt`` files of that folder tree. The store goes to a new folder under the
    shared checkpoint folder, rejected files and their reasons beside it.
    """
    use_utc(spark)
    files = scan_corpus(spark, raw_folder) if raw_folder else _files(spark, folder)
    out = scratch_folder(spark, "message-store")
    ig.ingest_to_store(files, _rules(spark, folder), out, zone, options)
    return ct.run_report(report, st.read_messages(spark, f"{out}/status=accepted"), zone=zone)


# Trends


def usage_spikes(
    spark: SparkSession, folder: str, zone: str = "UTC", weeks: int = 8, factor: float = 3
) -> DataFrame:
    """Days with far more mail than usual for their weekday."""
    return tr.usage_spikes(messages(spark, folder), zone, weeks, factor)


def topic_trends(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Labelled message files per month and topic."""
    times = normalize_message_times(spark, folder)
    return tr.topic_trends(times, read_table(spark, folder, MAIL_CATEGORIES), zone)


def recurring_groups(spark: SparkSession, folder: str, min_messages: int = 2) -> DataFrame:
    """Groups of three or more people who keep mailing each other as a whole."""
    return tr.recurring_groups(messages(spark, folder), min_messages)


def frequent_teams(spark: SparkSession, folder: str, min_messages: int = 50) -> DataFrame:
    """Teams who keep appearing together, whoever else is on the messages."""
    return te.frequent_teams(messages(spark, folder), min_messages)


def active_people(
    spark: SparkSession,
    folder: str,
    periods: list[tuple[dt.date, dt.date]] | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Distinct senders and receivers of any period, from one stored sketch for each day."""
    days = stored(pl.daily_people(deliveries(spark, folder), zone), "daily-people")
    return pl.active_people(days, periods)


def volume_forecast(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2002, 6, 3), weeks: int = 4
) -> DataFrame:
    """Expected recipient slots for every hour of the coming weeks."""
    return pl.volume_forecast(messages(spark, folder), start, weeks)


# Moving and guarding mail


def chat_import(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive as an import for a chat service, and return its messages.

    It goes to ``out_dir``, or else to a new folder under the shared checkpoint
    folder, with unusable messages and the reasons beside it."""
    out = out_dir or scratch_folder(spark, "chat-import")
    ch.write_chat_import(messages(spark, folder), out)
    return spark.read.parquet(f"{out}/messages")


def internal_mail_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Internal mail that later left its domain, and the message that took it out."""
    return lk.internal_mail_leaks(messages(spark, folder))


# SQL access and the report catalog


def adhoc_sql_over_views(spark: SparkSession, folder: str, text: str | None = None) -> DataFrame:
    """Register ``emails`` and ``exploded`` for the archive and run ``text``
    (by default a sample joining both views)."""
    vw.register_views(spark, messages(spark, folder))
    return vw.adhoc_sql(spark, text or vw.SAMPLE_SQL)


def report_by_code(spark: SparkSession, folder: str, code: int | str = 1) -> DataFrame:
    """Run one numbered report (by code or name) over the archive."""
    return ct.run_report(code, messages(spark, folder))


def export_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write all twenty reports, each to its own folder, and return a manifest
    (code, name, path, rows). Without ``out_dir`` the reports go to a new
    folder under the shared checkpoint folder."""
    out = out_dir or scratch_folder(spark, "reports")
    written = ct.export_reports(messages(spark, folder), out)
    manifest = [
        (code, name, path, spark.read.parquet(path).count()) for code, name, path in written
    ]
    return spark.createDataFrame(manifest, "code int, name string, path string, rows bigint")


# Streams. Each call runs the stream to the end of the available input in a
# new folder under the shared checkpoint folder (pass ``work`` to resume an
# earlier run), then returns the report it maintains.


def _stream_folder(spark: SparkSession, name: str, work: str | None) -> str:
    return work or scratch_folder(spark, f"stream-{name}")


def _fold_mail_files(spark: SparkSession, folder: str, table: BucketTable, base: str, zone: str) -> None:
    """Bring a bucketed message store up to date with the archive's file listing."""
    use_utc(spark)
    files = sr.read_mail_file_stream(spark, table_glob(folder, MAIL_FILES))
    query = sr.start_message_store(files, _rules(spark, folder), table, f"{base}/checkpoint", zone)
    query.awaitTermination()


def streaming_message_store(
    spark: SparkSession, folder: str, zone: str = "UTC", work: str | None = None
) -> DataFrame:
    """The message store, kept current by a stream over the file listing."""
    base = _stream_folder(spark, "message-store", work)
    table = sr.message_table(f"{base}/store")
    _fold_mail_files(spark, folder, table, base, zone)
    return sr.read_message_store(spark, table).select("path", "header.*", "body.*")


def streaming_daily_volume(
    spark: SparkSession, folder: str, zone: str = "UTC", work: str | None = None
) -> DataFrame:
    """Day totals kept current by a stream over the file listing."""
    base = _stream_folder(spark, "daily-volume", work)
    table = sr.daily_totals(f"{base}/store", zone)
    _fold_mail_files(spark, folder, table, base, zone)
    return sr.read_daily_volume(spark, table)


def streaming_hourly_messages(
    spark: SparkSession, folder: str, zone: str = "UTC", work: str | None = None
) -> DataFrame:
    """Hourly message windows kept current by a stream over the file listing."""
    base = _stream_folder(spark, "hourly-messages", work)
    table = sr.hourly_totals(f"{base}/store")
    _fold_mail_files(spark, folder, table, base, zone)
    return sr.read_hourly_messages(spark, table)


def streaming_daily_received(
    spark: SparkSession, folder: str, zone: str = "UTC", work: str | None = None
) -> DataFrame:
    """Per-person daily receipts kept current by a stream over the store."""
    use_utc(spark)
    base = _stream_folder(spark, "daily-received", work)
    table = sr.receipt_table(f"{base}/receipts")
    store = sr.read_store_stream(spark, table_glob(folder, MAIL_STORE))
    sr.start_daily_received(store, table, f"{base}/checkpoint").awaitTermination()
    return sr.read_daily_received(spark, table, zone)


# Topics


def message_topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A predicted topic for every message file."""
    use_utc(spark)
    rules = _rules(spark, folder)
    parsed = ig.parse_messages(_files(spark, folder), rules)
    categories = read_table(spark, folder, MAIL_CATEGORIES)
    return tp.message_topic_classifier(parsed, categories)


# Message store, as loaded and de-duplicated


def load_message_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored messages with parsed instants."""
    return messages(spark, folder)


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One stored message per Message-ID."""
    return st.dedupe_messages(messages(spark, folder))


def response_rate_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender: originals sent, answered, and the share."""
    m = messages(spark, folder)
    return rs.response_rate_by_sender(m, rs.matched_responses_all(m))


def unanswered_originals(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Per sender and month: originals without a matched response."""
    m = messages(spark, folder)
    return rs.unanswered_originals(m, rs.matched_responses_all(m), zone)


def thread_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Per reconstructed thread and person: messages sent and received."""
    m = messages(spark, folder)
    return th.thread_participants(m, th.thread_reconstruction(m))
