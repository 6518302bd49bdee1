"""Matching responses to the messages they answer.

A response to an original message ``o`` is a message ``r`` going back from
one of ``o``'s recipients to ``o``'s sender, later than ``o``, whose subject
contains every word of ``o``'s subject; each original keeps its earliest
response. This is the library's only self-join, planned so that no step
pairs up originals with responses wholesale:

1. Messages are reduced to one per Message-ID. Of each, only the recipients stay
   who sent back or got a subject with the longest word of the original. Most mail
   is never answered and ends here, before its texts and ids are shuffled.
2. Originals are exploded to one row per (sender, recipient, word set) -- the
   *key*, shuffled as a hash. Each distinct key picks the word that the fewest
   subjects going back between its two people use.
   Keys are joined to responses, exploded by their words, on (pair, that
   word), and the containment test runs on that small candidate set. The
   join runs once per distinct subject of a pair, not once per message.
3. The earliest qualifying response after each original is an as-of lookup,
   done with running window frames: first within one-hour buckets of a key,
   then, for originals still unanswered, over the per-bucket earliest
   responses of later buckets. Window partitions are therefore bounded by an
   hour of one key's mail or by the number of hours in the archive, never by
   the size of a busy pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.subjects import subject_words
from mailscope.functions.timestamps import local_time, millis_between
from mailscope.operators.people import all_recipient_ids
from mailscope.session import stored
from mailscope.sources.store import dedupe_messages

HOUR_MICROS = 3_600_000_000
KEY = ["key_1", "key_2"]


def narrowed(messages: DataFrame) -> DataFrame:
    """(path, header with id and timestamp, sender, rcpts, subject): only what matching
    needs, so the de-duplication shuffle is small. rcpts has each recipient's id once."""
    header = F.struct(F.col("header.id").alias("id"), F.col("header.timestamp").alias("timestamp"))
    return messages.select(
        "path",
        header.alias("header"),
        F.col("header.from.id").alias("sender"),
        all_recipient_ids().alias("rcpts"),
        F.col("header.subject.text").alias("subject"),
    )


def matching_messages(messages: DataFrame) -> DataFrame:
    """(id, sender, ts, rcpts, words): one row per Message-ID with an id, a
    sender and a time; rcpts excludes the sender; words are sorted."""
    m = dedupe_messages(narrowed(messages))
    return m.where(
        F.col("header.id").isNotNull() & F.col("sender").isNotNull() & F.col("header.timestamp").isNotNull()
    ).select(
        F.col("header.id").alias("id"),
        "sender",
        F.col("header.timestamp").alias("ts"),
        F.filter("rcpts", lambda x: x != F.col("sender")).alias("rcpts"),
        F.array_sort(subject_words(F.col("subject"))).alias("words"),
    )


def _key() -> list[Column]:
    """An original's sender, recipient and words as 128 bits, which tell all keys apart."""
    return [F.xxhash64(F.lit(i), "o_sender", "o_rcpt", "o_words").alias(k) for i, k in enumerate(KEY)]


def _spot(original_sender: str, responder: str, word: str) -> list[Column]:
    """Two people and a word as 64 bits, and the people as 32 more."""
    return [
        F.xxhash64(original_sender, responder, word).alias("spot"),
        F.hash(original_sender, responder).alias("pair"),
    ]


def _in_reach(flat: DataFrame) -> DataFrame:
    """Messages that can take part in a match: (id, sender, ts, words, asked, answered).

    A response has all words of its original, so also the longest. Where a subject
    with that word went back, ``asked`` are the original's recipients who sent it and
    ``answered`` the response's recipients who got it. Until this is known, only
    hashes and row numbers (``n``, and ``at`` for the recipient) are shuffled.
    """
    longest = F.array_max(
        F.transform("words", lambda w: F.named_struct(F.lit("length"), F.length(w), F.lit("word"), w))
    )
    sent = flat.select(
        "n", "sender", "words", longest["word"].alias("longest"), F.posexplode("rcpts").alias("at", "rcpt")
    )
    originals = sent.where(F.size("words") > 0).select(
        "n", "at", F.xxhash64("sender", "rcpt", "longest").alias("spot")
    )
    responses = sent.withColumn("word", F.explode("words")).select(
        "n", "at", F.xxhash64("rcpt", "sender", "word").alias("spot")
    )
    # Read twice below.
    responses = stored(
        responses.join(originals.select("spot").distinct(), "spot", "left_semi"), "shared-words"
    )
    originals = originals.join(responses.select("spot").distinct(), "spot", "left_semi")
    recipients = (
        originals.select("n", F.col("at").alias("asked"))
        .unionByName(responses.select("n", F.col("at").alias("answered")), allowMissingColumns=True)
        .groupBy("n")
        .agg(F.collect_set("asked").alias("asked"), F.collect_set("answered").alias("answered"))
    )

    def people(places: str) -> Column:
        return F.transform(places, lambda at: F.get("rcpts", at)).alias(places)

    return flat.join(recipients, "n").select(
        "id", "sender", "ts", "words", people("asked"), people("answered")
    )


def _earliest_after(rows: DataFrame, partition: list[str], order: Column) -> Column:
    """Running 'nearest later event' over rows sorted newest first."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.last("event", ignorenulls=True).over(w)


def matched_responses_all(messages: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Every original message with its earliest response and the response time.

    Ties between equally early responses go to the smallest response id.
    """
    # Every later step reads these messages, and each would otherwise repeat the
    # de-duplication. The row numbers are fixed once they are written.
    numbered = stored(
        matching_messages(messages).withColumn("n", F.monotonically_increasing_id()), "matching-messages"
    )
    flat = stored(_in_reach(numbered), "messages-in-reach")
    originals = flat.select(
        F.col("id").alias("o_id"),
        F.col("sender").alias("o_sender"),
        F.col("ts").alias("ts"),
        F.col("words").alias("o_words"),
        F.explode("asked").alias("o_rcpt"),
    )
    # Hashes stand for people and words in all shuffles from here on.
    responses = (
        flat.select("id", "sender", "ts", "words", F.explode("answered").alias("rcpt"))
        .select("*", F.explode("words").alias("word"))
        .select(
            *_spot("rcpt", "sender", "word"),
            F.struct(F.col("ts").alias("r_ts"), F.col("id").alias("r_id")).alias("event"),
            F.col("words").alias("r_words"),
        )
    )
    # Counted within a pair, so neither a word common to all mail nor one that
    # a busy pair puts into every subject gathers rows under one key.
    word_use = responses.groupBy("spot").agg(F.count(F.lit(1)).alias("uses"))
    # A key with a word that no response has can't be answered and drops out.
    rarest = (
        originals.select("o_sender", "o_rcpt", "o_words")
        .distinct()
        .select(*_key(), "o_sender", "o_rcpt", "o_words", F.posexplode("o_words").alias("i", "word"))
        # Only the row of the first word takes all words along.
        .select(*KEY, F.when(F.col("i") == 0, F.col("o_words")).alias("o_words"), *_spot("o_sender", "o_rcpt", "word"))
        .join(word_use, "spot")
        .groupBy(*KEY)
        .agg(
            F.min(F.struct("uses", "spot", "pair")).alias("at"),
            F.first("o_words", ignorenulls=True).alias("o_words"),
            F.count(F.lit(1)).alias("known"),
        )
        .where(F.col("known") == F.size("o_words"))
        .select(*KEY, "o_words", "at.spot", "at.pair")
    )
    # Both lookups below read the candidates; compute the join once.
    events = stored(
        rarest.join(responses, ["spot", "pair"])
        .where(F.size(F.array_except(F.col("o_words"), F.col("r_words"))) == 0)
        .select(*KEY, F.col("event.r_ts").alias("ts"), "event"),
        "response-candidates",
    )
    originals = originals.select(*_key(), "o_id", "o_sender", "o_rcpt", "ts").join(
        events.select(*KEY).distinct(), KEY, "left_semi"
    )

    def bucket(ts: Column) -> Column:
        return F.floor(F.unix_micros(ts) / F.lit(bucket_micros))

    # Originals sort after events of the same instant (a response must be
    # strictly later); events of one instant sort by descending id, so the
    # smallest id is the one seen last.
    rows = originals.withColumn("is_original", F.lit(1)).unionByName(
        events.withColumn("is_original", F.lit(0)), allowMissingColumns=True
    ).withColumn("bucket", bucket(F.col("ts")))
    newest_first = [F.desc("ts"), F.desc("is_original"), F.desc("event.r_id")]
    in_bucket = stored(
        rows.withColumn("answer", _earliest_after(rows, [*KEY, "bucket"], newest_first))
        .where(F.col("is_original") == 1)
        .drop("event"),
        "responses-in-bucket",
    )

    answered = in_bucket.where(F.col("answer").isNotNull())
    pending = in_bucket.where(F.col("answer").isNull()).drop("answer")

    # Earliest event of each later bucket, found on a table with one row per
    # (key, bucket): the pending buckets and the buckets holding events.
    first_per_bucket = events.groupBy(*KEY, bucket(F.col("ts")).alias("bucket")).agg(
        F.min("event").alias("event")
    )
    lookup_rows = pending.select(*KEY, "bucket").distinct().select(
        *KEY, "bucket", F.lit(1).alias("is_original"),
        F.lit(None).cast("struct<r_ts:timestamp,r_id:string>").alias("event"),
    ).unionByName(first_per_bucket.select(*KEY, "bucket", F.lit(0).alias("is_original"), "event"))
    later = lookup_rows.withColumn(
        "answer",
        _earliest_after(lookup_rows, KEY, [F.desc("bucket"), F.desc("is_original")]),
    ).where((F.col("is_original") == 1) & F.col("answer").isNotNull())
    from_later = pending.join(later.select(*KEY, "bucket", "answer"), [*KEY, "bucket"])

    cols = ["o_id", "o_sender", "o_rcpt", "ts", "answer"]
    found = answered.select(*cols).unionByName(from_later.select(*cols))
    best = found.groupBy("o_id", "o_sender", F.col("ts").alias("o_ts")).agg(
        F.min(F.struct(F.col("answer.r_ts").alias("r_ts"), F.col("answer.r_id").alias("r_id"),
                       F.col("o_rcpt").alias("responder"))).alias("b")
    )
    return best.select(
        F.col("o_id").alias("original_id"),
        F.col("b.r_id").alias("response_id"),
        F.col("o_sender").alias("sender"),
        F.col("b.responder").alias("responder"),
        millis_between(F.col("b.r_ts"), F.col("o_ts")).alias("response_time_in_millis"),
    )


def matched_responses(messages: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` fastest matched responses, by time and then original id."""
    return (
        matched_responses_all(messages)
        .orderBy(F.asc("response_time_in_millis"), F.asc("original_id"))
        .limit(k)
    )


def responder_latency_summary(matches: DataFrame) -> DataFrame:
    """Per responder: responses sent and their fastest, mean and slowest time."""
    rt = F.col("response_time_in_millis")
    return matches.groupBy("responder").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(rt).alias("min_ms"),
        F.avg(rt).cast("double").alias("avg_ms"),
        F.max(rt).alias("max_ms"),
    )


def response_rate_by_sender(messages: DataFrame, matches: DataFrame) -> DataFrame:
    """Per sender: originals sent (messages with subject words and at least
    one other recipient), how many got a matched response, and the share."""
    flat = matching_messages(messages)
    sent = flat.where((F.size("words") > 0) & (F.size("rcpts") > 0)).groupBy("sender").agg(
        F.count(F.lit(1)).alias("originals")
    )
    answered = matches.groupBy("sender").agg(F.count(F.lit(1)).alias("answered"))
    return (
        sent.join(answered, "sender", "left")
        .select(
            "sender",
            "originals",
            F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered"),
        )
        .withColumn(
            "pct_answered",
            F.round(F.col("answered").cast("decimal(38,0)") * 100 / F.col("originals"), 4).cast(
                "double"
            ),
        )
    )


def unanswered_originals(messages: DataFrame, matches: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per sender and calendar month (of the original, in ``zone``): originals
    that could be answered (subject words and another recipient) and got no
    matched response."""
    flat = matching_messages(messages)
    originals = flat.where((F.size("words") > 0) & (F.size("rcpts") > 0)).select(
        "id", "sender", F.trunc(F.to_date(local_time(F.col("ts"), zone)), "month").alias("month")
    )
    answered = matches.select(F.col("original_id").alias("id"))
    return (
        originals.join(answered, "id", "left_anti")
        .groupBy("sender", "month")
        .agg(F.count(F.lit(1)).alias("unanswered"))
    )
