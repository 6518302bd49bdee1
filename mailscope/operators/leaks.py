"""Internal mail that replies and forwards later took out of the organisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.subjects import thread_key
from mailscope.operators.deliveries import address_list, distinct_ids
from mailscope.session import stored
from mailscope.sources.store import first_usable_copies

HOUR_MICROS = 3_600_000_000
# People of one domain who know of a thread.
KNOWER = ["thread_key", "domain", "person"]


def _is_passed_on() -> Column:
    """True for replies and forwards, by their flags or their subject's prefix."""
    subject = F.col("header.subject")
    return (
        F.coalesce(subject["is_reply"], F.lit(False))
        | F.coalesce(subject["is_forward"], F.lit(False))
        | F.coalesce(subject["text"].rlike(r"(?i)^\s*(?:re|fwd?):"), F.lit(False))
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Messages with a subject and a recipient, one row for each id.

    ``inside`` is the domain that all recipients share, null if they differ;
    ``people`` are the sender and the recipients.
    """
    to = F.filter(
        F.concat(*[address_list(n) for n in ("to", "cc", "bcc")]), lambda a: a["id"].isNotNull()
    )
    domains = F.transform(to, lambda a: F.coalesce(a["domain"], F.lit("")))
    return first_usable_copies(
        messages,
        F.coalesce("header.from.domain", F.lit("")).alias("sender_domain"),
        F.when(F.array_min(domains) == F.array_max(domains), F.array_min(domains)).alias("inside"),
        F.size(to).alias("n_to"),
        distinct_ids(F.concat(F.array("header.from"), to)).alias("people"),
        thread_key(F.col("header.subject.text")).alias("thread_key"),
        _is_passed_on().alias("passed_on"),
    ).where("thread_key IS NOT NULL AND n_to > 0")


def _first_later(known: DataFrame, events: DataFrame) -> DataFrame:
    """``known`` with the smallest ``leak`` among the same knower's later events.

    Both tables have the columns of ``KNOWER`` and ``at``. Events of the same hour
    are searched one by one, later hours by their smallest leak, so no task sorts
    all that a busy person sent.
    """
    rows = known.withColumn("leak", F.lit(None).cast(events.schema["leak"].dataType)).unionByName(
        events.withColumn("id", F.lit(None).cast("string"))
    ).withColumn("hour", F.floor(F.col("at") / F.lit(HOUR_MICROS)))

    def later(partition: list[str], order: str) -> Column:
        # Newest first, so what precedes a row by one or more is strictly later.
        w = Window.partitionBy(*partition).orderBy(F.desc(order))
        return F.min("leak").over(w.rangeBetween(Window.unboundedPreceding, -1))

    hours = (
        rows.groupBy(*KNOWER, "hour")
        .agg(F.min("leak").alias("leak"))
        .select(*KNOWER, "hour", later(KNOWER, "hour").alias("in_later_hour"))
    )
    return (
        rows.withColumn("in_hour", later([*KNOWER, "hour"], "at"))
        .where("id IS NOT NULL")
        .join(hours, [*KNOWER, "hour"])
        .select("id", F.least("in_hour", "in_later_hour").alias("leak"))
        .where("leak IS NOT NULL")
    )


def internal_mail_leaks(messages: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Internal messages that got out, with the message that first took them out.

    An internal message goes only to people of its sender's domain. Whoever sent
    or received it passes it on with any later reply or forward on the subject,
    and so do the people who receive that. The result has a row for each internal
    message that reaches another domain so: id, domain, leak_id (the earliest
    message that takes it outside, then the smallest id), leaked_by, left_at and
    n_steps, the fewest replies and forwards on the way.

    Up to its first leak a message stays inside its domain. Each round therefore
    finds, for all inside messages at once, the first leak that one more step
    leads to, and is written to the shared folder. Every further step needs a
    new person, so there are never more rounds than people on a subject.
    """
    mail = stored(
        thread_messages(messages).withColumn("at", F.unix_micros("timestamp")), "thread-messages"
    )
    inside = mail.where("inside != ''").withColumnRenamed("inside", "domain")
    known = inside.select("thread_key", "domain", F.explode("people").alias("person"), "at", "id")
    leak = F.struct(
        F.col("timestamp").alias("left_at"),
        F.col("id").alias("leak_id"),
        F.lit(0).alias("n_steps"),
        F.col("sender").alias("leaked_by"),
    )
    exits = mail.where("passed_on").select(
        "thread_key", F.col("sender").alias("person"), "at", "inside", leak.alias("leak")
    )
    exits = stored(
        known.select(*KNOWER)
        .distinct()
        .join(exits, ["thread_key", "person"])
        .where("inside IS NULL OR inside != domain")
        .select(*KNOWER, "at", "leak"),
        "ways-out",
    )
    # Only subjects with a way out matter from here on.
    leaky = exits.select("thread_key", "domain").distinct()
    known = stored(known.join(leaky, ["thread_key", "domain"], "left_semi"), "knowers")
    relays = inside.where("passed_on").select(
        "thread_key", "domain", F.col("sender").alias("person"), "at", "id"
    )
    one_more = F.col("leak").withField("n_steps", F.col("leak.n_steps") + 1)
    events, last = exits, None
    for _ in range(max_rounds):
        found = stored(
            _first_later(known, events).groupBy("id").agg(F.min("leak").alias("leak"))
            .select("id", one_more.alias("leak")),
            "leaks",
        )
        if last is not None and found.join(last, ["id", "leak"], "left_anti").isEmpty():
            break
        last = found
        events = exits.unionByName(relays.join(found, "id").select(*KNOWER, "at", "leak"))
    else:
        raise RuntimeError(f"leaks were still being found after {max_rounds} rounds")
    return (
        inside.where("sender_domain = domain")
        .join(found, "id")
        .select("id", "domain", "leak.leak_id", "leak.leaked_by", "leak.left_at", "leak.n_steps")
    )
