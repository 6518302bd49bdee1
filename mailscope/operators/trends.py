"""Trends and habits over time: volume spikes, monthly topics, recurring groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.timestamps import local_date
from mailscope.operators.deliveries import address_list, distinct_ids
from mailscope.operators.reports import daily_volume

TOPIC = 2


def usage_spikes(
    messages: DataFrame, zone: str = "UTC", weeks: int = 8, factor: float = 3
) -> DataFrame:
    """Days whose recipient slots exceed ``factor`` times what is usual.

    Usual is the mean of the same weekday in the ``weeks`` weeks before; days
    without mail count as zero, also those before the first message. The window
    runs over one row per day.
    """
    day = F.unix_date("date")
    before = (
        Window.partitionBy(F.dayofweek("date")).orderBy(day).rangeBetween(-7 * weeks, -1)
    )
    expected = F.coalesce(F.sum("receive_count").over(before), F.lit(0)) / F.lit(weeks)
    return (
        daily_volume(messages, zone)
        .where(F.col("date").isNotNull())
        .withColumn("expected", expected)
        .withColumn("is_spike", F.col("receive_count") > F.col("expected") * factor)
    )


def topic_trends(times: DataFrame, categories: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per month and topic: labelled message files, and their share of the month's.

    ``times`` has one row (path, timestamp) per message file. A file with several
    topics counts in each, so the shares of a month can sum to more than one.
    Files without a usable time form a month of their own, null.
    """
    topics = (
        categories.where(F.col("top_category") == TOPIC)
        .groupBy("path")
        .agg(F.collect_set("category").alias("topics"))
    )
    month = F.trunc(local_date(F.col("timestamp"), zone), "month").alias("month")
    # The null topic added to every file counts the files of the month.
    counts = (
        times.join(topics, "path")
        .select(month, F.explode(F.array_append("topics", F.lit(None).cast("int"))).alias("category"))
        .groupBy("month", "category")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    files = F.max(F.when(F.col("category").isNull(), F.col("n_files"))).over(
        Window.partitionBy("month")
    )
    return counts.withColumn("share", F.col("n_files") / files).where(F.col("category").isNotNull())


def recurring_groups(messages: DataFrame, min_messages: int = 2) -> DataFrame:
    """Groups of three or more people with at least ``min_messages`` messages among them.

    A message's group is everyone it names, sender included, whoever sends and in
    whatever list the others stand. Stored copies of a message count once.
    """
    people = distinct_ids(
        F.concat(
            F.array("header.from"), address_list("to"), address_list("cc"), address_list("bcc")
        )
    )
    return (
        messages.where(F.col("header.id").isNotNull())
        .select(
            F.array_sort(people).alias("members"),
            F.col("header.id").alias("id"),
            F.col("header.from.id").alias("sender"),
        )
        .where(F.size("members") >= 3)
        .groupBy("members")
        .agg(F.countDistinct("id").alias("n_messages"), F.countDistinct("sender").alias("n_senders"))
        .where(F.col("n_messages") >= min_messages)
    )
