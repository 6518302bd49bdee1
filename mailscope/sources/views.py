"""The `emails` and `exploded` SQL views, and ad-hoc SQL over them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mailscope.operators.deliveries import explode_recipients, with_time_columns


def register_views(
    spark: SparkSession, messages: DataFrame, zone: str = "UTC", cache: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Publish ``emails`` (messages plus top-level ``date`` and ``timestamp``)
    and ``exploded`` (the delivery table) as temporary views.

    With ``cache`` the messages are persisted (memory, spilling to disk) so
    that repeated interactive queries skip the scan; the delivery view stays
    lazy, and filters on it are pushed below the fan-out.
    """
    if cache:
        messages = messages.persist(StorageLevel.MEMORY_AND_DISK)
    emails = with_time_columns(messages, zone)
    exploded = explode_recipients(messages)
    emails.createOrReplaceTempView("emails")
    exploded.createOrReplaceTempView("exploded")
    return emails, exploded


def adhoc_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run any Spark SQL statement (over the registered views, or anything else)."""
    return spark.sql(text)


# A sample statement that reads nested fields of `emails` and joins it with
# `exploded`: messages and deliveries per sender domain. Each view is summed
# before the join, so stored copies of a message do not multiply each other.
SAMPLE_SQL = """
SELECT e.sender_domain, e.messages, coalesce(x.deliveries, 0) AS deliveries
FROM (SELECT header.from.domain AS sender_domain, count(DISTINCT path) AS messages
      FROM emails GROUP BY 1) e
LEFT JOIN (SELECT sender_domain, count(receiver) AS deliveries FROM exploded GROUP BY 1) x
  ON x.sender_domain <=> e.sender_domain
"""
