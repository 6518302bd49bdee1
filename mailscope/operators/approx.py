"""Approximate answers that stay cheap at any scale.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge map-side, so only small sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.timestamps import local_date
from mailscope.operators.deliveries import reply_latencies


def approx_distinct_correspondents(deliveries: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per non-null sender, an estimate of its distinct receivers."""
    return (
        deliveries.where(F.col("sender").isNotNull())
        .groupBy("sender")
        .agg(F.approx_count_distinct("receiver", rsd).cast("double").alias("receivers_est"))
    )


def approx_daily_distinct_receivers(
    deliveries: DataFrame, zone: str = "UTC", rsd: float = 0.01
) -> DataFrame:
    """Per day in ``zone`` (null a group), an estimate of distinct receivers."""
    return deliveries.groupBy(local_date(F.col("tstamp"), zone).alias("date")).agg(
        F.approx_count_distinct("receiver", rsd).cast("double").alias("receivers_est")
    )


def approx_response_time_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of non-negative reply latencies.

    Each value is an observed latency whose rank is within 1/``accuracy`` of
    the requested one; ``n`` is exact.
    """
    lat = reply_latencies(messages).where(F.col("response_time_in_millis") >= 0)
    q = F.percentile_approx("response_time_in_millis", [0.5, 0.9, 0.99], accuracy)
    return lat.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n",
        F.get("q", 0).cast("bigint").alias("p50"),
        F.get("q", 1).cast("bigint").alias("p90"),
        F.get("q", 2).cast("bigint").alias("p99"),
    )


def approx_heavy_connections(
    deliveries: DataFrame, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Directed pairs carrying at least ``share`` of all deliveries.

    Pair counts are aggregated map-side before the shuffle, which is what
    keeps a hot pair cheap; the total comes from a scalar subquery over the
    same deliveries. Counts are exact, so every pair at or above the share is
    returned, none below ``share - error``, and ``n_est`` is the true count.
    """
    kept = deliveries.where(F.col("sender").isNotNull() & F.col("receiver").isNotNull())
    total = kept.agg(F.count(F.lit(1))).scalar()
    return (
        kept.groupBy("sender", "receiver")
        .agg(F.count(F.lit(1)).alias("n_est"))
        .where(F.col("n_est") >= total * F.lit(share))
    )
