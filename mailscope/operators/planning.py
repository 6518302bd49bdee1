"""Figures for capacity planning: people active in any period, and volume to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.timestamps import local_date
from mailscope.operators.deliveries import recipient_slots

# Sketches of 2^14 registers estimate within about 1%.
SKETCH_BITS = 14
PAST_WEEKS = 8


def daily_people(deliveries: DataFrame, zone: str = "UTC") -> DataFrame:
    """(date, senders, receivers): a mergeable sketch of each day's distinct people."""
    dated = deliveries.select(local_date(F.col("tstamp"), zone).alias("date"), "sender", "receiver")
    return dated.where("date IS NOT NULL").groupBy("date").agg(
        F.hll_sketch_agg("sender", SKETCH_BITS).alias("senders"),
        F.hll_sketch_agg("receiver", SKETCH_BITS).alias("receivers"),
    )


def active_people(days: DataFrame, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated distinct senders and receivers of each period, from ``daily_people`` alone.

    Periods are first and last dates, both included; by default every calendar month
    and year that has mail. They may overlap; one without mail gives 0.
    """
    if periods is None:
        year = F.trunc("date", "year")
        spans = F.array(
            F.struct(F.trunc("date", "month").alias("first_date"), F.last_day("date").alias("last_date")),
            F.struct(year.alias("first_date"), F.date_sub(F.add_months(year, 12), 1).alias("last_date")),
        )
        asked = days.select(F.inline(spans))
    else:
        asked = days.sparkSession.createDataFrame(periods, "first_date date, last_date date")
    asked = asked.distinct()
    by_day = asked.select("*", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    merged = by_day.join(days, "date").groupBy("first_date", "last_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders"),
        F.hll_sketch_estimate(F.hll_union_agg("receivers")).alias("receivers"),
    )
    return asked.join(merged, ["first_date", "last_date"], "left").select(
        "first_date",
        "last_date",
        F.coalesce("senders", F.lit(0)).cast("double").alias("senders_est"),
        F.coalesce("receivers", F.lit(0)).cast("double").alias("receivers_est"),
    )


def volume_forecast(messages: DataFrame, start: dt.date, weeks: int = 4) -> DataFrame:
    """(hour_start, forecast): expected recipient slots for each hour of the weeks from ``start`` on.

    The mean volume of the eight weeks before is multiplied by a factor for the
    weekday and one for the hour of day (UTC). Each set of factors is drawn towards 1
    as far as its spread could be chance, so little or patternless mail gives the mean.
    """
    spark = messages.sparkSession
    first = dt.datetime.combine(start, dt.time())

    def hours(begin: dt.datetime, n_weeks: int) -> DataFrame:
        epoch = int(begin.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
        number = spark.range(epoch, epoch + n_weeks * 168).select(F.col("id").alias("hour_number"))
        return number.select("*", (F.col("hour_number") % 24).alias("hour"), (F.floor(F.col("hour_number") / 24) % 7).alias("day"))

    seen = messages.select(
        F.floor(F.unix_seconds("header.timestamp") / 3600).alias("hour_number"), recipient_slots().alias("slots")
    )
    volume = seen.where("hour_number IS NOT NULL").groupBy("hour_number").agg(F.sum("slots").alias("n"))
    # At most 1344 rows from here on.
    past = hours(first - dt.timedelta(weeks=PAST_WEEKS), PAST_WEEKS).join(volume, "hour_number", "left").select(
        "hour", "day", F.coalesce("n", F.lit(0)).cast("double").alias("n")
    )
    mean, spread = past.agg(F.avg("n"), F.var_pop("n")).first()

    def factors(part: str) -> DataFrame:
        means = past.groupBy(part).agg(F.avg("n").alias("mean"), F.count(F.lit(1)).alias("rows"))
        between, rows = means.agg(F.var_samp("mean"), F.avg("rows")).first()
        chance = spread / rows
        trust = max(0.0, 1 - chance / between) if between else 0.0
        return means.select(part, (1 + trust * (F.col("mean") / (mean or 1.0) - 1)).alias(f"{part}_factor"))

    forecast = F.lit(mean) * F.col("hour_factor") * F.col("day_factor")
    return (
        hours(first, weeks)
        .join(factors("hour"), "hour")
        .join(factors("day"), "day")
        .select(F.timestamp_seconds(F.col("hour_number") * 3600).alias("hour_start"), forecast.alias("forecast"))
    )
