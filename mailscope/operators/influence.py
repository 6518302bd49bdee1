"""How central each person is in the mail network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mailscope.operators.graph import join_by_key
from mailscope.session import scratch_folder, stored


def contact_influence(
    deliveries: DataFrame, damping: float = 0.85, error: float = 0.0005, max_rounds: int = 500
) -> DataFrame:
    """(address, score): the share of visits that an endless walk along mail pays each person.

    With probability ``damping`` the walk follows a link from the current person to
    someone they mailed, in proportion to the number of distinct messages; otherwise,
    or if there is no link, it goes on with anyone. Scores sum to 1 and each lies
    within ``error`` of its exact value, as a share of it. Deliveries without sender
    or receiver play no part; mail to oneself adds no link but keeps the person.

    Scores are the sum of what the walk's start contributes after 0, 1, 2, ... steps.
    Each round adds one step. Once steps shrink evenly for everyone, the rest of the
    sum lies between two geometric series, and the rounds end when these are close.
    Two neighbouring steps are looked at together, so links that only lead back and
    forth don't keep the rounds going.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = deliveries.sparkSession
    known = deliveries.where("sender IS NOT NULL AND receiver IS NOT NULL")
    # Hash-aggregated by message first, so a busy pair is counted map-side.
    links = stored(
        known.groupBy("sender", "receiver").agg(
            (F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))).alias("weight")
        ),
        "mail-links",
    )
    out = links.where("sender != receiver").groupBy("sender").agg(
        F.sum("weight").alias("total"), F.count(F.lit(1)).alias("n_links")
    )
    people = stored(
        links.select(F.explode(F.array("sender", "receiver")).alias("id"))
        .distinct()
        .join(out, F.col("id") == F.col("sender"), "left")
        .select("id", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n_links", F.lit(0)).alias("n_links")),
        "mail-people",
    )
    n = people.count()
    if not n:
        return spark.createDataFrame([], "address string, score double")
    links = links.where("sender != receiver").select(F.col("sender").alias("id"), "receiver", "weight")
    n_links = links.count()

    # step: what the latest step contributes; pair: the latest two together.
    step = people.select(
        "*", F.lit((1 - damping) / n).alias("step"), F.lit(None).cast("double").alias("pair"), F.lit(0.0).alias("before")
    )
    idle = (1 - damping) / n * people.where("n_links = 0").count()
    for _ in range(max_rounds):
        sent = join_by_key(links, step.where("n_links > 0"), "id", "n_links", n_links)
        received = sent.groupBy(F.col("receiver").alias("id")).agg(
            (F.sum(F.col("step") * F.col("weight") / F.col("total")) * damping).alias("received")
        )
        new = F.coalesce("received", F.lit(0.0)) + damping * idle / n
        moved = step.join(received, "id", "left").select(
            "id",
            "total",
            "n_links",
            new.alias("step"),
            (new + damping * F.col("step")).alias("pair"),
            F.col("pair").alias("earlier"),
            (F.col("before") + F.col("step")).alias("before"),
        )
        shrinks = F.when(F.col("earlier") > 0, F.col("pair") / F.col("earlier"))
        seen = Observation()
        path = scratch_folder(spark, "influence")
        moved.observe(
            seen,
            F.min(shrinks).alias("least"),
            F.max(shrinks).alias("most"),
            F.sum(F.when(F.col("n_links") == 0, F.col("step"))).alias("idle"),
            F.max(F.col("pair") / F.col("before")).alias("share"),
        ).write.parquet(path)
        step = spark.read.schema(moved.schema).parquet(path)
        idle = seen.get["idle"] or 0.0
        least, most = seen.get["least"], seen.get["most"]
        if most is not None and most < 1:
            # All later pairs sum to the latest one, times something between these.
            low, high = least / (1 - least), most / (1 - most)
            if (high - low) / 2 / (1 + damping) * seen.get["share"] <= error / 2:
                rest = (F.col("step") + F.col("pair") * (low + high) / 2) / (1 + damping)
                return _scores(step, F.col("before") + rest)
        if seen.get["share"] == 0:
            return _scores(step, F.col("before"))
    raise RuntimeError(f"scores did not settle in {max_rounds} rounds")


def _scores(step: DataFrame, score) -> DataFrame:
    summed = step.select(F.col("id").alias("address"), score.alias("score"))
    whole = summed.agg(F.sum("score")).first()[0]
    return summed.withColumn("score", F.col("score") / whole)
