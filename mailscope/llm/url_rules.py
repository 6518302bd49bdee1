"""Allow and block rules for web addresses, matched by a sorted sweep.

A rule names a host and the start of a path. Written as one key, host labels in
reverse and then the path, a rule stands for the interval of all keys that start
with its own. Intervals of such keys are either nested or apart. So one pass
over rules and addresses in key order finds every match: a rule's start puts it
on top of the stack of active rules, its end takes it off, and an address meets
the stack in force at its place.

A rule also fits subdomains. Each address is therefore looked up once for each
domain around its host, as deep as the rules go.

The sweep runs in slices. Slices begin at interval ends, where the stack is
known, and busy ones are shared out, so no host needs one task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.operators.graph import join_by_key
from mailscope.session import stored

# Interval ends at which the sweep is cut. They only shape the slices.
MAX_CUTS = 1023

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased. Path: from there to ``?``, ``#`` or the end. Both are empty for
    a null address or one without ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def _labels(host: Column) -> Column:
    """Host labels from the top-level domain down."""
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return F.encode(F.concat(F.array_join(labels, "."), F.lit("/"), path), "UTF-8")


def rule_intervals(rules: DataFrame) -> DataFrame:
    """(at, stack): at each interval end, the rules active from there on.

    The stack holds each rule's text, verdict and lengths, the innermost last.
    """
    own = (
        rules.select(_key(_labels(F.col("host")), F.col("path")).alias("at"), "host", "path", "verdict")
        .groupBy("at")
        .agg(
            F.max(
                F.struct(
                    F.length(F.concat("host", "path")).alias("size"),
                    F.length("host").alias("host_size"),
                    F.concat("host", "path").alias("rule"),
                    F.col("verdict"),
                )
            ).alias("top")
        )
    )
    # A rule's stack: the rules whose keys start its own key, itself included.
    starts = own.select("at", F.explode(F.sequence(F.lit(1), F.length("at"))).alias("n"))
    around = starts.select(F.col("at").alias("inner"), F.expr("substring(at, 1, n)").alias("at"), "n")
    stacks = (
        around.join(own, "at")
        .groupBy("inner")
        .agg(F.array_sort(F.collect_list(F.struct("n", "top"))).alias("s"))
        .select(F.col("inner").alias("at"), F.col("s.top").alias("stack"))
    )
    # No text holds the byte FF, so it ends the interval of all longer keys.
    ends = stacks.select(
        F.concat("at", F.lit(b"\xff")).alias("at"),
        F.slice("stack", F.lit(1), F.size("stack") - 1).alias("stack"),
    )
    return stacks.unionByName(ends)


def _slice_of(at: Column, cuts: list[bytes]) -> Column:
    """How many cuts lie at or before a key, by binary search."""
    points = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<binary>")
    steps = F.array(*[F.lit(1 << i) for i in range(len(cuts).bit_length() - 1, -1, -1)] or [F.lit(1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            (low + step <= len(cuts)) & (F.get(points, low + step - 1) <= at), low + step
        ).otherwise(low),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The longest fitting rule and the verdict for the address of every page.

    ``pages`` has page_id and url, ``rules`` has host, path and verdict. A rule
    fits its host and all subdomains where the address's path starts with the
    rule's. The longest host and path wins, then the longer host; of two equal
    rules with different verdicts, the later verdict in the alphabet ("block").
    Addresses that no rule fits get ``default`` and a null rule.

    Columns: page_id, host, path, rule, verdict. Every row gives one row, also
    with a null page_id or address and for repeated rows. Rules with a null in
    any column are ignored, as are other columns. Empty tables are fine.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", F.struct(host.alias("host"), path.alias("path")).alias("place"))
    rules = rules.select("host", "path", "verdict").dropna()
    intervals = stored(rule_intervals(rules), "rule-intervals")
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    cuts = sorted(bytes(r["at"]) for r in intervals.orderBy(F.xxhash64("at")).select("at").take(MAX_CUTS))

    labels = _labels(F.col("place.host"))
    lookups = stored(
        rows.groupBy("place")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))))
        )
        .select("place", "n", _key(F.slice(labels, F.lit(1), F.col("depth")), F.col("place.path")).alias("at"))
        .withColumn("slice", _slice_of(F.col("at"), cuts)),
        "url-lookups",
    )
    # Busy slices are shared out so that each part has a fair share of lookups.
    load = {r["slice"]: r["count"] for r in lookups.groupBy("slice").count().collect()}
    fair = max(1, sum(load.values()) // int(spark.conf.get("spark.sql.shuffle.partitions")))
    parts = F.array(*[F.lit(1 + load.get(i, 0) // fair) for i in range(len(cuts) + 1)])

    met = lookups.withColumn(
        "part", F.pmod(F.xxhash64("place"), F.get(parts, F.col("slice"))).cast("int")
    )
    active = intervals.withColumn("slice", _slice_of(F.col("at"), cuts)).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.get(parts, F.col("slice")) - 1))
    )
    sweep = Window.partitionBy("slice", "part").orderBy("at", F.col("place").isNotNull())
    found = (
        active.unionByName(met, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(F.max(F.get("stack", F.size("stack") - 1)).alias("top"), F.max("n").alias("n"))
    )
    found = stored(found, "url-verdicts")
    return join_by_key(rows, found, "place", "n", pages.count()).select(
        "page_id",
        "place.host",
        "place.path",
        F.col("top.rule").alias("rule"),
        F.coalesce("top.verdict", F.lit(default)).alias("verdict"),
    )


# The same result in DuckDB, for a table ``rules`` (host, path, verdict).
URL_VERDICTS_SQL = """
WITH u AS (
    SELECT page_id, CASE WHEN instr(url, '://') > 0
                         THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), p AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(substr(rest, length(regexp_extract(rest, '^[^/?#]*')) + 1), '^[^?#]*') AS path
    FROM u
)
SELECT page_id, p.host, p.path,
       (SELECT r.host || r.path FROM rules r
        WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
        ORDER BY length(r.host || r.path) DESC, length(r.host) DESC LIMIT 1) AS rule,
       coalesce((SELECT r.verdict FROM rules r
        WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
        ORDER BY length(r.host || r.path) DESC, length(r.host) DESC LIMIT 1), 'allow') AS verdict
FROM p
"""
