"""Teams of people who keep appearing together on mail."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.operators.deliveries import address_list
from mailscope.session import stored

SETS = "items array<long>, freq long"


def closed_sets(item: int, n: int, others: list[tuple[int, int]], least: int) -> Iterator[tuple[list[int], int]]:
    """All closed sets of an item and others, with the number of messages they share.

    ``others`` holds each other item with its messages among the item's ``n``, as the
    bits of a number. Each closed set is found once, from the last item that it needs
    (Uno et al., "LCM: an efficient algorithm for enumerating frequent closed item sets").
    """
    full = [i for i, bits in others if bits.bit_count() == n]
    others = [(i, bits) for i, bits in others if least <= bits.bit_count() < n]
    open_ = [([item, *full], n, others, len(others))]
    while open_:
        found, freq, others, end = open_.pop()
        yield found, freq
        for place in range(end):
            last, bits = others[place]
            shared = bits.bit_count()
            always, further, before = [last], [], 0
            for k, (other, its) in enumerate(others):
                if k == place:
                    continue
                both = its & bits
                count = both.bit_count()
                if count == shared:
                    if k > place:
                        break
                    always.append(other)
                elif count >= least:
                    further.append((other, both))
                    before += k < place
            else:
                open_.append((found + always, shared, further, before))


def _sets_of_item(least: int):
    """The closed sets of an item and more frequent ones, from the item's messages."""

    def sets(table: pa.Table) -> pa.Table:
        before = table["before"].combine_chunks()
        items = before.flatten().to_numpy()
        rows = np.repeat(np.arange(len(before)), before.value_lengths().to_numpy())
        order = np.argsort(items, kind="stable")
        names, starts = np.unique(items[order], return_index=True)
        others = []
        for name, on in zip(names.tolist(), np.split(rows[order], starts[1:]), strict=False):
            if len(on) >= least:
                bits = np.zeros(len(before), np.uint8)
                bits[on] = 1
                others.append((name, int.from_bytes(np.packbits(bits).tobytes())))
        n = pc.sum(table["times"]).as_py()
        found = list(closed_sets(table["item"][0].as_py(), n, others, least))
        items = pa.array([sorted(s) for s, _ in found], pa.list_(pa.int64()))
        return pa.table({"items": items, "freq": pa.array([f for _, f in found], pa.int64())})

    return sets


def frequent_teams(messages: DataFrame, min_messages: int = 50) -> DataFrame:
    """(members, n_messages): sets of three or more people who are together on at least
    ``min_messages`` messages, with no further person on every one of these.

    A message is a Message-ID, with the people of all its stored copies; who sends
    and who else is on it don't matter. People who are on exactly the same messages
    count as one item. Items are numbered from the most frequent on, and each item's
    messages are searched apart for closed sets of it and items before it, so a task
    holds one item's messages, and long recipient lists are no deeper than short ones.
    """
    ids = F.transform(F.concat(*[address_list(n) for n in ("to", "cc", "bcc")]), lambda a: a["id"])
    people = F.concat(F.array("header.from.id"), ids)
    on = stored(
        messages.where("header.id IS NOT NULL")
        .select(F.col("header.id").alias("id"), F.explode(people).alias("person"))
        .where("person IS NOT NULL")
        .distinct(),
        "people-on-messages",
    )
    # Two hash sums tell apart the sets of messages that people are on.
    same = [F.sum(F.xxhash64(F.lit(i), "id").cast("decimal(38,0)")).alias(f"sum_{i}") for i in (1, 2)]
    groups = (
        on.groupBy("person")
        .agg(F.count(F.lit(1)).alias("n"), *same)
        .where(F.col("n") >= min_messages)
        .groupBy("n", "sum_1", "sum_2")
        .agg(F.sort_array(F.collect_list("person")).alias("group"))
        .select("n", F.col("group")[0].alias("first"), "group")
    )
    items = stored(
        groups.orderBy(F.desc("n"), "first").select(
            F.monotonically_increasing_id().alias("item"), "first", "group"
        ),
        "people-always-together",
    )
    baskets = (
        on.join(items.select("item", F.col("first").alias("person")), "person")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    places = stored(baskets, "message-baskets").select("items", F.posexplode("items").alias("place", "item"))
    first = places.where("place = 0").groupBy("item").agg(F.count(F.lit(1)).alias("times"))
    occurrences = places.where("place > 0").select(
        "item", F.expr("slice(items, 1, place)").alias("before"), F.lit(1).cast("long").alias("times")
    ).unionByName(first.select("item", F.array().cast("array<long>").alias("before"), "times"))
    # The search takes long for few bytes, so its tasks are not merged by size.
    tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searched = occurrences.repartition(tasks, "item").groupBy("item")
    sets = stored(searched.applyInArrow(_sets_of_item(min_messages), SETS), "closed-sets")
    # An item's sets are closed among the items before it. One with a later item on
    # just as many messages is that larger set without its last item.
    hidden = sets.where("size(items) > 1").select(F.expr("slice(items, 1, size(items) - 1)").alias("items"), "freq")
    return (
        sets.join(hidden.distinct(), ["items", "freq"], "left_anti")
        .select("items", "freq", F.explode("items").alias("item"))
        .join(items, "item")
        .groupBy("items", "freq")
        .agg(F.sort_array(F.flatten(F.collect_list("group"))).alias("members"))
        .where(F.size("members") >= 3)
        .select("members", F.col("freq").alias("n_messages"))
    )
