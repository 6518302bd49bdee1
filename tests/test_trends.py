"""Spikes, topics and groups on small tables with known answers. All people are made up."""

from __future__ import annotations

import datetime as dt

from mailscope.operators.trends import recurring_groups, topic_trends, usage_spikes

from .builders import at, message, messages_df

ANA, BO, CY = "ana@x.test", "bo@x.test", "cy@y.test"


def test_spike_is_measured_against_the_same_weekday(spark):
    rows = [
        message("a", "1", at(2001, 1, 1), ANA, to=[BO, CY]),
        message("b", "2", at(2001, 1, 2), ANA, to=[BO] * 5),
        message("c", "3", at(2001, 1, 8), ANA, to=[BO] * 3),
        message("d", "4", at(2001, 1, 15), ANA, to=[BO] * 8),
        message("e", "5", None, ANA, to=[BO]),
    ]
    got = usage_spikes(messages_df(spark, rows), weeks=2, factor=3).orderBy("date").collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2001, 1, 1), 2, 0.0, True),
        (dt.date(2001, 1, 2), 5, 0.0, True),
        (dt.date(2001, 1, 8), 3, 1.0, False),
        (dt.date(2001, 1, 15), 8, 2.5, True),
    ]


def test_topics_count_files_once_each(spark):
    times = spark.createDataFrame(
        [("a", at(2001, 1, 5)), ("b", at(2001, 1, 31)), ("c", None), ("d", at(2001, 1, 1))],
        "path string, timestamp timestamp",
    )
    labels = spark.createDataFrame(
        [("a", 2, 1), ("a", 2, 1), ("a", 2, 4), ("b", 2, 1), ("c", 2, 4), ("d", 1, 4), ("z", 2, 4)],
        "path string, top_category int, category int",
    )
    got = {tuple(r) for r in topic_trends(times, labels).collect()}
    january = dt.date(2001, 1, 1)
    assert got == {(january, 1, 2, 1.0), (january, 4, 1, 0.5), (None, 4, 1, 1.0)}


def test_groups_ignore_who_sends_and_stored_copies(spark):
    rows = [
        message("a", "1", at(2001, 1, 1), ANA, to=[BO], cc=[CY, None]),
        message("b", "2", at(2001, 1, 2), CY, to=[ANA, BO, BO], cc=None),
        message("c", "2", at(2001, 1, 2), CY, to=[ANA, BO]),
        message("d", "3", at(2001, 1, 3), ANA, to=[BO, "di@x.test"]),
        message("e", "3", at(2001, 1, 3), ANA, to=[BO, "di@x.test"]),
        message("f", None, at(2001, 1, 3), ANA, to=[BO, "di@x.test"]),
        message("g", "4", at(2001, 1, 3), ANA, to=[BO]),
        message("h", "5", at(2001, 1, 3), ANA, to=[BO]),
    ]
    got = recurring_groups(messages_df(spark, rows)).collect()
    assert [tuple(r) for r in got] == [([ANA, BO, CY], 2, 2)]
