"""Teams, active people and forecasts against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from mailscope.operators.deliveries import recipient_slots
from mailscope.operators.teams import frequent_teams
from mailscope.plans import jobs

from .builders import at, message, messages_df
from .conftest import folder


def closed_teams(on, least):
    """Every set of three or more people, with those on all of its messages."""
    people = sorted({p for ps in on.values() for p in ps})
    found = {}
    for size in range(3, len(people) + 1):
        for team in combinations(people, size):
            common = [ps for ps in on.values() if ps.issuperset(team)]
            if len(common) >= least and set.intersection(*common) == set(team):
                found[team] = len(common)
    return found


def test_teams_with_changing_extra_people(spark):
    draw = random.Random(2)
    rows, on = [], defaultdict(set)
    for i in range(90):  # made up: a team of three, a fixed list of four, and others
        core = [["ann", "bo", "cy"], ["l1", "l2", "l3", "l4"], draw.sample(["ann", "bo", "l1", "x"], 2)][i % 3]
        people = core + draw.sample(["x", "y", "Bo"], draw.randrange(3))
        draw.shuffle(people)
        cut = draw.randrange(1, len(people) + 1)
        id_ = f"<{i // 2 if i % 10 == 1 else i}>"
        rows.append(message(f"p{i}", id_, at(2001, 1, 1), people[0], people[1:cut] + people[1:2], people[cut:], None))
        on[id_].update(people)
    rows.append(message("none", None, at(2001, 1, 1), "ann", ["bo", "cy"]))
    for least in (5, 20):
        found = {tuple(r["members"]): r["n_messages"] for r in frequent_teams(messages_df(spark, rows), least).collect()}
        assert found == closed_teams(on, least) and found
    assert frequent_teams(messages_df(spark, rows), 500).isEmpty()


def test_teams_with_a_message_to_hundreds_of_people(spark):
    # Made up: everyone is on two messages of their own and one to all.
    everyone = [f"p{i:03}" for i in range(600)]
    rows = [message(f"{p}{i}", f"<{p}{i}>", at(2001, 1, 1), p, [], [], None) for p in everyone for i in range(2)]
    rows.append(message("all", "<all>", at(2001, 1, 1), everyone[0], everyone[1:], [], None))
    rows += [message(f"t{i}", f"<t{i}>", at(2001, 1, 1), "p001", ["p002", "p003"], [], None) for i in range(2)]
    found = frequent_teams(messages_df(spark, rows), 3).collect()
    assert [tuple(r) for r in found] == [(["p001", "p002", "p003"], 3)]


def test_active_people_in_any_period(spark):
    data = folder("sf0.01")
    exact = jobs.deliveries(spark, data).select(F.to_date("tstamp").alias("date"), "sender", "receiver").dropna(subset=["date"]).cache()
    asked = [(dt.date(2000, 1, 15), dt.date(2001, 3, 2)), (dt.date(1990, 1, 1), dt.date(1990, 1, 9))]
    rows = jobs.active_people(spark, data, asked * 2).collect() + jobs.active_people(spark, data).collect()
    years = {r["first_date"] for r in rows if (r["last_date"] - r["first_date"]).days > 363}
    assert len(years) >= 3 and len(rows) == len({(r["first_date"], r["last_date"]) for r in rows})
    for r in rows[:: max(1, len(rows) // 12)] + rows[:2]:
        part = exact.where(F.col("date").between(r["first_date"], r["last_date"]))
        senders, receivers = part.agg(F.count_distinct("sender"), F.count_distinct("receiver")).first()
        for estimate, count in ((r["senders_est"], senders), (r["receivers_est"], receivers)):
            assert abs(estimate - count) <= max(1 if count < 20 else 0, 0.05 * count)


def test_forecast_beats_plain_guesses(spark):
    data, start = folder("sf0.1"), dt.datetime(2002, 6, 3)
    hour = F.date_trunc("hour", "header.timestamp").alias("hour")
    m = jobs.messages(spark, data)
    actual = {r["hour"]: r["n"] for r in m.groupBy(hour).agg(F.sum(recipient_slots()).alias("n")).collect()}
    week = dt.timedelta(weeks=1)
    past = [actual.get(start - dt.timedelta(hours=i + 1), 0) for i in range(8 * 168)]
    rows = jobs.volume_forecast(spark, data).collect()
    assert sorted(r["hour_start"] for r in rows) == [start + dt.timedelta(hours=i) for i in range(4 * 168)]
    errors = [
        sum((guess(r) - actual.get(r["hour_start"], 0)) ** 2 for r in rows)
        for guess in (
            lambda r: r["forecast"], lambda r: actual.get(r["hour_start"] - week, 0), lambda r: sum(past) / len(past)
        )
    ]
    assert errors[0] < min(errors[1:]) and min(r["forecast"] for r in rows) >= 0
    assert {r["forecast"] for r in jobs.volume_forecast(spark, data, dt.date(1970, 6, 1), 1).collect()} == {0.0}
