"""Chat imports, and internal mail that leaves its domain."""

from __future__ import annotations

import random
from datetime import timedelta

from mailscope.operators.chats import chat_messages, unusable_messages, write_chat_import
from mailscope.operators.leaks import internal_mail_leaks

from .builders import at, message, messages_df


def test_conversations_threads_and_watchers(spark, tmp_path):
    # All people and subjects are made up for the test.
    rows = [
        message("a", "<1>", at(2001, 1, 1), "ann", to=["bo", None], subject="Plan", text="x"),
        message("b", "<2>", at(2001, 1, 9), "bo", to=["ann"], bcc=["cy", "ann"], subject="RE: plan"),
        message("c", "<0>", at(2001, 1, 9), "bo", to=["ann"], subject="re:"),
        message("d", "<3>", at(2001, 1, 2), "ann", to=["bo"], cc=["cy"], subject="plan"),
        message("e", "<3>", at(2001, 1, 1), "ann", to=None, cc=None, bcc=None, subject="plan"),
        message("f", None, None, "ann", to=["bo"]),
        message("g", "<4>", at(2001, 1, 1), None, to=["bo"]),
    ]
    mail = messages_df(spark, rows)
    got = {r.id: r for r in chat_messages(mail).collect()}
    assert {i: (r.kind, r.members, r.watchers, r.position, r.thread_id) for i, r in got.items()} == {
        "<1>": ("direct", ["ann", "bo"], [], 1, "<1>"),
        "<0>": ("direct", ["ann", "bo"], [], 2, "<0>"),
        "<2>": ("direct", ["ann", "bo"], ["cy"], 3, "<1>"),
        "<3>": ("direct", ["ann"], [], 1, "<3>"),
    }
    assert {r.path: r.reasons for r in unusable_messages(mail).collect()} == {
        "f": ["missing_id", "missing_timestamp"],
        "g": ["missing_sender"],
    }
    write_chat_import(mail, str(tmp_path / "import"))
    assert spark.read.parquet(str(tmp_path / "import/messages")).count() == 4
    assert spark.read.parquet(str(tmp_path / "import/unusable")).count() == 2


def first_leaks(mail):
    """Follows every chain from every internal message."""
    def domains(m):
        return {p.split("@")[1] for p in m["to"]}

    found = {}
    for start in mail:
        home = start["sender"].split("@")[1]
        if domains(start) != {home}:
            continue
        steps, edge = {start["id"]: 0}, [start]
        while edge:
            reached = [
                b for b in mail if b["id"] not in steps and b["reply"]
                and any(b["ts"] > a["ts"] and b["sender"] in {a["sender"], *a["to"]} for a in edge)
            ]
            steps |= {b["id"]: steps[edge[0]["id"]] + 1 for b in reached}
            edge = reached
        out = [m for m in mail if m["id"] in steps and domains(m) - {home}]
        if out:
            leak = min(out, key=lambda m: (m["ts"], m["id"]))
            found[start["id"]] = (home, leak["id"], leak["sender"], leak["ts"], steps[leak["id"]])
    return found


def test_leaks_equal_a_search_of_all_chains(spark):
    longest = 0
    for seed in range(3):
        draw = random.Random(seed)  # made-up mail between two domains, with equal times
        people = [f"p{i}@in.example" for i in range(14)] + ["q1@out.example", "q2@out.example"]
        mail = []
        for i in range(70):
            sender = draw.choice(people)
            own = [p for p in people if p.split("@")[1] == sender.split("@")[1]]
            to = draw.sample(own if draw.random() < 0.93 else people, draw.choice([1, 1, 2]))
            when = at(2001, 1, 1) + timedelta(minutes=20 * draw.randrange(60))
            mail.append({"id": f"<{i}>", "ts": when, "sender": sender, "to": to, "reply": draw.random() < 0.8})
        rows = [
            message(m["id"], m["id"], m["ts"], m["sender"], to=m["to"], subject="Re: x" if m["reply"] else "x")
            for m in mail
        ]
        got = internal_mail_leaks(messages_df(spark, rows)).collect()
        want = first_leaks(mail)
        assert {r.id: (r.domain, r.leak_id, r.leaked_by, r.left_at, r.n_steps) for r in got} == want
        assert len(got) == len(want)
        longest = max([longest, *(w[-1] for w in want.values())])
    assert longest > 2


def test_no_mail_leaks_nothing(spark):
    assert internal_mail_leaks(messages_df(spark, [])).count() == 0
    assert chat_messages(messages_df(spark, [])).count() == 0
