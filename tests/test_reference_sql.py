"""Every job that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from mailscope.operators.sql import reference_names, reference_sql
from mailscope.plans import jobs

from .compare import rows_of_duck, rows_of_spark, same_multiset
from .conftest import duck, folder

ORDERED = {
    "top_direct_receivers",
    "top_broadcast_senders",
    "fastest_responses",
    "top_charsets",
    "top_threads",
    "top_connections",
    "thread_exchanges",
    "matched_responses",
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, dataset, name):
    df = getattr(jobs, name)(spark, folder(dataset))
    got = rows_of_spark(df)
    con = duck(dataset)
    want = rows_of_duck(con, reference_sql(name))
    if name in ORDERED:
        assert got == want
    ok, why = same_multiset(got, want)
    assert ok, why


@pytest.mark.parametrize("name", reference_names())
def test_schema_matches_reference(spark, name):
    df = getattr(jobs, name)(spark, folder("sf0.001"))
    con = duck("sf0.001")
    cols = [d[0] for d in con.execute(reference_sql(name)).description]
    assert df.columns == cols
