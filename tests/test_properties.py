"""Property tests of the distributed ranks and of dimension tuples against brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.functions.ranking import values_below

values = st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(vals=values, parts=st.integers(1, 5), descending=st.booleans())
def test_values_below_counts_strictly_worse(spark, vals, parts, descending):
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = {r.v: r.n for r in values_below(df, "v", "n", descending, parts).collect()}
    present = [v for v in vals if v is not None]
    want = {v: sum(1 for x in present if (x > v if descending else x < v)) for v in set(present)}
    assert got == want


rows_st = st.lists(st.tuples(st.sampled_from([None, "a", "b", "B", " a"]),
                             st.sampled_from([None, "x", "y"]),
                             st.sampled_from([None, 1, 2])), min_size=0, max_size=30)


@SETTINGS
@given(rows=rows_st)
def test_one_tuple_per_key_rules(spark, rows):
    from salesmart.operators.star import one_tuple_per_key
    df = spark.createDataFrame(rows, "k string, a string, b int")
    out = [tuple(r) for r in one_tuple_per_key(df.distinct(), "k").collect()]
    distinct = set(rows)
    assert set(out) <= distinct and len(out) == len(set(out))
    keys = {r[0] for r in distinct if r[0] is not None}
    assert sorted(r[0] for r in out if r[0] is not None) == sorted(keys)
    assert {r for r in out if r[0] is None} == {r for r in distinct if r[0] is None}


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)),
                               st.one_of(st.none(), st.integers(0, 4))), max_size=30),
       parts=st.integers(1, 4))
def test_many_measures_match_single_measures(spark, rows, parts):
    from salesmart.functions.ranking import values_below_many
    df = spark.createDataFrame(rows, "a int, b int")
    got = {(r._m, float(r._v)): r.below
           for r in values_below_many(df, [("a", True), ("b", False)], parts).collect()}
    a = [r[0] for r in rows if r[0] is not None]
    b = [r[1] for r in rows if r[1] is not None]
    want = {(0, float(-v)): sum(1 for x in a if x > v) for v in set(a)}
    want.update({(1, float(v)): sum(1 for x in b if x < v) for v in set(b)})
    assert got == want
