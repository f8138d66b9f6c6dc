"""Frequency dictionaries, one-hot lists, sorted codes and lookups, and the distributed prefix
sum under them, checked against small hand-worked tables and brute force."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from incident_analytics.operators import dictionary
from incident_analytics.operators.ordering import exclusive_prefix_sum


def _values(spark, values, name="x"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                 f"stop_id long, {name} string").withColumn("charge", F.lit("c"))


def test_rank_by_count_then_value(spark):
    rows = _values(spark, ["b", "a", "c", "c", "", "B"])
    d = dictionary.frequency_dictionaries(rows, ["x"])
    got = {r["value"]: r["index"] for r in d.collect()}
    assert got == {"c": 0.0, "": 1.0, "B": 2.0, "a": 3.0, "b": 4.0}


def test_null_counts_as_empty_string(spark):
    rows = _values(spark, [None, "", "a"])
    got = {r["value"]: (r["rows"], r["index"])
           for r in dictionary.frequency_dictionaries(rows, ["x"]).collect()}
    assert got == {"": (2, 0.0), "a": (1, 1.0)}


def test_index_and_decode_round_trip(spark):
    rows = _values(spark, ["b", "a", None, "c", "c", "a", "a"])
    d = dictionary.frequency_dictionaries(rows, ["x"])
    indexed = dictionary.index_columns(rows, d, ["x"])
    by_id = {r["stop_id"]: r["x_index"] for r in indexed.collect()}
    assert by_id == {0: 3.0, 1: 0.0, 2: 2.0, 3: 1.0, 4: 1.0, 5: 0.0, 6: 0.0}
    decoded = dictionary.decode_columns(indexed, d, ["x"])
    assert {r["stop_id"]: r["x"] for r in decoded.collect()} == \
        {0: "b", 1: "a", 2: "", 3: "c", 4: "c", 5: "a", 6: "a"}


def test_one_hot_drops_last_category(spark):
    rows = _values(spark, ["b", "a", "c", "c", "B"], "dl_state")
    d = dictionary.frequency_dictionaries(rows, ["dl_state"], with_size=True)
    got = {r["dl_state"]: r["dl_state_vec"]
           for r in dictionary.one_hot(rows, d, "dl_state").collect()}
    assert got == {"c": [1.0, 0.0, 0.0], "B": [0.0, 1.0, 0.0],
                   "a": [0.0, 0.0, 1.0], "b": [0.0, 0.0, 0.0]}


def test_one_hot_single_category_is_empty(spark):
    rows = _values(spark, ["MD", "MD"], "dl_state")
    d = dictionary.frequency_dictionaries(rows, ["dl_state"], with_size=True)
    assert [r["dl_state_vec"] for r in dictionary.one_hot(rows, d, "dl_state").collect()] == \
        [[], []]


def test_sorted_codes_keep_repeats(spark):
    rows = _values(spark, ["VA", "MD", "MD", "DC", None], "state")
    got = {r["state"]: (r["rows"], r["code"])
           for r in dictionary.sorted_codes(rows, "state").collect()}
    assert got == {"DC": (1, 0), "MD": (2, 1), "VA": (1, 3)}


def _probes(spark, probes):
    return spark.createDataFrame([(i, p) for i, p in enumerate(probes)],
                                 "probe_id long, probe string")


def _lookup(spark, states, probes):
    out = dictionary.sorted_lookup(_values(spark, states, "state"), _probes(spark, probes))
    return [r["position"] for r in out.orderBy("probe_id").collect()]


def test_sorted_lookup_removes_one_blank(spark):
    assert _lookup(spark, ["VA", " ", "MD", "DC"], ["MD", "NY", " ", None]) == [1, -1, -1, -1]
    assert _lookup(spark, [" ", " ", "MD"], ["MD", " "]) == [1, 0]


def test_sorted_lookup_without_blank_removes_nothing(spark):
    assert _lookup(spark, ["VA", "MD"], ["VA", "MD", ""]) == [1, 0, -1]


def brute_lookup(states, probes):
    values = sorted(s for s in states if s is not None)
    if " " in values:
        values.remove(" ")
    return [values.index(p) if p is not None and p in values else -1 for p in probes]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["MD", "md", " ", "", "VA", "  ", "é", "Z", None]),
                max_size=40),
       st.lists(st.sampled_from(["MD", " ", "", "VA", "XX", None, "é"]), min_size=1,
                max_size=6))
def test_sorted_lookup_matches_brute_force(spark, states, probes):
    assert _lookup(spark, states, probes) == brute_lookup(states, probes)


def test_prefix_sum_matches_brute_force_over_many_slices(spark):
    rnd = random.Random(7)
    rows = [(g, f"v{rnd.randrange(5000):05d}-{i}", rnd.randrange(1, 9))
            for i in range(3000) for g in ["a", "b", "c"][i % 3:i % 3 + 1]]
    df = spark.createDataFrame(rows, "g string, v string, w long")
    out = exclusive_prefix_sum(df, [F.col("v").asc()], weight=F.col("w"), group_by=["g"],
                               out="off", total_out="total", partitions=13)
    got = {(r["g"], r["v"]): (r["off"], r["total"]) for r in out.collect()}
    expected = {}
    for g in "abc":
        items = sorted((v, w) for gg, v, w in rows if gg == g)
        total = sum(w for _, w in items)
        acc = 0
        for v, w in items:
            expected[(g, v)] = (acc, total)
            acc += w
    assert got == expected


def test_dictionary_laws_on_table(spark, sf001):
    from incident_analytics.plans import stop_jobs
    d = stop_jobs.index_dictionaries(spark, sf001)
    for col in ("color", "location"):
        rows = sorted((r["index"], r["rows"]) for r in d.where(F.col("column") == col).collect())
        assert [int(i) for i, _ in rows] == list(range(len(rows)))
        counts = [n for _, n in rows]
        assert counts == sorted(counts, reverse=True)


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "stop_id long, charge string, state string, x string")
    assert dictionary.frequency_dictionaries(empty, ["x"]).count() == 0
    assert dictionary.sorted_codes(empty, "state").count() == 0
    probes = _probes(spark, ["MD", None])
    got = [r["position"] for r in dictionary.sorted_lookup(empty, probes).orderBy("probe_id")
           .collect()]
    assert got == [-1, -1]
    out = exclusive_prefix_sum(empty, [F.col("x").asc()], out="off")
    assert out.count() == 0 and "off" in out.columns


def test_all_null_states_have_no_codes(spark):
    rows = _values(spark, [None, None], "state")
    assert dictionary.sorted_codes(rows, "state").count() == 0


def test_unseen_values(spark):
    import pytest
    from pyspark.errors import PySparkException
    fitted = dictionary.frequency_dictionaries(_values(spark, ["a", "a", "b"]), ["x"])
    new = _values(spark, ["a", "z", None])
    as_null = {r["stop_id"]: r["x_index"]
               for r in dictionary.index_columns(new, fitted, ["x"]).collect()}
    assert as_null == {0: 0.0, 1: None, 2: None}
    skipped = dictionary.index_columns(new, fitted, ["x"], unseen="skip")
    assert [r["stop_id"] for r in skipped.collect()] == [0]
    with pytest.raises(PySparkException):
        dictionary.index_columns(new, fitted, ["x"], unseen="error").collect()
    with pytest.raises(ValueError):
        dictionary.index_columns(new, fitted, ["x"], unseen="other")
