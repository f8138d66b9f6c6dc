"""Analyses by stop, place, make and charge, on small rows that each test builds."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from incident_analytics.operators import associations, consensus, disparity, hotspots, names
from incident_analytics.operators.components import connected_components
from incident_analytics.plans import analysis_jobs
from tests.compare import assert_same_bag
from tests.conftest import table_folder

CASES = [
    ("charge_rules", analysis_jobs.charge_rules, analysis_jobs.CHARGE_RULES_SQL),
    ("accident_hotspots", analysis_jobs.accident_hotspots, analysis_jobs.ACCIDENT_HOTSPOTS_SQL),
    ("stop_table", analysis_jobs.stop_table, analysis_jobs.STOP_TABLE_SQL),
    ("clean_makes", analysis_jobs.clean_makes, analysis_jobs.CLEAN_MAKES_SQL),
    ("citation_disparity", analysis_jobs.citation_disparity,
     analysis_jobs.CITATION_DISPARITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    folder = table_folder(scale)
    assert_same_bag(job(spark, folder), folder, sql)


def _brute_rules(baskets, share):
    counts = Counter(sub for items in baskets for n in range(1, len(items) + 1)
                     for sub in itertools.combinations(sorted(items), n))
    total = len(baskets)
    kept = {items: n for items, n in counts.items() if n * share >= total}
    rules = {}
    for items, n in kept.items():
        for one in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != one)
            confidence = n / kept[rest]
            rules[rest, one] = (n, confidence, confidence / (kept[one,] / total))
    return rules


@pytest.mark.parametrize("groups,share", [(30, 10), (31, 10), (7, 1000)])
def test_rules_equal_brute_force(spark, groups, share):
    rnd = random.Random(groups)
    baskets = [set(rnd.sample("abcdeé", rnd.randint(1, 4))) for _ in range(groups)]
    rows = [(g, item) for g, items in enumerate(baskets) for item in [*items, min(items)]]
    df = spark.createDataFrame([*rows, (0, None)], "g int, item string")
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["groups"], r["confidence"], r["lift"])
           for r in associations.association_rules(df, "g", "item", share).collect()}
    want = _brute_rules(baskets, share)
    assert got.keys() == want.keys()
    for rule, values in want.items():
        assert got[rule] == pytest.approx(values)


def test_rules_keep_the_exact_limit(spark):
    # 2,000 groups: a pair held by 2 of them is listed, a pair held by one is not.
    rows = [(g, "x") for g in range(2000)] + [(0, "two"), (1, "two"), (2, "one")]
    found = associations.association_rules(
        spark.createDataFrame(rows, "g int, item string"), "g", "item", 1000)
    assert {tuple(r["antecedent"]) + (r["consequent"],) for r in found.collect()} == \
        {("x", "two"), ("two", "x")}


def test_rules_of_an_empty_table(spark):
    assert not associations.association_rules(
        spark.createDataFrame([], "g int, item string"), "g", "item").collect()


def test_grid_lines(spark):
    texts = ["39.01", "39.0199999999999999", "-77.2", "-77.2000000000000001", "0", "-0.0", "90",
             "90.0000000000000000001", " 39.1", "+39.1", "3e1", "39.", "", None, "39.1\n", "-0.001"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(hotspots.grid_line("t", 90)).collect()] == [
        3901, 3901, -7720, -7721, None, None, 9000, None, None, None, None, None, None, None, None,
        -1]


def test_hot_cells_join_at_corners(spark):
    # Three hot cells in a diagonal chain, one apart, and many cells with a single event.
    def place(y, x, n, accident):
        return [(f"{y}/{x}/{i}/{accident}", "c", f"{y / 100 + 0.005:.3f}", f"{x / 100 + 0.005:.3f}",
                 accident) for i in range(n)]

    rows = [row for y, x in ((100, -100), (101, -101), (102, -100), (110, -100))
            for row in place(y, x, 6, "Yes") + place(y, x, 1, "No")]
    rows += [row for i in range(40) for row in place(200 + 2 * i, 50, 1, "no")]
    # A repeated row, and a stop whose first row by charge has no usable place.
    rows += [rows[0], ("late", "a", "", "-0.995", "Yes"), ("late", "b", "1.005", "-0.995", None)]
    df = spark.createDataFrame(rows, "stop string, charge string, latitude string, "
                                     "longitude string, accident string")
    cells = hotspots.grid_counts(df, "stop", "charge", F.col("accident") == "Yes")
    got = sorted(tuple(map(float, r)) for r in hotspots.hotspots(cells).collect())
    assert got == [(1.0, -1.01, 1.03, -0.99, 3, 22, 19), (1.1, -1.0, 1.11, -0.99, 1, 7, 6)]


def test_components_of_chains_and_rings(spark):
    chain = [(i + 1, i) for i in range(20)]
    links = chain + [(50, 51), (51, 52), (52, 50), (50, 51), (60, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {**dict.fromkeys(range(21), 0),
                                       **dict.fromkeys((50, 51, 52), 50)}


def test_fields_are_settled_by_vote(spark):
    rows = [(1, "a", "x", "p"), (1, "b", "y", " "), (1, "c", "y", None), (1, "d", " x", ""),
            (2, "a", "b", None), (2, "b", "B", "  "), (3, "a", None, "é"), (3, "b", None, "z")]
    df = spark.createDataFrame(rows, "g int, item string, f string, h string")
    want = [(1, "y", "p", 4), (2, "B", None, 2), (3, None, "z", 2)]
    for copies in (df, df.unionByName(df.where("f = 'x'")).unionByName(df.where("f = 'x'"))):
        got = consensus.settle(copies, "g", "item", ["f", "h"], [F.count("*").alias("n")])
        assert sorted(map(tuple, got.collect())) == want


def test_cut_off_names_are_completed(spark):
    counts = {"TOYOTA": 5, " toyota ": 1, "toyo": 3, "TOYS": 1, "TOYO LAND": 2, "MAZD": 2,
              "mazda": 2, "land  rover": 1, "": 1, "  ": 1, None: 2, "ÉLAN": 1, "Élana": 2}
    rows = [(name,) for name, n in counts.items() for _ in range(n)]
    found = names.clean_names(spark.createDataFrame(rows, "make string"), "make", "clean")
    got = {r["make"]: (r["clean"], r["rows"]) for r in found.collect()}
    clean = {"TOYOTA": "TOYOTA", " toyota ": "TOYOTA", "toyo": "TOYOTA", "TOYS": "TOYS",
             "TOYO LAND": "TOYO LAND", "MAZD": "MAZD", "mazda": "MAZDA",
             "land  rover": "LAND ROVER", "": None, "  ": None, None: None, "ÉLAN": "ÉLANA",
             "Élana": "ÉLANA"}
    assert got == {name: (clean[name], n) for name, n in counts.items()}


def test_cleaning_a_clean_make_changes_nothing(spark, odd):
    once = analysis_jobs.clean_makes(spark, odd).select(
        F.explode(F.array_repeat("clean_make", F.col("rows").cast("int"))).alias("make"))
    again = names.clean_names(once, "make", "clean").where("NOT make <=> clean")
    assert again.count() == 0


def test_expected_outcomes_add_up(spark, sf001):
    rows = analysis_jobs.citation_disparity(spark, sf001).collect()
    assert sum(r["charges"] * r["expected_share"] for r in rows) == \
        pytest.approx(sum(r["citations"] for r in rows))


def test_disparity_by_hand(spark):
    cases = [("a", "speed", True), ("a", "speed", False), ("b", "speed", True), ("b", "lamp", False),
             (None, "lamp", False)]
    df = spark.createDataFrame(cases, "g string, kind string, hit boolean")
    got = {r["g"]: tuple(r)[1:] for r in disparity.outcome_disparity(
        df, "g", "kind", F.col("hit")).collect()}
    assert got["a"] == (2, 1, 0.5, pytest.approx(2 / 3), pytest.approx(0.75))
    assert got["b"] == (2, 1, 0.5, pytest.approx(1 / 3), pytest.approx(1.5))
    assert got[None] == (1, 0, 0.0, 0.0, None)
