"""Runs of stops at one place and coordinates for stops without them, on small rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from incident_analytics.operators import locate, runs
from incident_analytics.plans import place_jobs
from tests.compare import assert_same_bag
from tests.conftest import table_folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (place_jobs.checkpoint_runs, place_jobs.CHECKPOINT_RUNS_SQL),
    (place_jobs.locate_stops, place_jobs.LOCATE_STOPS_SQL)], ids=["checkpoint_runs", "locate_stops"])
def test_job_matches_sql(spark, scale, job, sql):
    folder = table_folder(scale)
    assert_same_bag(job(spark, folder), folder, sql)


def test_runs_equal_brute_force(spark):
    rnd = random.Random(4)
    start = dt.datetime(2012, 2, 28, 20)
    rows = [(rnd.choice("abc"), start + dt.timedelta(minutes=30 * rnd.randint(0, 150)), i % 3)
            for i in range(150)] + [(None, start, 1), ("a", None, 1)]
    places = defaultdict(list)
    for place, at, weight in rows:
        if place and at:
            places[place].append((at, weight))
    want = []
    for place, events in places.items():
        run = []
        for event in [*sorted(events), (dt.datetime.max, 0)]:
            if run and event[0] - run[-1][0] > dt.timedelta(minutes=60):
                if len(run) >= 3:
                    want.append((place, run[0][0], run[-1][0], len(run), sum(w for _, w in run)))
                run = []
            run.append(event)
    df = spark.createDataFrame(rows, "place string, at timestamp_ntz, n int")
    got = runs.event_runs(df, "place", "at", "n").select("place", "started", "ended", "events", "n")
    assert len(want) > 3 and sorted(map(tuple, got.collect())) == sorted(want)


def test_a_pause_of_an_hour_keeps_a_run_together(spark):
    def found(last):
        rows = [("x", dt.datetime(2012, 1, 31, 22, 59, 59), 1),
                ("x", dt.datetime(2012, 1, 31, 23, 59, 59), 1), ("x", last, 1)]
        df = spark.createDataFrame(rows, "place string, at timestamp_ntz, n int")
        return runs.event_runs(df, "place", "at", "n").count()

    assert found(dt.datetime(2012, 2, 1, 0, 59, 59)) == 1
    assert found(dt.datetime(2012, 2, 1, 1, 0, 0)) == 0


def test_moments(spark):
    times = ["00:00:00", "23:59:59", "24:00:00", "7:00:00", "12:60:00", "12:00:00 ", "", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    day = F.lit("2012-03-11").cast("date")
    got = [r[0] for r in df.select(runs.moment(day, "t")).collect()]
    assert got == [dt.datetime(2012, 3, 11), dt.datetime(2012, 3, 11, 23, 59, 59), *[None] * 6]


def test_spots(spark):
    places = {"Oak Rd  @ elm st": ("ELM ST @ OAK RD", None), "ELM ST @ OAK RD ": ("ELM ST @ OAK RD", None),
              "0012 oak rd": ("OAK RD", 12), "12 OAK RD @ ELM ST": ("12 OAK RD @ ELM ST", None),
              "1234567890 OAK RD": (None, None), "OAK RD": (None, None), "12": (None, None),
              "A @ B @ C": (None, None), " ": (None, None), None: (None, None)}
    df = spark.createDataFrame([(p,) for p in places], "place string")
    got = {r["place"]: (r["road"], r["house"]) for r in locate.with_spot(df, "place").collect()}
    assert got == places


def test_missing_coordinates_come_from_the_nearest_house(spark, scratch):
    rows = [(1, 1.0, 10.0, "R", 10), (2, 3.0, 20.0, "R", 10), (3, None, None, "R", 10),
            (4, 9.0, 9.0, "R", 20), (5, None, None, "R", 15), (6, None, None, "R", 16),
            (7, None, None, "R", 1), (8, None, None, "S", 10), (9, None, None, "A @ B", None),
            (10, 5.0, 6.0, "A @ B", None), (11, None, None, None, None), (12, 7.0, 7.0, None, None)]
    spark.createDataFrame(rows, "id int, latitude double, longitude double, road string, house int") \
        .write.parquet(scratch + "/spots")
    found = locate.locate(spark.read.parquet(scratch + "/spots"), "id").collect()
    got = {r["id"]: (r["latitude"], r["longitude"], r["place_source"]) for r in found}
    assert len(found) == len(rows) and got == {
        1: (1.0, 10.0, "own"), 2: (3.0, 20.0, "own"), 3: (2.0, 15.0, "location"),
        4: (9.0, 9.0, "own"), 5: (2.0, 15.0, "neighbour"), 6: (9.0, 9.0, "neighbour"),
        7: (2.0, 15.0, "neighbour"), 8: (None, None, "none"), 9: (5.0, 6.0, "location"),
        10: (5.0, 6.0, "own"), 11: (None, None, "none"), 12: (7.0, 7.0, "own")}
