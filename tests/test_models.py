"""Clustering and forests: the laws a valid result must satisfy, on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.operators import classify, cluster, encode
from incident_analytics.plans import line_jobs, stop_jobs
from incident_analytics.sources import read_stops


def _dist(a, b):
    return math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))


def check_valid_clustering(vectors_with_cluster, centers):
    """Both clusters have members; every row is nearer to its own member mean (ties to 0,
    0.001 relative slack); centres are the member means within 0.001."""
    sums, counts = {}, {}
    for vec, c in vectors_with_cluster:
        counts[c] = counts.get(c, 0) + 1
        acc = sums.setdefault(c, [0.0] * len(vec))
        for i, v in enumerate(vec):
            acc[i] += v
    assert set(counts) == {0, 1}
    means = {c: [v / counts[c] for v in sums[c]] for c in counts}
    for c in (0, 1):
        for got, want in zip(centers[c], means[c]):
            assert abs(got - want) <= 1e-3 * max(1.0, abs(want))
    assert means[0][2] < means[1][2]
    for vec, c in vectors_with_cluster:
        own, other = _dist(vec, means[c]), _dist(vec, means[1 - c])
        assert own <= other * 1.001 + 1e-9


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    rows = read_stops(spark, sf001)
    enc = encode.encode(rows)
    return enc, cluster.fit_kmeans(enc)


def test_kmeans_is_a_valid_clustering(fitted):
    enc, fit = fitted
    assigned = enc.select(*[F.col(c).cast("double") for c in schema.BASE_FEATURES],
                          cluster.nearest_center(fit).alias("cluster")).collect()
    pairs = [(tuple(r[:-1]), r["cluster"]) for r in assigned]
    check_valid_clustering(pairs, fit.centers)


def test_fit_stays_within_the_iteration_limit(fitted):
    enc, fit = fitted
    assert fit.k == 2 and fit.iterations <= schema.KMEANS_MAX_ITER


def test_cluster_jobs_agree(spark, sf001):
    sizes = {r["cluster"]: r["rows"] for r in stop_jobs.cluster_sizes(spark, sf001).collect()}
    total = read_stops(spark, sf001).count()
    assert sum(sizes.values()) == total and set(sizes) == {0, 1}
    report = stop_jobs.cluster_report(spark, sf001)
    assert report.count() == total
    members = stop_jobs.cluster_members(spark, sf001)
    assert members.count() == sizes[1]
    prof = stop_jobs.cluster_profile(spark, sf001)
    per = prof.groupBy("cluster", "attribute").agg(F.sum("rows").alias("n")).collect()
    assert all(r["n"] == sizes[r["cluster"]] for r in per)
    centers = stop_jobs.kmeans_centers(spark, sf001)
    assert centers.count() == 32


def test_repeated_rows_get_the_same_cluster(spark, sf001):
    assign = stop_jobs.kmeans_assign(spark, sf001)
    clash = assign.groupBy("stop_id", "charge").agg(F.countDistinct("cluster").alias("n")) \
        .where("n > 1").count()
    assert clash == 0


def test_stop_clusters_from_lines_is_valid(spark, sf001):
    records = line_jobs.parsed_records(spark, sf001)
    enc = encode.encode(records, keep=("file_name", "line_no"))
    fit = cluster.fit_kmeans(enc)
    rows = enc.select(*[F.col(c).cast("double") for c in schema.BASE_FEATURES],
                      cluster.nearest_center(fit).alias("cluster")).collect()
    check_valid_clustering([(tuple(r[:-1]), r["cluster"]) for r in rows], fit.centers)
    table = {(r["cluster"], r["position"]): r["value"]
             for r in line_jobs.stop_clusters(spark, sf001).collect()}
    assert len(table) == 32


def test_split_is_by_stop_and_independent_of_partitioning(spark, sf001):
    rows = read_stops(spark, sf001)
    a = classify.train_test_split(rows)
    b = classify.train_test_split(rows.repartition(7, "charge").sortWithinPartitions("charge"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.groupBy("stop_id").agg(F.countDistinct("split").alias("n")).where("n > 1") \
        .count() == 0
    by_stop = a.select("stop_id", "split").distinct()
    share = by_stop.where("split = 'train'").count() / by_stop.count()
    ids = by_stop.count()
    assert abs(share - 0.7) <= (0.01 if ids >= 10000 else 0.05)


@pytest.mark.parametrize("job,margin", [(stop_jobs.injury_forest, 0.0),
                                        (stop_jobs.gender_forest, 5.0)])
def test_forest_beats_majority(spark, sf001, job, margin):
    row = job(spark, sf001).first()
    assert row["trees"] == 3 and row["nodes"] > 3
    assert row["accuracy"] >= row["majority_accuracy"] + margin


def test_predictions_cover_exactly_the_test_rows(spark, sf001):
    preds = stop_jobs.injury_predictions(spark, sf001)
    split = classify.train_test_split(read_stops(spark, sf001))
    assert preds.count() == split.where("split = 'test'").count()
    summary = stop_jobs.injury_forest(spark, sf001).first()
    hits = preds.where("label = prediction").count()
    assert abs(100.0 * hits / preds.count() - summary["accuracy"]) < 1e-9


def test_gender_predictions_are_names(spark, sf001):
    names = {r[0] for r in stop_jobs.gender_predictions(spark, sf001)
             .select("label").union(stop_jobs.gender_predictions(spark, sf001)
                                    .select("prediction")).distinct().collect()}
    assert names <= {"Female", "Male"}


def test_gender_listing_comes_from_the_reported_forest(spark, sf001, scratch):
    path = os.path.join(scratch, "listing")
    report = line_jobs.gender_model(spark, sf001, path).first()
    listing = spark.read.parquet(path)
    records = line_jobs.parsed_records(spark, sf001)
    side = classify.split_side(line_jobs.RECORD_KEY)
    label = F.when(F.col("gender") == "F", "Female").otherwise("Male")
    tested = records.where(side == "test").select(*line_jobs.RECORD_KEY, label.alias("label"))
    assert sorted(map(tuple, listing.drop("prediction").collect())) == \
        sorted(map(tuple, tested.collect()))
    assert {r[0] for r in listing.select("prediction").distinct().collect()} <= {"Female", "Male"}
    hits = listing.where("label = prediction").count()
    assert listing.count() == report["test_rows"]
    assert abs(100.0 * hits / report["test_rows"] - report["accuracy"]) < 1e-9


def test_labels_are_not_features():
    assert "personal_injury" not in classify.INJURY.features
    assert "gender_code" not in classify.GENDER.features


@pytest.mark.parametrize("job,margin", [(line_jobs.injury_model, 0.0),
                                        (line_jobs.gender_model, 5.0)])
def test_line_models(spark, sf001, job, margin):
    row = job(spark, sf001).first()
    records = line_jobs.parsed_records(spark, sf001).count()
    assert row["train_rows"] + row["test_rows"] == records
    if job is line_jobs.gender_model or row["test_rows"] >= 2000:
        assert row["accuracy"] >= row["majority_accuracy"] + margin


def test_forest_trees_dump(spark, sf001):
    trees = stop_jobs.forest_trees(spark, sf001)
    per_model = {r["model"]: r["n"] for r in trees.groupBy("model").agg(
        F.countDistinct("tree").alias("n")).collect()}
    assert per_model == {"injury": 3, "gender": 3}
    leaves = trees.where("is_leaf")
    assert leaves.where("feature IS NOT NULL").count() == 0
    assert trees.where("NOT is_leaf AND threshold IS NULL").count() == 0


def test_success_rate(spark, sf001):
    row = stop_jobs.success_rate(spark, sf001).first()
    assert row["rows"] == read_stops(spark, sf001).count()
    assert 0 <= row["success_rate"] <= 100


def test_forest_importances(spark, sf001):
    rows = stop_jobs.forest_importances(spark, sf001).collect()
    for model in ("injury", "gender"):
        values = [r["importance"] for r in rows if r["model"] == model]
        assert len(values) == 16 and abs(sum(values) - 1.0) < 1e-6
        assert min(values) >= 0.0


def _brute_nearest(vec, centers):
    best, best_d = 0, None
    for j, c in enumerate(centers):
        d = sum((x - y) ** 2 for x, y in zip(vec, c))
        if best_d is None or d < best_d:
            best, best_d = j, d
    return best


def test_nearest_center_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    names = ("a", "b", "c")
    centers = ((0.0, 1.0, 2000.0), (0.5, -1.0, 2010.0), (3.0, 0.0, 2005.0))
    fit = cluster.Clustering(names, centers, "c", 0, 0.0)
    rows = [tuple(float(rnd.choice([-1, 0, 1, 2, 3])) for _ in range(2))
            + (float(rnd.randrange(1990, 2020)),) for _ in range(400)]
    rows.append((0.25, 0.0, 2005.0))
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = [r["k"] for r in df.select(cluster.nearest_center(fit).alias("k")).collect()]
    want = [_brute_nearest(r, centers) for r in rows]
    mismatched = [(r, g, w) for r, g, w in zip(rows, got, want) if g != w]
    for r, g, w in mismatched:
        dg = sum((x - y) ** 2 for x, y in zip(r, centers[g]))
        dw = sum((x - y) ** 2 for x, y in zip(r, centers[w]))
        assert abs(dg - dw) <= 1e-6 * max(1.0, dw)


def test_equidistant_rows_go_to_the_lower_cluster(spark):
    fit = cluster.Clustering(("a",), ((0.0,), (2.0,)), "a", 0, 0.0)
    df = spark.createDataFrame([(1.0,), (0.9,), (1.1,)], "a double")
    assert [r[0] for r in df.select(cluster.nearest_center(fit)).collect()] == [0, 0, 1]


def test_cluster_flag_rates_add_up(spark, sf001):
    sizes = {r["cluster"]: r["rows"] for r in stop_jobs.cluster_sizes(spark, sf001).collect()}
    rates = stop_jobs.cluster_flag_rates(spark, sf001).collect()
    assert len(rates) == 2 * len(schema.FLAG_COLUMNS)
    for r in rates:
        assert r["rows"] == sizes[r["cluster"]]
        assert r["yes_rows"] + r["unknown_rows"] <= r["rows"]
        assert abs(r["yes_share"] - r["yes_rows"] / r["rows"]) < 1e-12
    flags = read_stops(spark, sf001).select(*[F.count_if(F.col(f) == "Yes").alias(f)
                                              for f in schema.FLAG_COLUMNS]).first()
    for f in schema.FLAG_COLUMNS:
        assert sum(r["yes_rows"] for r in rates if r["flag"] == f) == flags[f]


def test_line_model_predictions_match_the_report(spark, sf001):
    report = line_jobs.injury_model(spark, sf001).first()
    preds = line_jobs.injury_model_predictions(spark, sf001)
    assert preds.count() == report["test_rows"]
    hits = preds.where("label = prediction").count()
    assert abs(100.0 * hits / report["test_rows"] - report["accuracy"]) < 1e-9
