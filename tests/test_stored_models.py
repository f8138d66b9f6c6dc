"""Models that are chosen, stored and applied, and the values that the cluster and forest jobs
report."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.operators import classify, cluster, cluster_range, encode, stored, tuning
from incident_analytics.plans import line_jobs, model_jobs, stop_jobs
from incident_analytics.sources import read_stop_lines, read_stops
from tests.test_models import check_valid_clustering


def _squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def _nearest(vector, centers):
    return min(range(len(centers)), key=lambda i: (_squared(vector, centers[i]), i))


def test_cluster_range_keeps_its_laws(spark, sf0001):
    vectors = [r[0] for r in stop_jobs.base_features(spark, sf0001).select("features").collect()]
    found = defaultdict(list)
    for row in model_jobs.choose_cluster_count(spark, sf0001).orderBy("k", "cluster").collect():
        found[row["k"]].append(row)
    assert sorted(found) == list(range(2, 11))
    before = None
    for k, rows in found.items():
        centers = [r["center"] for r in rows]
        assert [r["cluster"] for r in rows] == list(range(k))
        assert [c[2] for c in centers] == sorted(c[2] for c in centers)
        near = [_nearest(v, centers) for v in vectors]
        assert [r["rows"] for r in rows] == [near.count(i) for i in range(k)]
        cost = sum(_squared(v, centers[i]) for v, i in zip(vectors, near))
        assert [r["cost"] for r in rows] == [pytest.approx(cost, rel=1e-6)] * k
        means = [[sum(x) / len(x) for x in zip(*(v for v, i in zip(vectors, near) if i == c))]
                 for c in range(k)]
        moved = sum(_squared(v, means[_nearest(v, means)]) for v in vectors)
        assert moved >= 0.99 * cost
        assert before is None or cost <= before
        before = cost


def test_cluster_range_with_few_vectors(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, 1.0), (5.0, 0.0), (9.0, 2.0)], "a double, b double")
    rows = cluster_range.cluster_range(df, 2, 5, ["a", "b"], "b").collect()
    assert Counter(r["k"] for r in rows) == {2: 2, 3: 3, 4: 3, 5: 3}
    assert [(r["center"], r["rows"], r["cost"]) for r in rows if r["k"] == 5] == [
        ([5.0, 0.0], 1, 0.0), ([0.0, 1.0], 2, 0.0), ([9.0, 2.0], 1, 0.0)]
    assert not cluster_range.cluster_range(df.limit(0), 2, 5, ["a", "b"], "b").collect()


def test_tuning_chooses_on_training_rows_alone(spark, sf0001, scratch):
    examples = stop_jobs.injury_examples(spark, sf0001)
    side = classify.split_side(("stop_id",))
    # With every test label turned around, only the results on the test rows may differ.
    turned = examples.withColumn("label", F.when(side == "test", 1 - F.col("label"))
                                 .otherwise(F.col("label")))
    reports = []
    for rows in (examples, turned.repartition(5, "charge")):
        report, model = tuning.tune_forest(rows, trees=(2, 3), depths=(2, 4))
        reports.append(report.collect())
    first, second = reports
    assert [(r["trees"], r["depth"]) for r in first] == [(2, 2), (2, 4), (3, 2), (3, 4)]
    areas = [r["area_pr"] for r in first]
    assert [r["best"] for r in first] == [i == areas.index(max(areas)) for i in range(4)]
    for a, b in zip(first, second):
        assert a["area_pr"] == pytest.approx(b["area_pr"], abs=0.15)
        assert a["best"] or a["test_recall"] is None
    injured = examples.where(side == "train").agg(F.avg("label")).first()[0]
    assert max(areas) > injured
    path = os.path.join(scratch, "forest")
    stored.save_forest(spark, model, path)
    assert stored.load_forest(spark, path).getNumTrees in (2, 3)
    with pytest.raises(ValueError):
        stored.save_forest(spark, model, path)


def test_tuning_trains_one_forest_a_fold(spark, sf001, monkeypatch):
    """Six sizes take one forest a fold and the chosen one, and a cut tree is a shallow tree."""
    fitted, fit = [], RandomForestClassifier.fit

    def counted(learner, *args):
        fitted.append((learner.getNumTrees(), learner.getMaxDepth()))
        return fit(learner, *args)

    monkeypatch.setattr(RandomForestClassifier, "fit", counted)
    examples = stop_jobs.injury_examples(spark, sf001)
    report, _ = tuning.tune_forest(examples)
    best = report.where("best").first()
    assert fitted == [(30, 10)] * 3 + [(best["trees"], best["depth"])]

    rows = classify.prepare(examples, ("stop_id",), ("stop_id",)).withColumn(
        "fold", tuning.fold_of(["stop_id"])).where("split = 'train'").cache()
    report, _ = tuning.tune_forest(examples, trees=(1,), depths=(3, 6))
    measure = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR")
    for row in report.collect():
        areas = [measure.evaluate(fit(classify.forest(trees=1, max_depth=row["depth"]),
                                      rows.where(F.col("fold") != k)).transform(
                                          rows.where(F.col("fold") == k))) for k in range(3)]
        assert row["area_pr"] == pytest.approx(sum(areas) / 3, abs=1e-9)


def test_folds_keep_stops_together(spark, sf0001):
    rows = read_stops(spark, sf0001).select("stop_id", tuning.fold_of(["stop_id"]).alias("fold"))
    assert rows.distinct().count() == rows.select("stop_id").distinct().count()
    assert {r["fold"] for r in rows.distinct().collect()} == {0, 1, 2}


def test_tuning_without_rows(spark, sf0001):
    report, model = tuning.tune_forest(stop_jobs.injury_examples(spark, sf0001).limit(0))
    assert model is None and report.count() == 6 and report.where("best").count() == 0


def _no_training(monkeypatch):
    def fail(*_, **__):
        raise AssertionError("a stored model was trained again")

    monkeypatch.setattr(RandomForestClassifier, "fit", fail)
    monkeypatch.setattr(cluster, "fit_kmeans", fail)


def test_scoring_uses_stored_models(spark, sf001, scratch, monkeypatch):
    models = os.path.join(scratch, "models")
    first = model_jobs.score_new_export(spark, sf001, models).collect()
    _no_training(monkeypatch)
    scored = model_jobs.score_new_export(spark, sf001, models)
    assert scored.collect() == first
    records = line_jobs.parsed_records(spark, sf001)
    joined = records.join(scored, ["file_name", "line_no"])
    assert len(first) == joined.count() == records.count()
    stops = read_stops(spark, sf001)
    for label, hit in (("personal_injury = 'Yes'", "injury_prediction = 1.0"),
                       ("gender = 'F'", "gender_prediction = 'Female'")):
        often = stops.where(label).count() * 2 > stops.count()
        right, majority = joined.select(
            F.count_if(F.expr(f"({label}) = ({hit})")),
            F.count_if(F.expr(label) == F.lit(often))).first()
        assert right >= majority
    # The label itself must not sway its prediction.
    changed = records.withColumns({"personal_injury": F.lit("Yes")})
    key = ["file_name", "line_no"]
    again = model_jobs.score_records(spark, changed, models).select(*key, "injury_prediction")
    assert again.exceptAll(scored.select(*key, "injury_prediction")).count() == 0
    again = model_jobs.score_records(spark, records.withColumns({"gender": F.lit("F")}), models)
    assert again.select(*key, "gender_prediction").exceptAll(
        scored.select(*key, "gender_prediction")).count() == 0


def test_cluster_and_forest_jobs_take_stored_models(spark, sf0001, scratch, monkeypatch):
    centers, forest = os.path.join(scratch, "centers"), os.path.join(scratch, "forest")
    report = stop_jobs.cluster_report(spark, sf0001, centers).collect()
    predictions = stop_jobs.injury_predictions(spark, sf0001, forest).collect()
    _no_training(monkeypatch)
    assert stop_jobs.cluster_report(spark, sf0001, centers).collect() == report
    assert stop_jobs.injury_predictions(spark, sf0001, forest).collect() == predictions
    assert stop_jobs.kmeans_centers(spark, sf0001, centers).count() == 32


def test_export_report_reads_text_files(spark, sf0001, scratch):
    files, centers = os.path.join(scratch, "files"), os.path.join(scratch, "centers")
    os.mkdir(files)
    lines = read_stop_lines(spark, sf0001).orderBy("file_name", "line_no").collect()
    for row in lines:
        with open(os.path.join(files, row["file_name"]), "a", encoding="utf-8") as out:
            out.write(row["line"] + "\n")
    found = model_jobs.export_report(spark, files, centers)
    records = line_jobs.parsed_records(spark, sf0001)
    shown = ["file_name", "line_no", *schema.REPORT_COLUMNS]
    assert sorted(map(tuple, found.select(shown).collect())) == \
        sorted(map(tuple, records.select(shown).collect()))
    vectors = encode.encode(records, keep=("file_name", "line_no")).join(
        found.select("file_name", "line_no", "cluster"), ["file_name", "line_no"])
    pairs = [(tuple(map(float, r[:-1])), r[-1])
             for r in vectors.select(*schema.BASE_FEATURES, "cluster").collect()]
    check_valid_clustering(pairs, stored.load_centers(spark, centers).centers)


def test_reported_clusters_and_attributes(spark, sf001):
    """The cluster jobs' own values against the stop table and the reported centres."""
    table = {(r["cluster"], r["position"]): r for r in
             stop_jobs.kmeans_centers(spark, sf001).collect()}
    centers = [[table[c, p]["value"] for p in range(16)] for c in (0, 1)]
    assert [table[0, p]["feature"] for p in range(16)] == list(schema.BASE_FEATURES)
    vectors = [tuple(r) for r in stop_jobs.base_features(spark, sf001).collect()]
    check_valid_clustering([(v, _nearest(v, centers)) for _, _, v in vectors], centers)
    cluster_of = {(stop, charge): _nearest(v, centers) for stop, charge, v in vectors}
    key = ("stop_id", "charge")
    rows = map(tuple, read_stops(spark, sf001, [*key, *schema.REPORT_COLUMNS]).collect())
    want = Counter((*r, cluster_of[r[:2]]) for r in rows)
    assert Counter(map(tuple, stop_jobs.cluster_report(spark, sf001).collect())) == want
    members = Counter(map(tuple, stop_jobs.cluster_members(spark, sf001).collect()))
    assert members == Counter({r: n for r, n in want.items() if r[-1] == 1})


def test_gender_predictions_are_the_test_rows(spark, sf001):
    listed = stop_jobs.gender_predictions(spark, sf001)
    stops = read_stops(spark, sf001, ["stop_id", "charge", "gender"])
    label = F.when(F.col("gender") == "F", "Female").otherwise("Male")
    tested = stops.where(classify.split_side(["stop_id"]) == "test").select(
        "stop_id", "charge", label.alias("label"))
    assert Counter(map(tuple, listed.drop("prediction").collect())) == \
        Counter(map(tuple, tested.collect()))
    accuracy = listed.agg(100 * F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()
    assert accuracy[0] == pytest.approx(stop_jobs.gender_forest(spark, sf001).first()["accuracy"])
