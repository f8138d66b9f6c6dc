"""Jobs that choose, store and apply models of stops.

Each job takes a session and a folder and returns its result table. Models are fitted once and
kept in a folder (``operators.stored``). Every later run that names the folder loads them.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from incident_analytics import schema
from incident_analytics.functions import codes
from incident_analytics.operators import (classify, cluster, cluster_range, encode, parse, stored,
                                          tuning)
from incident_analytics.plans.line_jobs import RECORD_KEY, parsed_records
from incident_analytics.plans.stop_jobs import injury_examples
from incident_analytics.session import work_path
from incident_analytics.sources import read_export_files, read_stops, write_table

#: Folder of each model inside a model folder.
CLUSTERS, INJURY, GENDER = "clusters", "injury", "gender"


def choose_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Centres, sizes and cost of 2 to 10 clusters of the stop rows."""
    rows = read_stops(spark, folder, schema.RECORD_FIELDS)
    return cluster_range.cluster_range(encode.encode(rows, keep=()))


def tune_injury_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Compare sizes of the injury forest by cross-validation on the training stops, and measure
    the chosen one on the test stops.

    The chosen forest is stored at ``model_path``, which must not hold one yet; by default each
    run gets a folder of its own.
    """
    report, model = tuning.tune_forest(injury_examples(spark, folder))
    if model is not None:
        stored.save_forest(spark, model, model_path or work_path(spark, "tuned-injury-forest"))
    return report


def fit_models(spark: SparkSession, folder: str, models: str) -> None:
    """Fit the clusters and the injury and gender forests on all stop rows, and store them.

    Models that the folder ``models`` already holds stay as they are. The stop table is encoded
    once for all three fits.
    """
    rows = read_stops(spark, folder, schema.RECORD_FIELDS)
    encoded = encode.encode(rows, keep=()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored.stored_clustering(spark, posixpath.join(models, CLUSTERS),
                                 lambda: cluster.fit_kmeans(encoded))
        for name, task in ((INJURY, classify.INJURY), (GENDER, classify.GENDER)):
            stored.stored_forest(spark, posixpath.join(models, name),
                                 lambda task=task: classify.fit_encoded(encoded, task))
    finally:
        encoded.unpersist()


def score_records(spark: SparkSession, records: DataFrame, models: str) -> DataFrame:
    """Cluster, predicted injury and predicted gender of every record, by the models stored in
    ``models``. Nothing is trained; a missing model is an error."""
    fitted = stored.load_centers(spark, posixpath.join(models, CLUSTERS))
    injury, gender = (stored.load_forest(spark, posixpath.join(models, name))
                      for name in (INJURY, GENDER))
    if not (fitted and injury and gender):
        raise ValueError(f"{models} lacks a fitted model")
    encoded = encode.encode(records, keep=RECORD_KEY)
    scored = classify.predict(
        classify.predict(encoded, injury, classify.INJURY, "injury_prediction"),
        gender, classify.GENDER, "gender_code_prediction")
    return scored.select(*RECORD_KEY, cluster.nearest_center(fitted).alias("cluster"),
                         "injury_prediction",
                         codes.gender_name("gender_code_prediction").alias("gender_prediction"))


def score_new_export(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Score every record of a raw export with models fitted on the loaded stops.

    The models are kept in the folder ``models``. A run that finds them there only scores; by
    default each run fits its own.
    """
    models = models or work_path(spark, "models")
    fit_models(spark, folder, models)
    return score_records(spark, parsed_records(spark, folder), models)


def export_report(spark: SparkSession, files: str, model_path: str | None = None) -> DataFrame:
    """From a folder of raw export text files: every record's race, gender, vehicle type, make and
    model with its cluster.

    The records are parsed once and written. The two clusters are fitted once on them, and their
    centres are stored at ``model_path`` (new for every run by default), from where
    ``stored.load_centers`` reads them.
    """
    lines = read_export_files(spark, files)
    lines = write_table(lines, work_path(spark, "export-lines"))
    records = write_table(parse.parse_records(lines), work_path(spark, "records"))
    fitted = stored.stored_clustering(
        spark, model_path or work_path(spark, "clusters"),
        lambda: cluster.fit_kmeans(encode.encode(records, keep=())))
    shown = (*RECORD_KEY, *schema.REPORT_COLUMNS)
    return cluster.assign(encode.encode(records, keep=shown), fitted, keep=shown)
