"""Random-forest classifiers over encoded stop rows: examples, a repeatable split, training,
scoring, held-out accuracy and the structure of the trained trees.

The split is a hash of a key, so it is the same however the data are partitioned or ordered
and all rows of one key fall on one side. Training uses ``pyspark.ml``'s forest, which bins
features and aggregates node statistics across the cluster. Scoring is a projection; the
accuracy report is one aggregation over the scored rows.

The feature sets include race and gender or violation codes, as the analysis does. Callers
who must not use such attributes pass a ``Task`` with their own feature list.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.functions import codes
from incident_analytics.operators.encode import code_expressions
from incident_analytics.operators.features import feature_vector
from incident_analytics.operators.stored import stored_forest

TRAIN, TEST = "train", "test"
# Label metadata telling the forest there are two classes, so it need not scan the labels.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Task:
    """What to predict: a 0/1 label over the raw record and the code columns to use."""

    name: str
    label: Callable[[], Column]
    features: tuple[str, ...]
    #: The code column that is 1 exactly where the label is.
    label_code: str


INJURY = Task("injury", lambda: codes.injury_label("personal_injury"), schema.BASE_FEATURES,
              "personal_injury")
GENDER = Task("gender", lambda: codes.gender_label("gender"), schema.GENDER_FEATURES,
              "gender_code")


def examples(records: DataFrame, task: Task,
             keep: Sequence[str] = ("stop_id", "charge")) -> DataFrame:
    """``keep`` columns, ``label`` and ``features`` (the task's codes as doubles)."""
    exprs = code_expressions()
    return records.select(*keep, task.label().alias("label"),
                          F.array(*[exprs[c].cast("double") for c in task.features])
                          .alias("features"))


def split_side(keys: Sequence[str], train_fraction: float = schema.TRAIN_FRACTION,
               seed: int = schema.FOREST_SEED, buckets: int = 10000) -> Column:
    """``train`` or ``test`` from a seeded 64-bit hash of the key columns."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(buckets))
    return (F.when(bucket < F.lit(int(round(train_fraction * buckets))), F.lit(TRAIN))
            .otherwise(F.lit(TEST)))


def train_test_split(df: DataFrame, keys: Sequence[str] = ("stop_id",),
                     keep: Sequence[str] = ("stop_id", "charge"),
                     train_fraction: float = schema.TRAIN_FRACTION,
                     seed: int = schema.FOREST_SEED) -> DataFrame:
    """``keep`` columns and ``split``; every row of one key lands on the same side."""
    return df.select(*keep, split_side(keys, train_fraction, seed).alias("split"))


def forest(task_seed: int = schema.FOREST_SEED, trees: int = schema.FOREST_TREES,
           max_depth: int = schema.FOREST_MAX_DEPTH,
           max_bins: int = schema.FOREST_MAX_BINS) -> RandomForestClassifier:
    """The forest: Gini impurity, features per split chosen automatically."""
    return RandomForestClassifier(
        featuresCol="_vector", labelCol="label", predictionCol="prediction",
        numTrees=trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini",
        featureSubsetStrategy="auto", seed=task_seed)


def fit_encoded(encoded: DataFrame, task: Task) -> RandomForestClassificationModel:
    """A forest trained on every row of ``encoded``, without a test side.

    The forest makes several passes, so the caller caches the code columns.
    """
    label = (F.col(task.label_code) == 1).cast("double")
    return forest().fit(encoded.select(label.alias("label", metadata=_BINARY_LABEL),
                                       feature_vector(task.features).alias("_vector")))


def predict(encoded: DataFrame, model: RandomForestClassificationModel, task: Task,
            out: str) -> DataFrame:
    """``encoded`` with the trained forest's prediction in column ``out``."""
    # Without the other output columns, a row passes through the trees once.
    scorer = (model.copy().setFeaturesCol("_vector").setPredictionCol(out)
              .setRawPredictionCol("").setProbabilityCol(""))
    return scorer.transform(
        encoded.withColumn("_vector", feature_vector(task.features))).drop("_vector")


@dataclass
class ForestResult:
    """A trained forest and its scored rows (training and test)."""

    model: RandomForestClassificationModel
    scored: DataFrame
    keep: tuple[str, ...]

    @property
    def nodes(self) -> int:
        return int(sum(tree.numNodes for tree in self.model.trees))

    def predictions(self) -> DataFrame:
        """Test rows with ``label`` and ``prediction``."""
        return (self.scored.where(F.col("split") == F.lit(TEST))
                .select(*self.keep, "label", "prediction"))

    def named_predictions(self) -> DataFrame:
        """Test rows with label and prediction written as ``Female`` / ``Male``."""
        return (self.scored.where(F.col("split") == F.lit(TEST))
                .select(*self.keep, codes.gender_name("label").alias("label"),
                        codes.gender_name("prediction").alias("prediction")))

    def summary(self, with_nodes: bool = True) -> DataFrame:
        """One row: trees, train_rows, test_rows, [nodes,] accuracy and majority_accuracy.

        ``accuracy`` is 100 - 100 x mismatches / test rows (NULL without test rows);
        ``majority_accuracy`` is the accuracy of always predicting the more frequent
        training label.
        """
        is_train = F.col("split") == F.lit(TRAIN)
        is_test = F.col("split") == F.lit(TEST)
        positive = F.col("label") == F.lit(1.0)
        counts = self.scored.agg(
            F.count_if(is_train).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.count_if(is_test & (F.col("label") != F.col("prediction"))).alias("mismatches"),
            F.count_if(is_train & positive).alias("train_positive"),
            F.count_if(is_test & positive).alias("test_positive"))
        majority_positive = F.col("train_positive") * 2 > F.col("train_rows")
        majority_hits = F.when(majority_positive, F.col("test_positive")).otherwise(
            F.col("test_rows") - F.col("test_positive"))
        accuracy = F.lit(100.0) - F.lit(100.0) * F.try_divide(
            F.col("mismatches").cast("double"), F.col("test_rows").cast("double"))
        majority = F.lit(100.0) * F.try_divide(majority_hits.cast("double"),
                                               F.col("test_rows").cast("double"))
        cols = [F.lit(self.model.getNumTrees).cast("int").alias("trees"),
                "train_rows", "test_rows"]
        if with_nodes:
            cols.append(F.lit(self.nodes).cast("bigint").alias("nodes"))
        cols += [accuracy.alias("accuracy"), majority.alias("majority_accuracy")]
        return counts.select(*cols)


def prepare(examples_df: DataFrame, keep: Sequence[str], split_keys: Sequence[str],
            train_fraction: float = schema.TRAIN_FRACTION,
            seed: int = schema.FOREST_SEED) -> DataFrame:
    """``keep`` columns, the label and vector that a forest trains on, and ``split``."""
    return examples_df.select(
        *keep, F.col("label").alias("label", metadata=_BINARY_LABEL),
        array_to_vector("features").alias("_vector"),
        split_side(split_keys, train_fraction, seed).alias("split"))


def _keep_columns(examples_df: DataFrame, keep: Sequence[str] | None) -> tuple[str, ...]:
    return tuple(keep) if keep is not None else tuple(
        c for c in examples_df.columns if c not in ("label", "features"))


def forest_report(examples_df: DataFrame,
                  split_keys: Sequence[str] = ("stop_id",), with_nodes: bool = True,
                  train_fraction: float = schema.TRAIN_FRACTION,
                  seed: int = schema.FOREST_SEED) -> DataFrame:
    """Train on the training side and report on the test side, reading the examples once.

    The compact prepared examples (label, vector, side) are cached for the forest's passes
    and the scoring pass, the one-row report is computed, and the cache is released.
    """
    prepared = prepare(examples_df, (), split_keys, train_fraction, seed) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        training = prepared.where(F.col("split") == F.lit(TRAIN)).select("label", "_vector")
        model = forest(seed).fit(training)
        scored = model.transform(prepared).select("label", "prediction", "split")
        report = ForestResult(model, scored, ()).summary(with_nodes)
        row = report.first()
    finally:
        prepared.unpersist()
    return examples_df.sparkSession.createDataFrame([tuple(row)], report.schema)


def train_and_test(examples_df: DataFrame,
                   split_keys: Sequence[str] = ("stop_id",),
                   keep: Sequence[str] | None = None,
                   train_fraction: float = schema.TRAIN_FRACTION,
                   seed: int = schema.FOREST_SEED, model_path: str | None = None) -> ForestResult:
    """Split ``examples_df`` by key hash, train the forest on the training side and score
    every row.

    With ``model_path``, the forest is stored there, and one already there is used untrained.
    """
    keep = _keep_columns(examples_df, keep)
    prepared = prepare(examples_df, keep, split_keys, train_fraction, seed)
    training = prepared.where(F.col("split") == F.lit(TRAIN)).select("label", "_vector")
    # The forest makes several passes (statistics, split candidates, bagging): cache the
    # compact training rows for the fit only, so the source is read once for training.
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = stored_forest(examples_df.sparkSession, model_path,
                              lambda: forest(seed).fit(training))
    finally:
        training.unpersist()
    scored = model.transform(prepared).select(*keep, "label", "prediction", "split")
    return ForestResult(model, scored, keep)


def feature_importances(spark: SparkSession, model: RandomForestClassificationModel,
                        feature_names: Sequence[str]) -> DataFrame:
    """``(position, feature, importance)``: the forest's impurity-based importance of each
    feature (they add up to 1), from the trained model's one value per feature."""
    values = model.featureImportances.toArray()
    rows = [(i, name, float(values[i]) if i < len(values) else 0.0)
            for i, name in enumerate(feature_names)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def success_rate(scored: DataFrame) -> DataFrame:
    """One row: ``rows``, ``mismatches`` (label differs from prediction) and
    ``success_rate`` = 100 - 100 x mismatches / rows, NULL when there are no rows."""
    counts = scored.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col("label") != F.col("prediction")).alias("mismatches"))
    rate = F.lit(100.0) - F.lit(100.0) * F.try_divide(F.col("mismatches").cast("double"),
                                                      F.col("rows").cast("double"))
    return counts.select("rows", "mismatches", rate.alias("success_rate"))


def tree_nodes(spark: SparkSession, model: RandomForestClassificationModel, path: str,
               feature_names: Sequence[str] | None = None) -> DataFrame:
    """The trees of a forest as a table: one row per node with its split or leaf prediction.

    The model is saved at ``path`` with ``pyspark.ml``'s writer, which stores the nodes as
    Parquet, and that table is read back: ``tree``, ``node``, ``is_leaf``, ``feature``,
    ``feature_name`` (from ``feature_names``), ``threshold`` (a row goes left when its value
    is at most the threshold), ``left``, ``right``, ``prediction``, ``impurity``, ``gain``.
    """
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    node = F.col("nodeData")
    is_leaf = node["leftChild"] < 0
    threshold = F.when(~is_leaf & (node["split"]["numCategories"] < 0),
                       F.get(node["split"]["leftCategoriesOrThreshold"], 0))
    feature = F.when(~is_leaf, node["split"]["featureIndex"]).cast("int")
    names = F.array(*[F.lit(n) for n in (feature_names or [])])
    name = F.when(feature.isNotNull() & (feature < F.size(names)),
                  F.element_at(names, feature + 1)).cast("string")
    return data.select(
        F.col("treeID").cast("int").alias("tree"),
        node["id"].cast("int").alias("node"),
        is_leaf.alias("is_leaf"),
        feature.alias("feature"),
        name.alias("feature_name"),
        threshold.cast("double").alias("threshold"),
        F.when(~is_leaf, node["leftChild"]).cast("int").alias("left"),
        F.when(~is_leaf, node["rightChild"]).cast("int").alias("right"),
        node["prediction"].cast("double").alias("prediction"),
        node["impurity"].cast("double").alias("impurity"),
        F.when(~is_leaf, node["gain"]).cast("double").alias("gain"),
    )
