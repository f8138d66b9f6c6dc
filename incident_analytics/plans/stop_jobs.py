"""Jobs over the loaded stop table (``stops``, one row per charge of a stop).

Each job takes a session and the folder holding the tables and returns its result table. The
jobs read only the columns they use. The SQL constants state the same results in plain SQL over
tables registered under their own names; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.functions import codes
from incident_analytics.operators import classify, cluster, dictionary, encode, features, profile
from incident_analytics.operators.stored import stored_clustering
from incident_analytics.session import work_path
from incident_analytics.sources.tables import read_state_probes, read_stops, write_table

KEY = ("stop_id", "charge")
STRING_COLUMNS = schema.EXPORT_FIELDS


def _stops(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_stops(spark, folder, list(dict.fromkeys(columns)) or None)


def _encoded(spark: SparkSession, folder: str,
             code_columns=schema.CODE_COLUMNS, keep=KEY) -> DataFrame:
    return encode.encode(_stops(spark, folder, *keep, *schema.RECORD_FIELDS),
                         keep=keep, code_columns=code_columns)


# --- Rule encoders ---------------------------------------------------------------------------

def encode_stops(spark: SparkSession, folder: str, encoded_path: str | None = None) -> DataFrame:
    """Encode every stop row into the 17 integer code columns and write the encoded table."""
    path = encoded_path or work_path(spark, "encoded_stops")
    return write_table(_encoded(spark, folder), path)


def _one_code(spark: SparkSession, folder: str, source: str, name: str, expr) -> DataFrame:
    return _stops(spark, folder, *KEY, source).select(*KEY, source, expr.alias(name))


def day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Part of day of each stop row from its time text."""
    return _one_code(spark, folder, "time_of_stop", "day_part", codes.day_part("time_of_stop"))


def vehicle_code(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle type code of each stop row from the two-digit prefix of its vehicle type."""
    return _one_code(spark, folder, "vehicle_type", "vehicle_code",
                     codes.vehicle_code("vehicle_type"))


def model_year(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned model year of each stop row."""
    return _one_code(spark, folder, "year", "model_year", codes.model_year("year"))


def race_code(spark: SparkSession, folder: str) -> DataFrame:
    """Race code of each stop row."""
    return _one_code(spark, folder, "race", "race_code", codes.race_code("race"))


def gender_code(spark: SparkSession, folder: str) -> DataFrame:
    """Gender code of each stop row."""
    return _one_code(spark, folder, "gender", "gender_code", codes.gender_code("gender"))


def violation_code(spark: SparkSession, folder: str) -> DataFrame:
    """Violation type code of each stop row."""
    return _one_code(spark, folder, "violation_type", "violation_code",
                     codes.violation_code("violation_type"))


def yes_no_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven Yes/No flags of each stop row as 1, 0 or -1."""
    return _encoded(spark, folder, code_columns=schema.FLAG_COLUMNS)


def out_of_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a well-formed two-character state, flagged 1 when not the home state."""
    return encode.out_of_state_rows(_stops(spark, folder, *KEY, "state"))


def valid_states(spark: SparkSession, folder: str) -> DataFrame:
    """Stop rows whose state has exactly two characters (spaces count)."""
    return _stops(spark, folder, *KEY, "state").where(codes.well_formed_state("state"))


def code_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per code column and code value, unknown and fill codes included."""
    return encode.code_distribution(_encoded(spark, folder))


# --- Feature vectors and labelled examples ---------------------------------------------------

def base_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-value BASE feature array of every stop row."""
    return features.assemble(_encoded(spark, folder), schema.BASE_FEATURES)


def alt_features(spark: SparkSession, folder: str) -> DataFrame:
    """The alternative 15-value feature array (with injury, without gender and violation)."""
    return features.assemble(_encoded(spark, folder), schema.ALT_FEATURES)


def _examples(spark: SparkSession, folder: str, task: classify.Task) -> DataFrame:
    return classify.examples(_stops(spark, folder, *KEY, *schema.RECORD_FIELDS), task, KEY)


def injury_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Injury label (personal_injury exactly 'Yes') with the BASE feature array."""
    return _examples(spark, folder, classify.INJURY)


def gender_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Gender label (gender exactly 'F') with the 16 features that leave out gender."""
    return _examples(spark, folder, classify.GENDER)


# --- Frequency dictionaries ------------------------------------------------------------------

def _dictionary_input(spark: SparkSession, folder: str) -> DataFrame:
    return _stops(spark, folder, *KEY, *schema.INDEXED_COLUMNS)


def _column_dictionary(spark: SparkSession, folder: str, column: str) -> DataFrame:
    rows = _stops(spark, folder, column)
    return dictionary.frequency_dictionaries(rows, [column]).select(
        "value", F.col("index").alias(f"{column}_index"))


def index_color(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of each colour value."""
    return _column_dictionary(spark, folder, "color")


def index_make(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of each make value."""
    return _column_dictionary(spark, folder, "make")


def index_model(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of each model value."""
    return _column_dictionary(spark, folder, "model")


def index_location(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of each location value."""
    return _column_dictionary(spark, folder, "location")


def index_driver_city(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of each driver city value."""
    return _column_dictionary(spark, folder, "driver_city")


def index_driver_state(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of each driver state value."""
    return _column_dictionary(spark, folder, "driver_state")


def index_dl_state(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of each licence state value."""
    return _column_dictionary(spark, folder, "dl_state")


def index_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency dictionaries of the seven free-text columns."""
    return dictionary.frequency_dictionaries(_dictionary_input(spark, folder))


def _fitted_dictionaries(spark: SparkSession, rows: DataFrame, columns=schema.INDEXED_COLUMNS,
                         with_size: bool = False) -> DataFrame:
    return dictionary.fit_dictionaries(rows, work_path(spark, "dictionaries"), columns,
                                       with_size=with_size)


def indexed_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Every stop row with its seven free-text values replaced by their frequency index."""
    rows = _dictionary_input(spark, folder)
    return dictionary.index_columns(rows, _fitted_dictionaries(spark, rows))


def decode_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every stop row's seven indices mapped back to the values they stand for."""
    rows = _dictionary_input(spark, folder)
    dicts = _fitted_dictionaries(spark, rows)
    return dictionary.decode_columns(dictionary.index_columns(rows, dicts), dicts)


def one_hot_dl_state(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot list of each row's licence state by its dictionary index, last one dropped."""
    rows = _stops(spark, folder, *KEY, "dl_state")
    dicts = _fitted_dictionaries(spark, rows, ["dl_state"], with_size=True)
    return dictionary.one_hot(rows, dicts, "dl_state")


def stack_indices(spark: SparkSession, folder: str) -> DataFrame:
    """The seven indices of every stop row stacked as rows, one per source column."""
    rows = _dictionary_input(spark, folder)
    return features.stack_indices(
        dictionary.index_columns(rows, _fitted_dictionaries(spark, rows)))


def index_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every stop row's seven indices, each wrapped as a one-element array."""
    rows = _dictionary_input(spark, folder)
    return features.index_vectors(
        dictionary.index_columns(rows, _fitted_dictionaries(spark, rows)))


def union_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of the BASE feature arrays and the stacked one-element index arrays."""
    stacked = stack_indices(spark, folder)
    return features.union_vectors(base_features(spark, folder), stacked)


def sorted_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each registration state's first position in the sorted list of all states."""
    return dictionary.sorted_codes(_stops(spark, folder, "state"), "state")


def sorted_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each probe state in the sorted state list after removing one blank."""
    return dictionary.sorted_lookup(_stops(spark, folder, "state"),
                                    read_state_probes(spark, folder), "state")


# --- Profiles --------------------------------------------------------------------------------

def distinct_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each of the 27 record fields."""
    return profile.distinct_values(_stops(spark, folder, *schema.RECORD_FIELDS),
                                   schema.RECORD_FIELDS)


def distinct_ints(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned model years."""
    return _stops(spark, folder, "year").select(
        codes.model_year("year").alias("model_year")).distinct()


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of each text column of stops."""
    return profile.column_profile(_stops(spark, folder, *STRING_COLUMNS), STRING_COLUMNS)


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of the seven free-text columns (error well under 5%)."""
    return profile.approx_distinct(_stops(spark, folder, *schema.INDEXED_COLUMNS),
                                   schema.INDEXED_COLUMNS)


def approx_top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations holding at least 1% of all stop rows, with their row counts."""
    return profile.frequent_values(_stops(spark, folder, "location"), "location", 0.01)


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` stop rows by stop_id, charge and recorded_at."""
    return profile.preview(read_stops(spark, folder), ["stop_id", "charge", "recorded_at"], n)


# Stop-level fields: shared by the charge rows of one stop. The charge's own fields
# (description, charge, article, violation_type) are left out.
STOP_LEVEL_FIELDS = tuple(c for c in schema.EXPORT_FIELDS
                          if c not in ("description", "charge", "article", "violation_type"))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recording delay profile: stop rows and stops per year of the stop date and band of
    days between the stop date and the day the row entered the export."""
    rows = _stops(spark, folder, "stop_id", "date_of_stop", "recorded_at")
    day = codes.stop_date("date_of_stop")
    delay = F.datediff(F.to_date("recorded_at"), day)
    banded = rows.select("stop_id", F.year(day).alias("stop_year"),
                         codes.delay_band(delay).alias("delay_band"))
    return banded.groupBy("stop_year", "delay_band").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("stop_id").alias("stops"))


def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How many (stop_id, charge) keys occur once, twice, ...: rows equal in that key are
    exact copies, so this counts the repeated rows of the export."""
    return profile.repeat_histogram(_stops(spark, folder, *KEY), KEY).select(
        F.col("copies").cast("int"), "keys", "rows")


def stop_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stop-level field: stops, and stops whose charge rows disagree on the field."""
    rows = _stops(spark, folder, "stop_id", *STOP_LEVEL_FIELDS)
    return profile.conflicting_groups(rows, "stop_id", STOP_LEVEL_FIELDS).select(
        F.col("column").alias("field"), F.col("groups").alias("stops"),
        F.col("conflicting_groups").alias("conflicting_stops"))


# --- Clustering ------------------------------------------------------------------------------

# The jobs below fit their model on the stop rows. Given a ``model_path``, they store it there the
# first time, and use the one already there untrained from then on.

def _clustered(spark: SparkSession, folder: str, model_path: str | None, *extra: str):
    rows = _stops(spark, folder, *KEY, *schema.RECORD_FIELDS, *extra)
    encoded = encode.encode(rows, keep=(*KEY, *extra))
    return encoded, stored_clustering(
        spark, model_path, lambda: cluster.fit_kmeans(encoded, schema.BASE_FEATURES))


def kmeans_centers(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Centres of two k-means clusters over the BASE codes of all stop rows."""
    encoded, fitted = _clustered(spark, folder, model_path)
    return cluster.centers_table(encoded, fitted)


def kmeans_assign(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every stop row with its BASE feature array and its nearer k-means centre."""
    encoded, fitted = _clustered(spark, folder, model_path)
    return encoded.select(*KEY, features.feature_array(schema.BASE_FEATURES).alias("features"),
                          cluster.nearest_center(fitted).alias("cluster"))


def cluster_report(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Race, gender, vehicle type, make and model of every stop row, with its cluster."""
    encoded, fitted = _clustered(spark, folder, model_path, *schema.REPORT_COLUMNS)
    return cluster.assign(encoded, fitted, keep=(*KEY, *schema.REPORT_COLUMNS))


def cluster_members(spark: SparkSession, folder: str, cluster_id: int = 1,
                    model_path: str | None = None) -> DataFrame:
    """Report rows of one cluster (cluster 1 by default)."""
    return cluster.cluster_members(cluster_report(spark, folder, model_path), cluster_id)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Stop rows in each cluster; an empty cluster reports 0. The sizes come from the same
    distinct-vector table as the fit, so the stop table is read once."""
    rows = _stops(spark, folder, *KEY, *schema.RECORD_FIELDS)
    return cluster.fit_and_size(encode.encode(rows))[1]


def cluster_profile(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Stop rows per cluster, attribute and value of race, gender, vehicle type, make, model."""
    return cluster.cluster_profile(cluster_report(spark, folder, model_path))


def cluster_flag_rates(spark: SparkSession, folder: str,
                       model_path: str | None = None) -> DataFrame:
    """Per cluster and Yes/No flag: rows, rows flagged Yes, unknown rows and the Yes share,
    to compare clusters on outcomes such as injury, accident or alcohol."""
    encoded, fitted = _clustered(spark, folder, model_path)
    assigned = encoded.select(*schema.FLAG_COLUMNS,
                              cluster.nearest_center(fitted).alias("cluster"))
    return cluster.flag_rates(assigned)


# --- Classification --------------------------------------------------------------------------

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each stop row's side of a repeatable 70/30 split by stop."""
    return classify.train_test_split(_stops(spark, folder, *KEY))


def _forest(spark: SparkSession, folder: str, task: classify.Task,
            model_path: str | None = None) -> classify.ForestResult:
    return classify.train_and_test(_examples(spark, folder, task), ("stop_id",), KEY,
                                   model_path=model_path)


def injury_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train the injury forest on the training stops; model size and held-out accuracy."""
    return classify.forest_report(_examples(spark, folder, classify.INJURY))


def gender_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train the gender forest on the training stops; model size and held-out accuracy."""
    return classify.forest_report(_examples(spark, folder, classify.GENDER))


def injury_predictions(spark: SparkSession, folder: str,
                       model_path: str | None = None) -> DataFrame:
    """Label and predicted injury of every test row."""
    return _forest(spark, folder, classify.INJURY, model_path).predictions()


def gender_predictions(spark: SparkSession, folder: str,
                       model_path: str | None = None) -> DataFrame:
    """Label and predicted gender, as names, of every test row."""
    return _forest(spark, folder, classify.GENDER, model_path).named_predictions()


def forest_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of the trained injury and gender forests: splits, thresholds and leaves."""
    tables = []
    for task in (classify.INJURY, classify.GENDER):
        result = _forest(spark, folder, task)
        nodes = classify.tree_nodes(spark, result.model, work_path(spark, f"{task.name}_forest"),
                                    task.features)
        tables.append(nodes.select(F.lit(task.name).alias("model"), "*"))
    return tables[0].unionByName(tables[1])


def forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importance of each code in the trained injury and gender forests."""
    tables = []
    for task in (classify.INJURY, classify.GENDER):
        model = _forest(spark, folder, task).model
        tables.append(classify.feature_importances(spark, model, task.features)
                      .select(F.lit(task.name).alias("model"), "*"))
    return tables[0].unionByName(tables[1])


def success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the stand-in rule "injury when accident is Yes" over all stop rows."""
    rows = _stops(spark, folder, "accident", "personal_injury")
    return classify.success_rate(rows.select(
        codes.injury_label("personal_injury").alias("label"),
        codes.injury_label("accident").alias("prediction")))


# --- The same results in plain SQL over tables named stops and state_probes. ---

# Code expressions of the encoders in SQL, by code column.
CODE_SQL = {
    "day_part": (
        "CASE WHEN TRY_CAST(NULLIF(regexp_extract(time_of_stop, '^[0-9+-][0-9]', 0), '') "
        "AS INTEGER) BETWEEN 0 AND 5 THEN 0 "
        "WHEN TRY_CAST(NULLIF(regexp_extract(time_of_stop, '^[0-9+-][0-9]', 0), '') "
        "AS INTEGER) BETWEEN 6 AND 11 THEN 1 "
        "WHEN TRY_CAST(NULLIF(regexp_extract(time_of_stop, '^[0-9+-][0-9]', 0), '') "
        "AS INTEGER) BETWEEN 12 AND 23 THEN 2 ELSE -1 END"),
    "vehicle_code": (
        "coalesce(TRY_CAST(NULLIF(regexp_extract(vehicle_type, '^[0-2][0-9]', 0), '') "
        "AS INTEGER), -1)"),
    "model_year": (
        "CASE WHEN regexp_full_match(year, '[0-9]{4}') "
        "AND CAST(year AS INTEGER) BETWEEN 1940 AND 2017 THEN CAST(year AS INTEGER) "
        "ELSE 2001 END"),
    "race_code": (
        "CASE race WHEN 'WHITE' THEN 0 WHEN 'ASIAN' THEN 1 WHEN 'BLACK' THEN 2 "
        "WHEN 'OTHER' THEN 3 WHEN 'No' THEN 4 WHEN 'NATIVE AMERICAN' THEN 5 "
        "WHEN 'HISPANIC' THEN 6 ELSE -1 END"),
    "gender_code": "CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE -1 END",
    "violation_code": (
        "CASE violation_type WHEN 'Citation' THEN 0 WHEN 'Warning' THEN 1 ELSE -1 END"),
    **{flag: f"CASE {flag} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 ELSE -1 END"
       for flag in schema.FLAG_COLUMNS},
}

ENCODED_STOPS_SQL = (
    "SELECT stop_id, charge, "
    + ", ".join(f"CAST({CODE_SQL[c]} AS INTEGER) AS {c}" for c in schema.CODE_COLUMNS)
    + " FROM stops"
)

DAY_PART_SQL = f"SELECT stop_id, charge, time_of_stop, {CODE_SQL['day_part']} AS day_part FROM stops"
VEHICLE_CODE_SQL = (f"SELECT stop_id, charge, vehicle_type, {CODE_SQL['vehicle_code']} "
                    "AS vehicle_code FROM stops")
MODEL_YEAR_SQL = f"SELECT stop_id, charge, year, {CODE_SQL['model_year']} AS model_year FROM stops"
RACE_CODE_SQL = f"SELECT stop_id, charge, race, {CODE_SQL['race_code']} AS race_code FROM stops"
GENDER_CODE_SQL = (f"SELECT stop_id, charge, gender, {CODE_SQL['gender_code']} "
                   "AS gender_code FROM stops")
VIOLATION_CODE_SQL = (f"SELECT stop_id, charge, violation_type, {CODE_SQL['violation_code']} "
                      "AS violation_code FROM stops")
YES_NO_FLAGS_SQL = (
    "SELECT stop_id, charge, "
    + ", ".join(f"{CODE_SQL[c]} AS {c}" for c in schema.FLAG_COLUMNS) + " FROM stops"
)
OUT_OF_STATE_SQL = (
    "SELECT stop_id, charge, state, CASE WHEN state = 'MD' THEN 0 ELSE 1 END AS out_of_state "
    "FROM stops WHERE length(state) = 2"
)
CODE_DISTRIBUTION_SQL = (
    "WITH e AS (" + ENCODED_STOPS_SQL + ") "
    + " UNION ALL ".join(f"SELECT '{c}' AS code_column, {c} AS code, count(*) AS rows "
                         f"FROM e GROUP BY {c}" for c in schema.CODE_COLUMNS)
)


def _feature_sql(columns) -> str:
    return "[" + ", ".join(f"CAST({CODE_SQL[c]} AS DOUBLE)" for c in columns) + "]"


BASE_FEATURES_SQL = (f"SELECT stop_id, charge, {_feature_sql(schema.BASE_FEATURES)} "
                     "AS features FROM stops")
ALT_FEATURES_SQL = (f"SELECT stop_id, charge, {_feature_sql(schema.ALT_FEATURES)} "
                    "AS features FROM stops")
INJURY_EXAMPLES_SQL = (
    "SELECT stop_id, charge, "
    "CAST(CASE WHEN personal_injury = 'Yes' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label, "
    f"{_feature_sql(schema.BASE_FEATURES)} AS features FROM stops"
)
GENDER_EXAMPLES_SQL = (
    "SELECT stop_id, charge, CAST(CASE WHEN gender = 'F' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label, "
    f"{_feature_sql(schema.GENDER_FEATURES)} AS features FROM stops"
)

INDEX_DICTIONARIES_SQL = (
    "WITH pairs AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", coalesce({c}, '') AS value FROM stops"
                         for c in schema.INDEXED_COLUMNS)
    + ") SELECT \"column\", value, count(*) AS rows, "
    "CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY count(*) DESC, value) - 1 "
    "AS DOUBLE) AS \"index\" FROM pairs GROUP BY \"column\", value"
)

INDEXED_STOPS_SQL = (
    "WITH d AS (" + INDEX_DICTIONARIES_SQL + ") SELECT s.stop_id, s.charge, "
    + ", ".join(f"(SELECT d.\"index\" FROM d WHERE d.\"column\" = '{c}' "
                f"AND d.value = coalesce(s.{c}, '')) AS {c}_index"
                for c in schema.INDEXED_COLUMNS)
    + " FROM stops s"
)

DECODE_INDEX_SQL = (
    "SELECT stop_id, charge, "
    + ", ".join(f"coalesce({c}, '') AS {c}" for c in schema.INDEXED_COLUMNS) + " FROM stops"
)

ONE_HOT_DL_STATE_SQL = """
WITH d AS (
  SELECT coalesce(dl_state, '') AS value,
         row_number() OVER (ORDER BY count(*) DESC, coalesce(dl_state, '')) - 1 AS idx
  FROM stops GROUP BY coalesce(dl_state, '')
)
SELECT s.stop_id, s.charge, coalesce(s.dl_state, '') AS dl_state,
       CAST(d.idx AS DOUBLE) AS dl_state_index,
       list_transform(range(0, (SELECT count(*) FROM d) - 1),
                      lambda i: CASE WHEN i = d.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[]
         AS dl_state_vec
FROM stops s JOIN d ON d.value = coalesce(s.dl_state, '')
"""

STACK_INDICES_SQL = (
    "WITH i AS (" + INDEXED_STOPS_SQL + ") "
    + " UNION ALL ".join(f"SELECT stop_id, charge, '{c}' AS source, {c}_index AS value FROM i"
                         for c in schema.DICTIONARY_COLUMNS)
)

UNION_VECTORS_SQL = (
    "SELECT stop_id, charge, 'base' AS source, features AS \"values\" FROM ("
    + BASE_FEATURES_SQL + ") b UNION ALL SELECT stop_id, charge, source, [value] AS \"values\" "
    "FROM (" + STACK_INDICES_SQL + ") s"
)

SORTED_CODES_SQL = """
SELECT state, count(*) AS rows,
       CAST(coalesce(sum(count(*)) OVER (ORDER BY state ROWS BETWEEN UNBOUNDED PRECEDING
                                         AND 1 PRECEDING), 0) AS INTEGER) AS code
FROM stops WHERE state IS NOT NULL GROUP BY state
"""

SORTED_LOOKUP_SQL = """
WITH c AS (
  SELECT state, count(*) - CASE WHEN state = ' ' THEN 1 ELSE 0 END AS rows
  FROM stops WHERE state IS NOT NULL GROUP BY state
), p AS (
  SELECT state, rows,
         coalesce(sum(rows) OVER (ORDER BY state ROWS BETWEEN UNBOUNDED PRECEDING
                                  AND 1 PRECEDING), 0) AS code
  FROM c
)
SELECT q.probe_id, q.probe,
       CAST(coalesce(CASE WHEN p.rows > 0 THEN p.code END, -1) AS INTEGER) AS position
FROM state_probes q LEFT JOIN p ON p.state = q.probe
"""

DISTINCT_STRINGS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS field, {c} AS value FROM stops" for c in schema.RECORD_FIELDS)

DISTINCT_INTS_SQL = f"SELECT DISTINCT {CODE_SQL['model_year']} AS model_year FROM stops"

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS null_rows, "
    f"count(*) FILTER (WHERE trim({c}) = '') AS blank_rows, "
    f"count(DISTINCT {c}) AS distinct_values FROM stops" for c in STRING_COLUMNS)

APPROX_DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS distinct_estimate FROM stops"
    for c in schema.INDEXED_COLUMNS)

APPROX_TOP_LOCATIONS_SQL = """
SELECT location, count(*) AS rows_estimate FROM stops WHERE location IS NOT NULL
GROUP BY location HAVING count(*) >= 0.01 * (SELECT count(*) FROM stops)
"""

PREVIEW_ROWS_SQL = "SELECT * FROM stops ORDER BY stop_id, charge, recorded_at LIMIT 20"

SUCCESS_RATE_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE coalesce(personal_injury = 'Yes', false)
                              <> coalesce(accident = 'Yes', false)) AS mismatches,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 - 100.0 * count(*) FILTER (
              WHERE coalesce(personal_injury = 'Yes', false)
                    <> coalesce(accident = 'Yes', false)) / count(*) END AS success_rate
FROM stops
"""

LATE_RECORDS_SQL = """
WITH d AS (
  SELECT stop_id,
         CASE WHEN regexp_full_match(date_of_stop, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(date_of_stop, '%m/%d/%Y') AS DATE) END AS day,
         CAST(recorded_at AS DATE) AS recorded_day
  FROM stops
)
SELECT CAST(year(day) AS INTEGER) AS stop_year,
       CASE WHEN day IS NULL THEN 'unreadable_date'
            WHEN recorded_day - day < 0 THEN 'before_stop'
            WHEN recorded_day - day < 30 THEN 'under_30_days'
            WHEN recorded_day - day <= 365 THEN '30_to_365_days'
            ELSE 'over_365_days' END AS delay_band,
       count(*) AS rows, count(DISTINCT stop_id) AS stops
FROM d GROUP BY 1, 2
"""

STOP_CONFLICTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(*) AS stops, "
    f"count(*) FILTER (WHERE n > 1) AS conflicting_stops FROM ("
    f"SELECT stop_id, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n "
    f"FROM stops GROUP BY stop_id) g" for c in STOP_LEVEL_FIELDS)


def _column_dictionary_sql(column: str) -> str:
    return (f"SELECT coalesce({column}, '') AS value, CAST(row_number() OVER (ORDER BY count(*) "
            f"DESC, coalesce({column}, '')) - 1 AS DOUBLE) AS {column}_index FROM stops "
            f"GROUP BY coalesce({column}, '')")


INDEX_COLOR_SQL = _column_dictionary_sql("color")
INDEX_MAKE_SQL = _column_dictionary_sql("make")
INDEX_MODEL_SQL = _column_dictionary_sql("model")
INDEX_LOCATION_SQL = _column_dictionary_sql("location")
INDEX_DRIVER_CITY_SQL = _column_dictionary_sql("driver_city")
INDEX_DRIVER_STATE_SQL = _column_dictionary_sql("driver_state")
INDEX_DL_STATE_SQL = _column_dictionary_sql("dl_state")

INDEX_VECTORS_SQL = (
    "SELECT stop_id, charge, "
    + ", ".join(f"[{c}_index] AS {c}_vec" for c in schema.DICTIONARY_COLUMNS)
    + " FROM (" + INDEXED_STOPS_SQL + ") i"
)

VALID_STATES_SQL = "SELECT stop_id, charge, state FROM stops WHERE length(state) = 2"

REPEATED_ROWS_SQL = """
SELECT CAST(copies AS INTEGER) AS copies, count(*) AS keys, CAST(sum(copies) AS BIGINT) AS rows
FROM (SELECT stop_id, charge, count(*) AS copies FROM stops GROUP BY stop_id, charge) k
GROUP BY copies
"""
