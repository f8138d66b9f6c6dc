"""Jobs over raw export lines (the ``stop_lines`` table): parsing, validation and the
analyses that start from raw text.

Each job takes a session and the folder holding the tables and returns its result. Jobs that
publish a table (records, quarantine) write it under the session's checkpoint folder and
return the written table. The SQL constants state the same results in plain SQL over tables
registered under their own names; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.functions.text import drop_field, trim_suffix
from incident_analytics.operators import classify, cluster, dictionary, encode, parse
from incident_analytics.session import work_path
from incident_analytics.sources.attempts import read_committed, write_attempt
from incident_analytics.sources.tables import read_stop_lines, write_table

RECORD_KEY = ("file_name", "line_no")


def drop_header(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines without any copy of the header line."""
    return parse.drop_header(read_stop_lines(spark, folder))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of every data line: trailer cut, split on ';', trailing empty fields dropped."""
    return parse.split_lines(read_stop_lines(spark, folder))


def trimmed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of at least four characters, with ``rest``: the line without its last four
    characters, whatever they are."""
    lines = read_stop_lines(spark, folder)
    return (lines.where(F.length("line") >= F.lit(schema.TRAILER_LENGTH))
            .select("file_name", "line_no", trim_suffix("line").alias("rest")))


def arity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines whose field count is 34 or 35, with their fields; other counts are
    dropped."""
    split = parse.split_lines(read_stop_lines(spark, folder))
    return split.where(F.col("field_count").isin(*schema.KEPT_FIELD_COUNTS)).select(
        "file_name", "line_no", "fields")


def record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Field arrays of the kept lines in the 34-field layout: a 35-field line loses its last
    field (the geolocation), a 34-field line stays as it is."""
    split = parse.split_lines(read_stop_lines(spark, folder))
    full = max(schema.KEPT_FIELD_COUNTS)
    kept = split.where(F.col("field_count").isin(*schema.KEPT_FIELD_COUNTS))
    return kept.select("file_name", "line_no",
                       F.when(F.col("field_count") == full, drop_field("fields", full - 1))
                       .otherwise(F.col("fields")).alias("fields"))


def parsed_records(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Stop records parsed from the export lines (not written anywhere); with ``strict``, a
    line too short to hold its trailer fails the job instead of being dropped."""
    return parse.parse_records(read_stop_lines(spark, folder), strict=strict)


def ingest_stop_lines(spark: SparkSession, folder: str,
                      records_path: str | None = None, strict: bool = False) -> DataFrame:
    """Parse the export lines into the records table and return the written table.

    ``records_path`` (new for every run by default) holds the records of one export, to be
    read with ``read_committed``. A run restarted there after a stop ignores what the stopped
    run left and writes all records; once they are complete, a further run returns them as
    they are. So the table holds every kept line exactly once, and nothing is replaced.
    """
    path = records_path or work_path(spark, "records")
    written = read_committed(spark, path)
    if written is None:
        write_attempt(parsed_records(spark, folder, strict), path)
        written = read_committed(spark, path)
    return written


def rejected_lines(spark: SparkSession, folder: str,
                   quarantine_path: str | None = None) -> DataFrame:
    """Write every line that does not become a record to a quarantine table, with the
    reason, and return that table."""
    path = quarantine_path or work_path(spark, "rejected_lines")
    return write_table(parse.rejected_lines(read_stop_lines(spark, folder)), path)


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per export file, outcome and field count."""
    return parse.line_quality(read_stop_lines(spark, folder))


def line_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency dictionaries of the seven free-text fields of the parsed records."""
    return dictionary.frequency_dictionaries(parsed_records(spark, folder),
                                             schema.INDEXED_COLUMNS)


def stop_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Entry job: parse the export lines, encode each record and fit two k-means clusters
    over the 16 BASE codes; one row per cluster and centre coordinate."""
    records = parsed_records(spark, folder)
    encoded = encode.encode(records, keep=RECORD_KEY, code_columns=schema.CODE_COLUMNS)
    fitted = cluster.fit_kmeans(encoded, schema.BASE_FEATURES)
    return cluster.centers_table(encoded, fitted)


def injury_model(spark: SparkSession, folder: str) -> DataFrame:
    """From raw lines: train a 3-tree forest predicting personal injury on about 70% of the
    records and report its accuracy on the other 30%."""
    examples = classify.examples(parsed_records(spark, folder), classify.INJURY, keep=RECORD_KEY)
    return classify.forest_report(examples, split_keys=RECORD_KEY, with_nodes=False)


def gender_model(spark: SparkSession, folder: str,
                 predictions_path: str | None = None) -> DataFrame:
    """From raw lines: train a 3-tree forest predicting the driver's gender on about 70% of
    the records and report its accuracy on the other 30%.

    The same forest's test records, with label and prediction as names, are written to
    ``predictions_path`` (new for every run by default).
    """
    examples = classify.examples(parsed_records(spark, folder), classify.GENDER, keep=RECORD_KEY)
    result = classify.train_and_test(examples, split_keys=RECORD_KEY)
    # Scored once: the listing and the report both read the written scores.
    result.scored = write_table(result.scored, work_path(spark, "gender_scores"))
    write_table(result.named_predictions(),
                predictions_path or work_path(spark, "gender_predictions"))
    return result.summary(with_nodes=False)


def injury_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test records of the raw-line injury model, with label and prediction (0.0 or 1.0)."""
    records = parsed_records(spark, folder)
    examples = classify.examples(records, classify.INJURY, keep=RECORD_KEY)
    return classify.train_and_test(examples, split_keys=RECORD_KEY).predictions()


def gender_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test records of the raw-line gender model, with label and prediction as names."""
    records = parsed_records(spark, folder)
    examples = classify.examples(records, classify.GENDER, keep=RECORD_KEY)
    result = classify.train_and_test(examples, split_keys=RECORD_KEY)
    return result.named_predictions()


# --- The same results in plain SQL over tables named stop_lines, for cross-checking. ---

# Lines with their header flag, field array, field count and outcome.
CLASSIFIED_LINES_SQL = """
WITH header AS (
  SELECT min(line) AS h FROM stop_lines
  WHERE line_no = 1 AND file_name = (SELECT min(file_name) FROM stop_lines)
),
cut AS (
  SELECT file_name, line_no, line,
         line IS NOT DISTINCT FROM (SELECT h FROM header) AS is_header,
         length(line) < 4 AS is_short,
         substr(line, 1, greatest(length(line) - 4, 0)) AS rest
  FROM stop_lines
),
split AS (
  SELECT *,
         CASE WHEN is_short THEN NULL
              WHEN rest = '' THEN ['']
              WHEN regexp_replace(rest, ';+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(rest, ';+$', ''), ';') END AS fields
  FROM cut
)
SELECT file_name, line_no, line, fields,
       CAST(coalesce(len(fields), 0) AS INTEGER) AS field_count,
       CASE WHEN is_header THEN 'header' WHEN is_short THEN 'short'
            WHEN len(fields) IN (34, 35) THEN 'kept' ELSE 'dropped' END AS outcome
FROM split
"""

DROP_HEADER_SQL = """
SELECT file_name, line_no, line FROM stop_lines
WHERE line IS DISTINCT FROM (
  SELECT min(line) FROM stop_lines
  WHERE line_no = 1 AND file_name = (SELECT min(file_name) FROM stop_lines))
"""

SPLIT_FIELDS_SQL = (
    "SELECT file_name, line_no, fields, field_count FROM (" + CLASSIFIED_LINES_SQL + ") c "
    "WHERE outcome NOT IN ('header', 'short')"
)

PARSED_RECORDS_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(f"fields[{pos + 1}] AS {name}" for name, pos in schema.RECORD_POSITIONS)
    + " FROM (" + CLASSIFIED_LINES_SQL + ") c WHERE outcome = 'kept'"
)

REJECTED_LINES_SQL = (
    "SELECT file_name, line_no, line, "
    "CASE WHEN outcome = 'dropped' THEN 'field_count' ELSE outcome END AS reason, field_count "
    "FROM (" + CLASSIFIED_LINES_SQL + ") c WHERE outcome <> 'kept'"
)

LINE_QUALITY_SQL = (
    "SELECT file_name, outcome, field_count, count(*) AS lines FROM ("
    + CLASSIFIED_LINES_SQL + ") c GROUP BY file_name, outcome, field_count"
)

LINE_DICTIONARIES_SQL = (
    "WITH records AS (" + PARSED_RECORDS_SQL + "), pairs AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM records"
                         for c in schema.INDEXED_COLUMNS)
    + ") SELECT \"column\", value, count(*) AS rows, "
    "CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY count(*) DESC, value) - 1 "
    "AS DOUBLE) AS \"index\" FROM pairs GROUP BY \"column\", value"
)

TRIMMED_LINES_SQL = """
SELECT file_name, line_no, substr(line, 1, length(line) - 4) AS rest
FROM stop_lines WHERE length(line) >= 4
"""

ARITY_LINES_SQL = (
    "SELECT file_name, line_no, fields FROM (" + CLASSIFIED_LINES_SQL + ") c "
    "WHERE outcome NOT IN ('header', 'short') AND field_count IN (34, 35)"
)

RECORD_FIELDS_SQL = (
    "SELECT file_name, line_no, CASE WHEN field_count = 35 THEN fields[1:34] ELSE fields END "
    "AS fields FROM (" + CLASSIFIED_LINES_SQL + ") c "
    "WHERE outcome NOT IN ('header', 'short') AND field_count IN (34, 35)"
)

EXPORT_LINES_SQL = "SELECT file_name, line_no, line FROM stop_lines"
