"""Jobs that judge and repair a new raw export.

Each job takes a session and the folder holding the tables. The SQL constants state the same
results in plain SQL over the tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incident_analytics import schema
from incident_analytics.operators import drift, repair
from incident_analytics.plans.line_jobs import PARSED_RECORDS_SQL, parsed_records
from incident_analytics.session import work_path
from incident_analytics.sources.tables import read_stop_lines, read_stops, write_table


def repair_stop_lines(spark: SparkSession, folder: str, records_path: str | None = None,
                      rejected_path: str | None = None) -> DataFrame:
    """Write the records of an export, garbled ones repaired, and return that table.

    Lines that still make no record go to a second table with their number of fields. Both paths
    must be new; by default each run gets folders of its own.
    """
    split = repair.split_repaired(read_stop_lines(spark, folder))
    write_table(split.where("surplus IS NULL").selectExpr(
        "file_name", "line_no", "line", "size(fields) AS field_count"),
        rejected_path or work_path(spark, "unrepaired-lines"))
    return write_table(repair.repaired_records(split),
                       records_path or work_path(spark, "repaired-records"))


def export_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each field of the new export's records departs from the loaded stops, to judge
    whether models and dictionaries made from those still fit."""
    return drift.field_drift(read_stops(spark, folder, schema.RECORD_FIELDS),
                             parsed_records(spark, folder).select(*schema.RECORD_FIELDS),
                             schema.RECORD_FIELDS)


# --- The same results in plain SQL over tables named stops and stop_lines. ---

# Fields beyond the 35th go one at a time, as long as they can't be the geolocation.
REPAIRED_LINES_SQL = """
WITH RECURSIVE cut AS (
  SELECT file_name, line_no, substr(line, 1, length(line) - 4) AS rest FROM stop_lines
  WHERE length(line) >= 4 AND line IS DISTINCT FROM (
    SELECT min(line) FROM stop_lines
    WHERE line_no = 1 AND file_name = (SELECT min(file_name) FROM stop_lines))
),
split AS (
  SELECT file_name, line_no,
         CASE WHEN rest LIKE '"%"' THEN '","' ELSE ';' END AS sep,
         CASE WHEN rest LIKE '"%"' THEN string_split(substr(rest, 2, length(rest) - 2), '","')
              ELSE string_split(rest, ';') END AS f
  FROM cut
),
shorter AS (
  SELECT * FROM split WHERE len(f) >= 34
  UNION ALL
  SELECT file_name, line_no, sep, f[:len(f) - 1] FROM shorter
  WHERE len(f) > 35 AND f[len(f)] <> '' AND f[len(f)] NOT LIKE '(%)'
),
final AS (SELECT *, greatest(len(f) - 35, 0) AS more FROM shorter
          QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY len(f)) = 1),
joined AS (SELECT file_name, line_no,
                  f[:4] || [CASE WHEN sep = ';' THEN array_to_string(f[5:5 + more], ';')
                                 ELSE array_to_string(f[5:5 + more], '","') END]
                  || f[6 + more:] AS f FROM final)
SELECT file_name, line_no, """ + ", ".join(
    f"f[{at + 1}] AS {name}" for name, at in schema.RECORD_POSITIONS) + " FROM joined"

EXPORT_DRIFT_SQL = (
    "WITH records AS (" + PARSED_RECORDS_SQL + "), counts AS ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS field, v, sum(o)::HUGEINT AS o, sum(n)::HUGEINT AS n FROM ("
        f"SELECT coalesce({f}, '') AS v, 1 AS o, 0 AS n FROM stops UNION ALL "
        f"SELECT {f}, 0, 1 FROM records) GROUP BY v" for f in schema.RECORD_FIELDS)
    + """),
shifts AS (SELECT *, sum(o) OVER (PARTITION BY field) AS os, sum(n) OVER (PARTITION BY field) AS ns
           FROM counts),
ranked AS (SELECT *, abs(o * ns - n * os) AS shift FROM shifts)
SELECT field, CAST(sum(abs(o / os - n / ns)) / 2 AS DOUBLE) AS drift,
       CAST(coalesce(sum(n / ns) FILTER (WHERE o = 0), 0) AS DOUBLE) AS new_share,
       CASE WHEN max(shift) > 0 THEN first(v ORDER BY shift DESC, v) END AS top_value
FROM ranked GROUP BY field""")
