"""Analyses of the loaded stop table by stop, place, make and charge.

Each job takes a session and the folder holding the tables and returns its result table. In
``stops``, rows with the same stop and charge are copies. The SQL constants state the same results
in plain SQL over the table; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.operators import associations, consensus, disparity, hotspots, names
from incident_analytics.plans.stop_jobs import KEY, STOP_LEVEL_FIELDS
from incident_analytics.session import work_path
from incident_analytics.sources.tables import read_stops, write_table

OUTCOMES = ("Citation", "Warning")


def charge_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Charges given together: rules held by at least one stop in a thousand, with their
    confidence and lift."""
    return associations.association_rules(read_stops(spark, folder, KEY), *KEY).withColumnRenamed(
        "groups", "stops")


def accident_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Areas where accidents pile up: touching map cells of 0.01 degrees with at least 5 accident
    stops and 3 times the mean."""
    rows = read_stops(spark, folder, [*KEY, "latitude", "longitude", "accident"])
    cells = hotspots.grid_counts(rows, *KEY, marked=F.col("accident") == "Yes")
    return hotspots.hotspots(cells).withColumnsRenamed(
        {"events": "stops", "marked": "accident_stops"})


def stop_table(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the stop table, one row per stop instead of one per charge, and return it.

    Where a stop's charges disagree on a field, the value that most of them hold is taken.
    ``path`` must be new; by default each run gets a folder of its own.
    """
    rows = read_stops(spark, folder, [*KEY, "violation_type", *STOP_LEVEL_FIELDS])
    counts = [F.count("*").alias("charges"),
              *[F.count_if(F.col("violation_type") == name).alias(f"{name.lower()}s")
                for name in OUTCOMES]]
    return write_table(consensus.settle(rows, *KEY, STOP_LEVEL_FIELDS, counts),
                       path or work_path(spark, "stop-table"))


def clean_makes(spark: SparkSession, folder: str) -> DataFrame:
    """One clean make for every recorded spelling, cut-off names completed."""
    return names.clean_names(read_stops(spark, folder, ["make"]), "make", "clean_make")


def citation_disparity(spark: SparkSession, folder: str) -> DataFrame:
    """How often drivers of each race get a citation rather than a warning, against what their
    charges alone lead one to expect. Unreadable races count as ``unknown``."""
    rows = read_stops(spark, folder, [*KEY, "violation_type", "race"])
    known = F.col("race").isin(*[label for label, _ in schema.RACE_CODES])
    cases = rows.where(F.col("violation_type").isin(*OUTCOMES)).dropDuplicates(KEY).withColumn(
        "race", F.when(known, F.col("race")).otherwise("unknown"))
    found = disparity.outcome_disparity(cases, "race", "charge",
                                        F.col("violation_type") == "Citation")
    return found.withColumnsRenamed({"cases": "charges", "outcomes": "citations",
                                     "share": "citation_share"})


# --- The same results in plain SQL over a table named stops. ---

# Every subset of every stop's charges, which stays small for stops of a few charges.
CHARGE_RULES_SQL = """
WITH baskets AS (SELECT list_sort(list(DISTINCT charge)) AS items FROM stops GROUP BY stop_id),
n AS (SELECT count(*) AS n FROM baskets),
subsets AS (
  SELECT list_filter(items, lambda c, i: (m >> (i - 1)) & 1 = 1) AS items
  FROM (SELECT items, unnest(range(1, 1 << len(items))) AS m FROM baskets)
),
sets AS (SELECT items, count(*) AS stops FROM subsets GROUP BY items
         HAVING count(*) * 1000 >= (SELECT n FROM n)),
rules AS (
  SELECT list_filter(items, lambda c: c <> consequent) AS antecedent, consequent, stops
  FROM (SELECT items, unnest(items) AS consequent, stops FROM sets WHERE len(items) > 1)
)
SELECT r.antecedent, r.consequent, r.stops, r.stops / a.stops AS confidence,
       (r.stops / a.stops) / (c.stops / (SELECT n FROM n)) AS lift
FROM rules r JOIN sets a ON a.items = r.antecedent JOIN sets c ON c.items = [r.consequent]
"""

ACCIDENT_HOTSPOTS_SQL = r"""
WITH RECURSIVE places AS (
  SELECT stop_id, charge, accident,
         CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(latitude AS DECIMAL(38, 30)) END AS lat,
         CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(longitude AS DECIMAL(38, 30)) END AS lon
  FROM stops
),
valid AS (
  SELECT stop_id, arg_min({'y': floor(lat * 100)::INT, 'x': floor(lon * 100)::INT}, charge) AS p
  FROM places WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180
  GROUP BY stop_id
),
accidents AS (SELECT stop_id, bool_or(coalesce(accident = 'Yes', false)) AS a FROM stops
              GROUP BY stop_id),
cells AS (
  SELECT p.y AS y, p.x AS x, count(*) AS stops, count(*) FILTER (WHERE a) AS marked
  FROM valid JOIN accidents USING (stop_id) GROUP BY 1, 2
),
hot AS (
  SELECT y, x, stops, marked, row_number() OVER (ORDER BY y, x) AS id FROM cells
  WHERE marked >= 5 AND marked * (SELECT count(*) FROM cells) >= 3 * (SELECT sum(marked) FROM cells)
),
reach AS (
  SELECT id AS a, id AS b FROM hot
  UNION
  SELECT r.a, o.id FROM reach r JOIN hot h ON h.id = r.b
  JOIN hot o ON abs(o.y - h.y) <= 1 AND abs(o.x - h.x) <= 1
),
area AS (SELECT a AS id, min(b) AS area FROM reach GROUP BY a)
SELECT CAST(min(y) / 100.0 AS DECIMAL(5, 2)) AS south, CAST(min(x) / 100.0 AS DECIMAL(5, 2)) AS west,
       CAST((max(y) + 1) / 100.0 AS DECIMAL(5, 2)) AS north,
       CAST((max(x) + 1) / 100.0 AS DECIMAL(5, 2)) AS east,
       count(*) AS cells, CAST(sum(stops) AS BIGINT) AS stops,
       CAST(sum(marked) AS BIGINT) AS accident_stops
FROM hot JOIN area USING (id) GROUP BY area
"""

_SETTLED = ", ".join(
    f"(SELECT v FROM (SELECT {f} AS v, count(*) AS n FROM items i WHERE i.stop_id = s.stop_id "
    f"AND trim({f}, ' ') <> '' GROUP BY {f}) ORDER BY n DESC, v LIMIT 1) AS {f}"
    for f in STOP_LEVEL_FIELDS)

STOP_TABLE_SQL = (
    "WITH items AS (SELECT DISTINCT ON (stop_id, charge) * FROM stops) "
    f"SELECT stop_id, {_SETTLED}, charges, citations, warnings FROM ("
    "SELECT stop_id, count(*) AS charges, "
    "count(*) FILTER (WHERE violation_type = 'Citation') AS citations, "
    "count(*) FILTER (WHERE violation_type = 'Warning') AS warnings "
    "FROM items GROUP BY stop_id) s"
)

CLEAN_MAKES_SQL = """
WITH spelled AS (
  SELECT make, count(*) AS rows,
         nullif(regexp_replace(trim(upper(make), ' '), ' +', ' ', 'g'), '') AS form
  FROM stops GROUP BY make
),
forms AS (SELECT form, sum(rows) AS n FROM spelled WHERE form IS NOT NULL GROUP BY form)
SELECT s.make, coalesce((
         SELECT l.form FROM forms l JOIN forms f ON f.form = s.form
         WHERE length(s.form) = 4 AND length(l.form) > 4 AND starts_with(l.form, s.form)
           AND l.n > f.n ORDER BY l.n DESC, l.form LIMIT 1), s.form) AS clean_make, s.rows
FROM spelled s
"""

CITATION_DISPARITY_SQL = """
WITH cases AS (
  SELECT DISTINCT ON (stop_id, charge) charge,
         CASE WHEN race IN ('WHITE', 'ASIAN', 'BLACK', 'OTHER', 'No', 'NATIVE AMERICAN',
                            'HISPANIC') THEN race ELSE 'unknown' END AS race,
         CASE WHEN violation_type = 'Citation' THEN 1.0 ELSE 0.0 END AS cited
  FROM stops WHERE violation_type IN ('Citation', 'Warning')
),
expected AS (SELECT *, avg(cited) OVER (PARTITION BY charge) AS share FROM cases)
SELECT race, count(*) AS charges, CAST(sum(cited) AS BIGINT) AS citations,
       avg(cited) AS citation_share, avg(share) AS expected_share,
       CASE WHEN avg(share) > 0 THEN avg(cited) / avg(share) END AS ratio
FROM expected GROUP BY race
"""
