"""Analyses of where stops happen.

Each job takes a session and the folder holding the tables. In ``stops``, rows with the same stop
and charge are copies. The SQL constants state the same results in plain SQL over the table; the
tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions.codes import stop_date
from incident_analytics.operators import consensus, locate, names, runs
from incident_analytics.plans.analysis_jobs import STOP_TABLE_SQL
from incident_analytics.plans.stop_jobs import KEY
from incident_analytics.session import work_path
from incident_analytics.sources.tables import read_stops, write_table


def checkpoint_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Places where at least three stops follow each other with pauses of an hour at most, which
    tells checkpoints from ordinary patrol.

    Locations need a digit or an ``@`` to name a place.
    """
    fields = ["date_of_stop", "time_of_stop", "location"]
    stops = consensus.settle(read_stops(spark, folder, [*KEY, *fields]), *KEY, fields,
                             [F.count("*").alias("charges")])
    place = names.tidy("location")
    events = stops.select(
        F.when(place.rlike("[0-9@]"), place).alias("location"), "charges",
        runs.moment(stop_date("date_of_stop"), "time_of_stop").alias("moment"))
    return runs.event_runs(events, "location", "moment", "charges").select(
        "location", "started", "ended", F.col("events").alias("stops"), "charges")


def locate_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every stop for mapping, with where they come from: the stop itself, others at
    the same crossing or address, or the nearest house on the road."""
    rows = read_stops(spark, folder, [*KEY, "latitude", "longitude", "location"])
    stops = consensus.settle(rows, *KEY, ["location"], [locate.own_place("charge").alias("own")])
    placed = locate.with_spot(stops, "location").select(
        "stop_id", "own.latitude", "own.longitude", "road", "house")
    return locate.locate(write_table(placed, work_path(spark, "stop-spots")), "stop_id")


# --- The same results in plain SQL over a table named stops. ---

_TIDY = "nullif(regexp_replace(trim(upper(location), ' '), ' +', ' ', 'g'), '')"

CHECKPOINT_RUNS_SQL = f"""
WITH s AS ({STOP_TABLE_SQL}),
moments AS (
  SELECT {_TIDY} AS location, charges,
         CASE WHEN regexp_full_match(date_of_stop, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
               AND regexp_full_match(time_of_stop, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(date_of_stop || ' ' || time_of_stop, '%m/%d/%Y %H:%M:%S') END AS t
  FROM s
),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 60 MINUTE, true) AS fresh
  FROM moments WHERE t IS NOT NULL AND regexp_matches(location, '[0-9@]')
  WINDOW w AS (PARTITION BY location ORDER BY t)
),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY location ORDER BY t) AS run FROM marked)
SELECT location, min(t) AS started, max(t) AS ended, count(*) AS stops,
       CAST(sum(charges) AS BIGINT) AS charges
FROM numbered GROUP BY location, run HAVING count(*) >= 3
"""

LOCATE_STOPS_SQL = rf"""
WITH s AS ({STOP_TABLE_SQL}),
numbers AS (
  SELECT stop_id, charge,
         CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(latitude AS DECIMAL(38, 30)) END AS lat,
         CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(longitude AS DECIMAL(38, 30)) END AS lon
  FROM stops
),
own AS (
  SELECT stop_id, arg_min(lat::DOUBLE, charge) AS lat, arg_min(lon::DOUBLE, charge) AS lon
  FROM numbers WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY stop_id
),
tidied AS (SELECT stop_id, lat, lon, {_TIDY} AS place FROM s LEFT JOIN own USING (stop_id)),
spots AS (
  SELECT stop_id, lat, lon,
         CASE WHEN len(string_split(place, ' @ ')) = 2
              THEN array_to_string(list_sort(string_split(place, ' @ ')), ' @ ')
              WHEN regexp_full_match(place, '[0-9]{{1,9}} [^@]+')
              THEN regexp_replace(place, '^[0-9]+ ', '') END AS road,
         CASE WHEN regexp_full_match(place, '[0-9]{{1,9}} [^@]+')
              THEN CAST(string_split(place, ' ')[1] AS INT) ELSE -1 END AS house
  FROM tidied
),
known AS (SELECT road, house, median(lat) AS lat, median(lon) AS lon FROM spots
          WHERE road IS NOT NULL AND lat IS NOT NULL GROUP BY ALL),
near AS (
  SELECT s.stop_id, k.lat, k.lon, k.house = s.house AS same
  FROM spots s JOIN known k ON k.road = s.road AND (k.house >= 0) = (s.house >= 0)
  WHERE s.lat IS NULL
  QUALIFY row_number() OVER (PARTITION BY s.stop_id ORDER BY abs(k.house - s.house), k.house) = 1
)
SELECT s.stop_id, coalesce(s.lat, n.lat) AS latitude, coalesce(s.lon, n.lon) AS longitude,
       CASE WHEN s.lat IS NOT NULL THEN 'own' WHEN n.same THEN 'location'
            WHEN n.stop_id IS NOT NULL THEN 'neighbour' ELSE 'none' END AS place_source
FROM spots s LEFT JOIN near n USING (stop_id)
"""
