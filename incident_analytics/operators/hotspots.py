"""Areas where marked events pile up: a grid of map cells, and neighbouring hot cells joined.

Places are reduced to cells before anything else is compared, so the work after the first
aggregation depends on the area covered and not on the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics.operators.components import connected_components
from incident_analytics.session import work_path
from incident_analytics.sources.tables import write_table

#: Cells per degree, and the westernmost and southernmost cell.
CELLS = 100
_WEST, _SOUTH = -180 * CELLS, -90 * CELLS
# Half of a cell's eight neighbours; the other half see it as theirs.
_AHEAD = ((0, 1), (1, -1), (1, 0), (1, 1))


def coordinate(degrees: str, limit: int) -> Column:
    """The exact number in a coordinate text.

    The text must be a plain decimal number (``-77.2``) other than 0 and at most ``limit`` from 0;
    else NULL.
    """
    text = F.col(degrees)
    number = F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("decimal(38,30)"))
    return F.when((number != 0) & (F.abs(number) <= limit), number)


def grid_line(degrees: str, limit: int) -> Column:
    """Number of the cell that a coordinate text falls in, counted from 0 degrees.

    A coordinate on an edge belongs to the cell north or east of it. Texts without a valid
    ``coordinate`` give NULL.
    """
    return F.floor(coordinate(degrees, limit) * CELLS).cast("int")


def grid_counts(rows: DataFrame, event: str, order: str, marked: Column,
                latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Events and marked events per cell: ``y``, ``x``, ``events``, ``marked``.

    An event may have many rows. It is marked if any of them is, and lies where its first row by
    ``order`` with two valid coordinates says. Events without such a row are left out.
    """
    y, x = grid_line(latitude, 90), grid_line(longitude, 180)
    placed = rows.select(event, marked.alias("_marked"), F.col(order).alias("_order"),
                         y.alias("y"), x.alias("x"))
    place = F.when(F.col("y").isNotNull() & F.col("x").isNotNull(), F.struct("_order", "y", "x"))
    events = placed.groupBy(event).agg(F.min(place).alias("place"),
                                       F.coalesce(F.bool_or("_marked"), F.lit(False)).alias("_any"))
    return events.where("place IS NOT NULL").groupBy("place.y", "place.x").agg(
        F.count("*").alias("events"), F.count_if("_any").alias("marked"))


def hotspots(cells: DataFrame, least: int = 5, times_mean: int = 3) -> DataFrame:
    """Groups of touching hot cells, with their outer edges in degrees and their events.

    A cell is hot with at least ``least`` marked events and ``times_mean`` times the mean over
    all cells. Hot cells that share a side or corner, directly or through others, are one group.
    The grid does not wrap around at 180 degrees. ``cells`` comes from ``grid_counts``.
    """
    spark = cells.sparkSession
    cells = write_table(cells, work_path(spark, "grid-cells"))
    number, total = (cells.agg(f).scalar() for f in (F.count("*"), F.sum("marked")))
    hot = cells.where((F.col("marked") >= least)
                      & (F.col("marked") * number >= total * times_mean))
    hot = write_table(hot.withColumn("node", _node(F.col("y"), F.col("x"))),
                      work_path(spark, "hot-cells"))
    ahead = hot.select(F.col("node").alias("a"), F.inline(F.array(
        *[F.struct((F.col("y") + dy).alias("y"), (F.col("x") + dx).alias("x"))
          for dy, dx in _AHEAD])))
    links = ahead.join(hot.select("y", "x", F.col("node").alias("b")), ["y", "x"])
    areas = hot.join(connected_components(links.select("a", "b")), "node", "left").groupBy(
        F.coalesce("component", "node").alias("area"))

    def edge(cell: Column) -> Column:
        return (cell.cast("decimal(7,0)") / CELLS).cast("decimal(5,2)")

    return areas.agg(
        edge(F.min("y")).alias("south"), edge(F.min("x")).alias("west"),
        edge(F.max("y") + 1).alias("north"), edge(F.max("x") + 1).alias("east"),
        F.count("*").alias("cells"), F.sum("events").alias("events"),
        F.sum("marked").alias("marked")).drop("area")


def _node(y: Column, x: Column) -> Column:
    """One number for each cell of the map."""
    return (y - _SOUTH).cast("bigint") * (-2 * _WEST + 1) + (x - _WEST)
