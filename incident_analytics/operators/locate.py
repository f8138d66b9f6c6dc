"""Coordinates for events that lack them, from others at the same place or the nearest house."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_analytics.operators.hotspots import coordinate
from incident_analytics.operators.names import tidy

_POINT = ("latitude", "longitude")


def own_place(order: str, latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Aggregate giving ``latitude`` and ``longitude`` of an event's first row by ``order`` with
    two valid coordinates; NULL without such a row."""
    y, x = coordinate(latitude, 90), coordinate(longitude, 180)
    point = F.struct(F.col(order), y.cast("double").alias("latitude"),
                     x.cast("double").alias("longitude"))
    return F.min(F.when(y.isNotNull() & x.isNotNull(), point))


def with_spot(events: DataFrame, location: str) -> DataFrame:
    """Add ``road`` and ``house``, which name the place of an event.

    Two roads joined by `` @ `` are a crossing, the same in either order, without a house. A house
    number of up to nine digits before a road is an address. Other locations have no road.
    Case, outer spaces and repeated spaces don't count.
    """
    text = tidy(location)
    roads = F.split(text, " @ ", -1)
    address = text.rlike(r"(?s)\A[0-9]{1,9} [^@]+\z")
    return events.withColumn("road", F.when(F.size(roads) == 2, F.array_join(
        F.array_sort(roads), " @ ")).when(address, F.regexp_replace(text, r"\A[0-9]+ ", ""))
    ).withColumn("house", F.when(address, F.regexp_extract(text, r"\A[0-9]+", 0).cast("int")))


def known_spots(events: DataFrame) -> DataFrame:
    """For every spot of ``events``: its ``latitude``, ``longitude`` and their ``place_source``.

    A spot takes the separate medians of its events' own coordinates (``location``); an address
    without any takes those of the nearest house number on its road (``neighbour``, ties to the
    lower one). ``events`` holds ``road``, ``house`` and the coordinates.

    Only distinct house numbers are put in order, so a busy address weighs no more than others.
    """
    spots = events.where("road IS NOT NULL").groupBy("road", "house").agg(
        *[F.median(c).alias(c) for c in _POINT])
    here = F.when(F.col("latitude").isNotNull() & F.col("house").isNotNull(),
                  F.struct("house", *_POINT))
    road = Window.partitionBy("road")
    near = spots.withColumn("_low", F.last(here, True).over(road.orderBy("house"))).withColumn(
        "_high", F.last(here, True).over(road.orderBy(F.desc("house"))))
    lower = F.col("_high").isNull() | (
        F.col("house") - F.col("_low.house") <= F.col("_high.house") - F.col("house"))
    nearest = F.when(F.col("house").isNotNull(), F.when(
        F.col("_low").isNotNull() & lower, F.col("_low")).otherwise(F.col("_high")))
    source = F.when(F.col("latitude").isNotNull(), "location").when(
        nearest.isNotNull(), "neighbour").otherwise("none")
    return near.select("road", "house", *[F.coalesce(c, nearest[c]).alias(c) for c in _POINT],
                       source.alias("place_source"))


def locate(events: DataFrame, event: str) -> DataFrame:
    """``event``, ``latitude``, ``longitude`` and ``place_source`` of every event.

    ``events`` is a stored table with one row per event: its own coordinates or NULL, and its
    ``road`` and ``house``. Own coordinates stay as they are (``own``). Events without coordinates
    or a spot keep NULL (``none``). Only those that need it take part in the join.
    """
    columns = [event, *_POINT, "place_source"]
    own = F.col("latitude").isNotNull()
    as_is = events.where(own | F.col("road").isNull()).withColumn(
        "place_source", F.when(own, "own").otherwise("none"))
    spots = known_spots(events)
    missing = events.where(~own & F.col("road").isNotNull()).select(
        event, "road", F.coalesce("house", F.lit(-1)).alias("house"))
    found = missing.join(spots.withColumn("house", F.coalesce("house", F.lit(-1))),
                         ["road", "house"])
    return as_is.select(columns).unionByName(found.select(columns))
