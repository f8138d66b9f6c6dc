"""Events that follow each other at one place without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moment(day: Column, time: str) -> Column:
    """The moment of a date and a time text ``HH:MM:SS``; NULL if either can't be read."""
    text = F.col(time)
    part = [F.substring(text, at, 2).cast("int") for at in (1, 4, 7)]
    return F.when(text.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"),
                  day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), *part))


def event_runs(events: DataFrame, place: str, at: str, weight: str, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` events: ``place``, ``started``, ``ended``, ``events``, ``weight``.

    Events at one place form a run as long as each comes at most an hour after the one before.
    ``weight`` is summed over a run. Events without a place or moment are left out.

    Events within one hour of the clock always belong together, so they are first counted by place
    and hour, combined before the shuffle. Only these counts are put in order, and a place has no
    more of them than the calendar has hours, however many events it sees.
    """
    hours = events.where(F.col(place).isNotNull() & F.col(at).isNotNull()).groupBy(
        place, F.to_date(at).alias("_day"), F.hour(at).alias("_hour")).agg(
        F.min(at).alias("started"), F.max(at).alias("ended"), F.count("*").alias("events"),
        F.sum(weight).alias(weight))
    order = Window.partitionBy(place).orderBy("started")
    pause = F.col("started") - F.lag("ended").over(order) > F.expr("INTERVAL '60' MINUTE")
    runs = hours.withColumn("_new", F.coalesce(pause, F.lit(True)).cast("int")).withColumn(
        "_run", F.sum("_new").over(order))
    return runs.groupBy(place, "_run").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("events").alias("events"), F.sum(weight).alias(weight)).where(
        F.col("events") >= least).drop("_run")
