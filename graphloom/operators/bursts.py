"""Bursts: runs of events of one owner that crowd within a short span.

A cluster is any ``least`` events of an owner, two or more, that begin within ``span``; clusters
that share an event form one burst. Whether an event belongs to a cluster depends
only on events at most one span away. Time is therefore cut into periods of a few
spans, each is judged with copies of the events up to one span around it, and only
the few pieces found per period are joined over an owner's whole time. So no task
sorts all events of a busy owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Spans in a period. With more, fewer events have copies, but one task compares more of an owner's events.
SPANS = 8


def in_periods(events: DataFrame, span: int) -> DataFrame:
    """``id, period, at, key`` of each event (id, key, at) in every period that reaches to within a span of it."""
    period = lambda at: F.floor(at / F.lit(SPANS * span)).cast("long")
    near = F.sequence(period(F.col("at") - span), period(F.col("at") + span))
    return events.select("id", F.explode(near).alias("period"), "at", "key")


def pieces(events: DataFrame, least: int, span: int) -> DataFrame:
    """``id, period, started_at, ended_at, reach, calls``: the parts of bursts within each period.

    ``events`` are the different rows of :func:`in_periods`. ``reach`` is the end of
    the last cluster that the piece has a part in: what starts until then belongs
    to the same burst.
    """
    order = Window.partitionBy("id", "period").orderBy("at", "key")
    end = F.lead("at", least - 1).over(order)
    cluster = events.withColumn("cluster_end", F.when(end - F.col("at") <= span, end))
    reach = F.max("cluster_end").over(order.rowsBetween(1 - least, 0))
    own = F.floor(F.col("at") / F.lit(SPANS * span)) == F.col("period")
    crowded = cluster.withColumn("reach", reach).where(own & F.col("reach").isNotNull())
    single = crowded.select("id", "period", F.col("at").alias("started_at"), F.col("at").alias("ended_at"), "reach", F.lit(1).cast("long").alias("calls"))
    return joined(single, "id", "period")


def joined(parts: DataFrame, *keys: str) -> DataFrame:
    """``parts`` with those of one burst made one, among the rows that agree in ``keys``."""
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    before = F.max("reach").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(F.col("started_at") <= before, 0).otherwise(1)
    numbered = parts.withColumn("first", first).withColumn("burst", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.max("reach").alias("reach"), F.sum("calls").alias("calls")
    ).drop("burst")


def bursts(events: DataFrame, least: int, span: int) -> DataFrame:
    """``id, started_at, ended_at, calls`` of every burst of ``events`` (id, key, at).

    Rows equal in all three columns count once; rows with a null among them never.
    """
    known = events.select("id", "key", "at").dropna().distinct()
    found = joined(pieces(in_periods(known, span), least, span).drop("period"), "id")
    return found.select("id", "started_at", "ended_at", "calls")
