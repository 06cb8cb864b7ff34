"""Intervals that run at the same time as another of the same owner.

One owner can hold a third of all intervals, so time is cut into buckets and each
owner's intervals are compared within a bucket. An interval that reaches into
several buckets takes part in each with the piece that lies there; two intervals
overlap exactly if two of their pieces do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlaps(intervals: DataFrame, bucket: int, partitions: int | None = None) -> DataFrame:
    """``owner, overlapping, most_at_once, first_at`` of each owner with intervals that overlap.

    ``intervals`` has ``owner``, ``key`` (unique per owner), ``start`` and
    ``end`` (long; the end is exclusive, and empty intervals take no part).
    ``bucket`` is the length of a time bucket: it bounds what one task compares
    and never changes the result. ``partitions`` bounds what one task sorts; without
    it the session's setting holds, however many intervals there are.
    """
    deal = lambda rows, *keys: rows.repartition(partitions, *keys) if partitions else rows
    first = F.floor(F.col("start") / F.lit(bucket)).cast("long")
    last = F.floor((F.col("end") - 1) / F.lit(bucket)).cast("long")
    pieces = intervals.where("start < end").withColumn("slot", F.explode(F.sequence(first, last))).select(
        "owner", "key", "slot",
        F.greatest("start", F.col("slot") * bucket).alias("start"),
        F.least("end", (F.col("slot") + 1) * bucket).alias("end"),
    )
    pieces = deal(pieces, "owner", "slot")
    in_order = Window.partitionBy("owner", "slot").orderBy("start", "key")
    earlier = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start")
    later = F.lead("start").over(in_order) < F.col("end")
    met = pieces.select("*", F.coalesce(earlier, F.lit(False)).alias("joins"), F.coalesce(later, F.lit(False)).alias("joined"))
    met = met.where(F.col("joins") | F.col("joined"))
    # Pieces that end at a moment are counted out before those that start at it.
    changes = F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
    ))
    running = F.sum("step").over(Window.partitionBy("owner", "slot").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0))
    steps = met.select("owner", "slot", "key", F.when(F.col("joins"), F.col("start")).alias("joins_at"), changes)
    per_key = deal(steps.withColumn("running", running), "owner", "key").groupBy("owner", "key").agg(F.max("running").alias("running"), F.min("joins_at").alias("joins_at"))
    return per_key.groupBy("owner").agg(
        F.count("*").alias("overlapping"), F.max("running").alias("most_at_once"), F.min("joins_at").alias("first_at")
    )
