"""Who can be reached over timed edges if every step must come later than the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.messages import DEFAULT_CHUNK, SlicedTable
from graphloom.session import stored


def earliest_arrivals(edges: DataFrame, sources: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``source, id, reached_at, via``: when a message from each source can reach each vertex first.

    ``edges`` has ``src``, ``dst`` and ``at``. An edge passes the message on at
    ``at`` if its ``src`` got it strictly earlier; a source has it from the
    beginning. ``via`` is the smallest ``src`` that can pass it on at
    ``reached_at``. A source is not listed as reached by itself, and unreached
    vertices are missing.

    Each round, only the vertices whose time improved pass the message on; the
    edges stay where they are, and those of a hub are spread over tasks. There are
    as many rounds as the longest chain of improvements has edges.
    """
    timed = stored(edges.where("src != dst").select("src", "dst", "at").distinct())
    table = SlicedTable(timed, key="src", spread_by="dst", chunk=chunk)
    kind = timed.schema["at"].dataType
    reached = stored(sources.select(F.col("id").alias("source"), "id", F.lit(None).cast(kind).alias("at")).distinct())
    newest = reached
    while newest.take(1):
        told = table.meet(newest.select("source", F.col("id").alias("src"), F.col("at").alias("since")))
        told = told.where(F.col("since").isNull() | (F.col("at") > F.col("since"))).where(F.col("dst") != F.col("source"))
        offers = stored(told.groupBy("source", F.col("dst").alias("id")).agg(F.min("at").alias("offer")))
        known = reached.withColumn("known", F.lit(True)).join(offers, ["source", "id"], "full")
        better = F.col("known").isNull() | (F.col("offer") < F.col("at"))
        merged = known.select("source", "id", F.when(better, F.col("offer")).otherwise(F.col("at")).alias("at"), F.coalesce(better, F.lit(False)).alias("improved"))
        merged = stored(merged)
        reached, newest = merged.drop("improved"), merged.where("improved").drop("improved")
    others = reached.where("id != source")
    last = others.join(timed.withColumnRenamed("dst", "id"), ["id", "at"])
    callers = reached.select("source", F.col("id").alias("src"), F.col("at").alias("since"))
    able = last.join(callers, ["source", "src"]).where(F.col("since").isNull() | (F.col("since") < F.col("at")))
    result = able.groupBy("source", "id", F.col("at").alias("reached_at")).agg(F.min("src").alias("via"))
    table.release()
    return result
