"""Suggests neighbours of neighbours, ranked by the number of neighbours in common.

Listing every two neighbours of a vertex costs the square of their number, which
no cluster can pay for a vertex that a third of all others touch. Vertices with
very many neighbours (hubs) are therefore treated apart. Those who share a hub
and nothing else have exactly one neighbour in common, so among them only the
first in order can be suggested, and a short list per hub holds them all. Those
who share two hubs or more are found through the pairs of hubs that a vertex has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.graph import Graph
from graphloom.operators.triangles import simple_pairs
from graphloom.session import reliable

DEFAULT_HUB = 1_000


def suggest_neighbours(g: Graph, most: int = 20, hub: int = DEFAULT_HUB) -> DataFrame:
    """``id, rank, suggested, common``: for each vertex the ``most`` others with most common neighbours.

    Neighbours of the vertex are not suggested to it, nor is the vertex itself.
    Ties go to the smaller id. Direction, self-loops and parallel edges do not
    matter. Vertices with more than ``hub`` neighbours count as hubs; the number
    changes the work, never the result.
    """
    pairs = simple_pairs(g)
    both = F.inline(F.array(*(F.struct(F.col(a).alias("id"), F.col(b).alias("via")) for a, b in ("uv", "vu"))))
    near = reliable(pairs.select(both))
    degree = reliable(near.groupBy("id").agg(F.count("*").alias("n")))
    hubs = degree.where(F.col("n") > hub).select(F.col("id").alias("via"))
    light = reliable(near.join(hubs, "via", "left_anti"))
    heavy = reliable(near.join(hubs, "via", "left_semi"))

    def other(side: DataFrame) -> DataFrame:
        return side.withColumnRenamed("id", "suggested")

    counted = light.join(other(light), "via").where("id != suggested").groupBy("id", "suggested").agg(F.count("*").alias("common"))

    # The first neighbours of each hub, enough to make up for those a vertex already knows.
    place = F.row_number().over(Window.partitionBy("via").orderBy("id"))
    first = heavy.withColumn("place", place).where(F.col("place") <= hub + most + 1)
    lists = reliable(first.groupBy("via").agg(F.sort_array(F.collect_list("id")).alias("first")))
    known = reliable(heavy.join(degree, "id"))
    listed = known.where(F.col("n") <= hub).join(lists, "via").select("id", F.explode(F.slice("first", 1, (F.col("n") + most + 1).cast("int"))).alias("suggested"))
    among_hubs = known.where(F.col("n") > hub).select("id", "via").join(other(heavy), "via").select("id", "suggested")

    two = heavy.join(heavy.withColumnRenamed("via", "second"), "id").where(F.col("via") < F.col("second"))
    two = reliable(two)
    sharing = two.join(other(two), ["via", "second"]).select("id", "suggested")

    through_hubs = listed.unionByName(among_hubs).unionByName(sharing).where("id != suggested").distinct()
    found = counted.unionByName(through_hubs.withColumn("common", F.lit(0).cast("long")))
    found = found.groupBy("id", "suggested").agg(F.sum("common").alias("common"))
    new = reliable(found.join(near.withColumnRenamed("via", "suggested"), ["id", "suggested"], "left_anti"))
    shared = new.join(heavy, "id").join(other(heavy), ["suggested", "via"], "left_semi").groupBy("id", "suggested").agg(F.count("*").alias("hubs"))
    total = new.join(shared, ["id", "suggested"], "left").select("id", "suggested", (F.col("common") + F.coalesce("hubs", F.lit(0))).alias("common"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("common"), "suggested"))
    return total.select("id", rank.alias("rank"), "suggested", "common").where(F.col("rank") <= most)
