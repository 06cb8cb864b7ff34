"""Vertices whose removal splits their connected component.

A depth-first search, as textbooks use it, cannot run in parallel. Instead a
search from the smallest vertex of every component gives a spanning forest, and
each edge outside the forest closes a circle with the tree edges between its
ends. Tree edges that share a circle, directly or through others, hold together
whichever vertex goes, so they are grouped as connected components of their own.
A vertex whose tree edges fall into two or more groups holds its component
together alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.communities import connected_components
from graphloom.operators.graph import Graph
from graphloom.operators.messages import DEFAULT_CHUNK, SlicedTable
from graphloom.operators.traversal import Reached
from graphloom.operators.triangles import simple_pairs
from graphloom.session import stored


def spanning_forest(pairs: DataFrame, roots: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``id, parent, depth`` of every vertex that ``roots`` (``id``) reach; the parent of a root is null.

    Depth is the number of edges from the nearest root. The search takes as many
    rounds as the deepest tree, and each round reads only the newest vertices.
    """
    ends = F.inline(F.array(*(F.struct(F.col(a).alias("v"), F.col(b).alias("w")) for a, b in ("uv", "vu"))))
    table = SlicedTable(stored(pairs.select(ends)), key="v", spread_by="w", chunk=chunk)
    kind = roots.schema["id"].dataType
    newest = stored(roots.select("id", F.lit(None).cast(kind).alias("parent"), F.lit(0).alias("depth")))
    seen = Reached(newest)
    depth = 0
    while newest.take(1):
        depth += 1
        found = table.meet(newest.select(F.col("id").alias("v"))).groupBy(F.col("w").alias("id")).agg(F.min("v").alias("parent"))
        newest = stored(found.join(seen.rows().select("id"), "id", "left_anti").withColumn("depth", F.lit(depth)))
        seen.add(newest)
    table.release()
    # One shuffle gathers the many small levels of a deep search.
    return stored(seen.rows().repartition("id"))


def ancestors(forest: DataFrame) -> list[DataFrame]:
    """Tables ``id, up`` with every vertex's ancestor 1, 2, 4, ... levels above it, as far as there are any."""
    levels = [stored(forest.where(F.col("parent").isNotNull()).select("id", F.col("parent").alias("up")))]
    while levels[-1].take(1):
        half = levels[-1]
        levels.append(stored(half.join(half.select(F.col("id").alias("up"), F.col("up").alias("further")), "up").select("id", F.col("further").alias("up"))))
    return levels[:-1]


def _circle_tops(outside: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``u, v, top`` of edges outside the forest: the depth at which the tree paths from both ends meet."""
    deeper = F.when(F.col("du") > F.col("dv"), F.col("pu")).otherwise(F.col("u"))
    other = F.when(F.col("dv") > F.col("du"), F.col("pv")).otherwise(F.col("v"))
    # A search tree has no edge that skips a level, so one step puts both ends on one level.
    state = outside.select("u", "v", deeper.alias("x"), other.alias("y"), F.least("du", "dv").alias("depth"))
    for k in reversed(range(len(levels))):
        for end in "xy":
            state = state.join(levels[k].select(F.col("id").alias(end), F.col("up").alias(f"{end}_up")), end, "left")
        apart = F.col("x_up").isNotNull() & (F.col("x_up") != F.col("y_up"))
        state = stored(
            state.select(
                "u", "v", *(F.when(apart, F.col(f"{end}_up")).otherwise(F.col(end)).alias(end) for end in "xy"),
                F.when(apart, F.col("depth") - 2**k).otherwise(F.col("depth")).alias("depth"),
            )
        )
    return state.select("u", "v", (F.col("depth") - 1).alias("top"))


def _lowest_below(values: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``id, low``: the least ``low`` of ``values`` (``id, low``) among each vertex and all its descendants."""
    state = stored(values.groupBy("id").agg(F.min("low").alias("low")))
    for level in levels:
        raised = state.join(level, "id").select(F.col("up").alias("id"), "low")
        state = stored(state.unionByName(raised).groupBy("id").agg(F.min("low").alias("low")))
    return state


def cut_vertices(g: Graph, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``id, component`` of every vertex whose removal splits its component.

    ``component`` is the smallest id of the component before the removal.
    Direction, self-loops and parallel edges do not matter. Apart from the
    search for the forest, the number of rounds grows with the logarithm of its
    depth; a hub costs no more than its edges.
    """
    pairs = stored(simple_pairs(g))
    components = stored(connected_components(g))
    linked = components.join(pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct(), "id", "left_semi")
    forest = spanning_forest(pairs, linked.where("id = component").select("id"), chunk)
    levels = ancestors(forest)

    placed = pairs
    for end in "uv":
        side = forest.select(F.col("id").alias(end), F.col("parent").alias(f"p{end}"), F.col("depth").alias(f"d{end}"))
        placed = placed.join(side, end)
    in_tree = F.coalesce(F.col("pu") == F.col("v"), F.lit(False)) | F.coalesce(F.col("pv") == F.col("u"), F.lit(False))
    circles = stored(_circle_tops(stored(placed.where(~in_tree)), levels))
    low = _lowest_below(circles.select(F.explode(F.array("u", "v")).alias("id"), F.col("top").alias("low")), levels)

    # A tree edge is named after its lower end. It shares a circle with the tree edge
    # above it if a circle from below reaches higher than the vertex between them.
    tree = forest.where("depth > 0")
    upward = tree.join(low, "id").where(F.col("low") < F.col("depth") - 1).select(F.col("id").alias("src"), F.col("parent").alias("dst"))
    together = circles.select(F.col("u").alias("src"), F.col("v").alias("dst")).unionByName(upward)
    groups = stored(connected_components(Graph(tree.select("id"), together)))
    held = tree.join(groups, "id").select(F.explode(F.array("id", "parent")).alias("id"), F.col("component").alias("group"))
    split = held.groupBy("id").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    return components.join(split, "id", "left_semi").select("id", "component")
