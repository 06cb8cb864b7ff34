"""Communities and components: label propagation, connected and strong components.

All three are loops of joins and aggregations over the edge table, driven
from the driver with one convergence scalar per round. Components are named
after their smallest member id, in the id's own type and order.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import Graph
from graphloom.operators.messages import DEFAULT_CHUNK, SlicedTable
from graphloom.session import RoundKeeper, reliable

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------
# Label propagation
# --------------------------------------------------------------------------
def label_propagation(g: Graph, max_iter: int = 5, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``id, label`` after exactly ``max_iter`` synchronous voting rounds.

    Every edge ``u->v`` gives ``v`` a vote for ``u``'s label and ``u`` a vote
    for ``v``'s; parallel edges vote separately and a self-loop gives two
    votes for the vertex's own label. A vertex takes the label with most
    votes, ties going to the smallest label; a vertex without edges keeps
    its own id. Both aggregations (votes per vertex and label, then the best
    label per vertex) combine partially before shuffling, so a hub costs a
    bounded number of rows per map task.
    """
    spark = g.vertices.sparkSession
    votes_along = SlicedTable(
        reliable(
            g.edges.select(F.col("dst").alias("receiver"), F.col("src").alias("sender")).unionByName(
                g.edges.select(F.col("src").alias("receiver"), F.col("dst").alias("sender"))
            )
        ),
        key="sender",
        spread_by="receiver",
        chunk=chunk,
    )
    keeper = RoundKeeper(spark)
    state = keeper.keep(g.vertex_ids().select("id", F.col("id").alias("label")))
    for _ in range(max_iter):
        ballots = votes_along.meet(state.select(F.col("id").alias("sender"), "label"))
        tally = ballots.groupBy("receiver", "label").agg(F.count(F.lit(1)).alias("votes"))
        best = tally.groupBy(F.col("receiver").alias("id")).agg(
            F.min(F.struct((-F.col("votes")).alias("neg_votes"), F.col("label").alias("label"))).alias("best")
        )
        state = keeper.keep(
            state.join(best, "id", "left").select(
                "id", F.coalesce(F.col("best.label"), F.col("label")).alias("label")
            )
        )
    votes_along.release()
    return state


# --------------------------------------------------------------------------
# Connected components: alternating large-star and small-star rounds
# --------------------------------------------------------------------------
def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h"),
    ).first()
    return (row["n"], row["h"])


def connected_components(g: Graph, max_rounds: int | None = None) -> DataFrame:
    """``id, component``: the smallest id among vertices linked by edges in either direction.

    Uses the large-star / small-star scheme (Kiveris et al., 2014): edges
    are rewired toward the smallest id seen in each neighbourhood until the
    graph is a set of stars around component minima, which takes a number of
    rounds logarithmic in the component size rather than its diameter.
    Pairs are kept as ``(a, b)`` with ``a > b``. Self-loops and parallel
    edges do not matter; isolated vertices are their own components.
    """
    keeper = RoundKeeper(g.vertices.sparkSession)
    pairs = (
        g.edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )
    pairs = keeper.keep(pairs)
    before = _fingerprint(pairs)
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        # Large star: each vertex links its larger neighbours to its
        # neighbourhood minimum (itself included).
        both = pairs.select(F.col("a").alias("v"), F.col("b").alias("u")).unionByName(
            pairs.select(F.col("b").alias("v"), F.col("a").alias("u"))
        )
        # The minima are checkpointed: Spark splits a hub's partition only if
        # neither side of the join was aggregated in the same plan.
        low = reliable(both.groupBy("v").agg(F.min("u").alias("mu")).select("v", F.least("v", "mu").alias("m")))
        large = both.join(low, "v").where(F.col("u") > F.col("v")).select(
            F.col("u").alias("a"), F.col("m").alias("b")
        ).distinct()
        large = keeper.keep(large)
        # Small star: each vertex links itself and its smaller neighbours to
        # the minimum of that set.
        low2 = reliable(large.groupBy("a").agg(F.min("b").alias("m")))
        spokes = large.join(low2, "a").where(F.col("b") != F.col("m")).select(
            F.col("b").alias("a"), F.col("m").alias("b")
        )
        small = spokes.unionByName(low2.select("a", F.col("m").alias("b"))).distinct()
        pairs = keeper.keep(small)
        after = _fingerprint(pairs)
        log.info("connected components round %d: %d pairs", rounds, after[0])
        keeper.release_older()
        if after == before:
            break
        before = after
    star = pairs.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
    return g.vertex_ids().join(star, "id", "left").select(
        "id", F.coalesce(F.col("root"), F.col("id")).alias("component")
    )


# --------------------------------------------------------------------------
# Core numbers: repeated h-index of the neighbours' values
# --------------------------------------------------------------------------
def _tallied(rows: DataFrame) -> DataFrame:
    """``v, tally``: from ``v, value, n`` a map with the sum of ``n`` per value."""
    counted = rows.groupBy("v", "value").agg(F.sum("n").alias("n"))
    return counted.groupBy("v").agg(F.map_from_entries(F.collect_list(F.struct("value", "n"))).alias("tally"))


def _h_index(tally: Column) -> Column:
    """The largest h for which a map ``value -> n`` counts at least h neighbours with a value of at least h."""
    none = F.lit(0).cast("bigint")

    def take(so_far: Column, entry: Column) -> Column:
        n = so_far["n"] + entry["value"]
        return F.struct(n.alias("n"), F.greatest(so_far["h"], F.least(entry["key"], n)).alias("h"))

    falling = F.sort_array(F.map_entries(tally), asc=False)
    return F.aggregate(falling, F.struct(none.alias("n"), none.alias("h")), take, lambda end: end["h"])


def core_numbers(g: Graph, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``id, core``: the largest k for which the vertex is in the k-core.

    Direction, self-loops and parallel edges do not matter. Values start at the
    number of neighbours. In each round a vertex takes the largest h for which
    h neighbours have at least h; the values settle at the core numbers (Lue et
    al., 2016). Every vertex remembers how many neighbours hold each value, so
    after the first round only vertices whose value fell tell their neighbours.
    """
    ends = F.explode(F.array(F.struct(F.col("src").alias("v"), F.col("dst").alias("u")), F.struct(F.col("dst").alias("v"), F.col("src").alias("u"))))
    links = reliable(g.edges.where(F.col("src") != F.col("dst")).select(ends.alias("e")).select("e.v", "e.u").distinct())
    table = SlicedTable(links, key="u", spread_by="v", chunk=chunk)
    one = F.lit(1).cast("bigint")

    def neighbours_hold(values: DataFrame) -> DataFrame:
        return _tallied(table.meet(values.withColumnRenamed("v", "u")).select("v", "value", one.alias("n")))

    degrees = links.groupBy("v").agg(F.count(F.lit(1)).alias("value"))
    first = reliable(neighbours_hold(degrees).select("v", _h_index(F.col("tally")).alias("value")))
    # Each round reads the state once: what moved is kept apart, and is small.
    keeper = RoundKeeper(g.vertices.sparkSession, checkpoint_every=8)
    held = neighbours_hold(first).join(first, "v")
    state = keeper.keep(held.select("v", "tally", F.col("value").alias("was"), _h_index(F.col("tally")).alias("core")))
    while True:
        moved = reliable(state.where("core < was").select(F.col("v").alias("u"), "was", "core"))
        keeper.release_older()
        if not moved.take(1):
            break
        change = F.inline(F.array(F.struct(F.col("was").alias("value"), (-one).alias("n")), F.struct(F.col("core").alias("value"), one.alias("n"))))
        news = _tallied(table.meet(moved).select("v", change)).withColumnRenamed("tally", "change")
        summed = F.map_zip_with("tally", "change", lambda _, n, more: F.coalesce(n, F.lit(0)) + F.coalesce(more, F.lit(0)))
        tally = F.when(F.col("change").isNull(), F.col("tally")).otherwise(F.map_filter(summed, lambda _, n: n > 0))
        after = state.join(news.hint("shuffle_hash"), "v", "left").select("v", tally.alias("tally"), F.col("core").alias("was"), F.col("change").isNotNull().alias("told"))
        core = F.when(F.col("told"), _h_index(F.col("tally"))).otherwise(F.col("was"))
        state = keeper.keep(after.select("v", "tally", "was", core.alias("core")))
    cores = reliable(state.select(F.col("v").alias("id"), "core"))
    keeper.release_all()
    table.release()
    return g.vertex_ids().join(cores, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core"))


# --------------------------------------------------------------------------
# Strongly connected components: trim, then forward/backward minimum labels
# --------------------------------------------------------------------------
def strong_components(g: Graph, max_rounds: int | None = None, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``id, component``: the smallest id among vertices that reach ``id`` and are reached from it.

    Each outer round works on the still-unassigned vertices, split into
    parts that no strong component crosses:

    1. trim: a vertex without an incoming or without an outgoing edge inside
       its part is a component of its own;
    2. label: ``fwd(v)`` = smallest id that reaches ``v`` and ``bwd(v)`` =
       smallest id reachable from ``v``, both inside the part, found by
       propagating minima along and against the edges until nothing changes;
    3. a vertex with ``fwd = bwd`` belongs to the component of that id, which
       is its smallest member; all members of one strong component share
       ``(fwd, bwd)``, so the rest are re-split by that pair and go round again.

    Every part loses at least its smallest vertex per round, so the loop
    always ends. The result is never partial: if ``max_rounds`` is given and
    reached, the job fails.
    """
    spark = g.vertices.sparkSession
    id_type = g.vertices.schema["id"].dataType
    links = reliable(
        g.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    # Unassigned vertices with the key of the part they belong to.
    rest = reliable(g.vertex_ids().select("id", F.lit(0).cast("bigint").alias("part")))
    found: list[DataFrame] = []
    rounds = 0
    while rest.take(1):
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"strong components did not finish in {max_rounds} rounds")
        log.info("strong components round %d: start", rounds)
        inside = reliable(
            links.join(rest.select(F.col("id").alias("src"), F.col("part").alias("ps")), "src")
            .join(rest.select(F.col("id").alias("dst"), F.col("part").alias("pd")), "dst")
            .where(F.col("ps") == F.col("pd"))
            .select("src", "dst")
        )
        # 1. trim
        has_in = inside.select(F.col("dst").alias("id")).distinct()
        has_out = inside.select(F.col("src").alias("id")).distinct()
        log.info("strong components round %d: edges inside parts", rounds)
        alive = reliable(rest.join(has_in, "id", "left_semi").join(has_out, "id", "left_semi").select("id"))
        log.info("strong components round %d: trimmed", rounds)
        found.append(
            reliable(rest.join(alive, "id", "left_anti").select("id", F.col("id").alias("component")))
        )
        inside = reliable(
            inside.join(alive.select(F.col("id").alias("src")), "src", "left_semi").join(
                alive.select(F.col("id").alias("dst")), "dst", "left_semi"
            )
        )
        # 2. forward and backward minimum labels inside each part
        log.info("strong components round %d: remaining edges", rounds)
        by_src = SlicedTable(inside, key="src", spread_by="dst", chunk=chunk)
        by_dst = SlicedTable(inside, key="dst", spread_by="src", chunk=chunk)
        inner = RoundKeeper(spark)
        state = inner.keep(
            alive.select(
                "id",
                F.col("id").alias("fwd"),
                F.col("id").alias("bwd"),
                F.lit(True).alias("fc"),
                F.lit(True).alias("bc"),
            )
        )
        while True:
            # Forward minima travel along edges, backward minima against
            # them; both streams meet in one aggregation per vertex.
            forward = by_src.meet(state.where("fc").select(F.col("id").alias("src"), "fwd")).select(
                F.col("dst").alias("id"), F.col("fwd").alias("fm"), F.lit(None).cast(id_type).alias("bm")
            )
            backward = by_dst.meet(state.where("bc").select(F.col("id").alias("dst"), "bwd")).select(
                F.col("src").alias("id"), F.lit(None).cast(id_type).alias("fm"), F.col("bwd").alias("bm")
            )
            msgs = forward.unionByName(backward).groupBy("id").agg(F.min("fm").alias("fm"), F.min("bm").alias("bm"))
            nxt = state.join(msgs, "id", "left").select(
                "id",
                F.least("fwd", "fm").alias("fwd"),
                F.least("bwd", "bm").alias("bwd"),
                F.coalesce(F.col("fm") < F.col("fwd"), F.lit(False)).alias("fc"),
                F.coalesce(F.col("bm") < F.col("bwd"), F.lit(False)).alias("bc"),
            )
            state = inner.keep(nxt)
            moving = state.agg(F.max((F.col("fc") | F.col("bc")).cast("int"))).first()[0]
            log.info("strong components round %d: labels %s", rounds, "moving" if moving else "settled")
            inner.release_older()
            if not moving:
                break
        # 3. settle vertices whose two labels agree, re-split the rest
        found.append(
            reliable(state.where(F.col("fwd") == F.col("bwd")).select("id", F.col("fwd").alias("component")))
        )
        rest = reliable(
            state.where(F.col("fwd") != F.col("bwd")).select("id", F.xxhash64("fwd", "bwd").alias("part"))
        )
        inner.release_all()
        by_src.release()
        by_dst.release()
    if not found:
        return g.vertex_ids().select("id", F.col("id").alias("component"))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
