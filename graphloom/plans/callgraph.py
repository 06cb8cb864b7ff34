"""Jobs over the call graph: subscribers are vertices, call records are edges.

Raw call records are cleaned into edges once per job: a record becomes an
edge when its callee is known and both ends are subscribers, and a record
re-delivered under the same ``call_id`` counts once. Outside numbers and
records without a callee never reach the graph algorithms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import communities, pagerank, triangles
from graphloom.operators.graph import Graph, endpoints_known
from graphloom.operators.messages import loop_partitions
from graphloom.operators.overlaps import overlaps
from graphloom.operators.reach import reach_sizes
from graphloom.operators.relays import earliest_arrivals
from graphloom.operators.tables import top_k, top_k_tied
from graphloom.session import reliable
from graphloom.sources.files import read_parquet
from graphloom.sources.tables import read_table, table_path


def call_graph(spark: SparkSession, data_dir: str, repeats: bool = False) -> Graph:
    """The call graph: all subscribers, one edge per distinct known call.

    With ``repeats`` re-delivered records stay. That spares a shuffle of all
    calls where only distinct pairs of subscribers matter.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    edges = endpoints_known(subscribers, read_table(spark, data_dir, "calls"))
    return Graph(subscribers, edges if repeats else edges.dropDuplicates(["call_id"]))


def call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw call records exactly as stored, with the schema kept in their files."""
    return read_parquet(spark, table_path(data_dir, "calls"))


# ----------------------------------------------------------------- degrees
def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming calls per subscriber that receives any."""
    return call_graph(spark, data_dir).in_degrees()


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing calls per subscriber that makes any."""
    return call_graph(spark, data_dir).out_degrees()


def top_in_degree(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` subscribers receiving the most calls, ties to the smaller id."""
    degrees = call_graph(spark, data_dir).in_degrees()
    return top_k(degrees, k, [F.desc("inDegree"), F.asc("id")]).select(
        F.col("rank").cast("int"), "id", "inDegree"
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subscribers have each total degree, isolated ones (degree 0) included."""
    table = call_graph(spark, data_dir).degree_table(include_isolated=True)
    return table.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the graph's shape and how many raw records were not edges."""
    g = call_graph(spark, data_dir)
    calls = read_table(spark, data_dir, "calls")
    known = endpoints_known(g.vertices, calls)
    # Every fact is a tagged row; one aggregation counts them all.
    zero = F.lit(0).cast("bigint")
    vertex_rows = g.degree_table(include_isolated=True).select(
        F.lit("vertex").alias("kind"), (F.col("degree") == 0).alias("isolated"), (F.col("outDegree") == 0).alias("sink"),
        F.lit(False).alias("self_loop"),
    )
    edge_rows = g.edges.select(
        F.lit("edge").alias("kind"), F.lit(False).alias("isolated"), F.lit(False).alias("sink"),
        (F.col("src") == F.col("dst")).alias("self_loop"),
    )
    other = [F.lit(False).alias("isolated"), F.lit(False).alias("sink"), F.lit(False).alias("self_loop")]
    pair_rows = g.edges.select("src", "dst").distinct().select(F.lit("pair").alias("kind"), *other)
    raw_rows = calls.select(F.lit("raw").alias("kind"), *other)
    known_rows = known.select(F.lit("known").alias("kind"), *other)
    facts = vertex_rows.unionByName(edge_rows).unionByName(pair_rows).unionByName(raw_rows).unionByName(known_rows)

    def count(kind: str, flag: str | None = None):
        cond = F.col("kind") == kind
        if flag:
            cond = cond & F.col(flag)
        return F.coalesce(F.count(F.when(cond, 1)), zero)

    return facts.agg(
        count("vertex").alias("vertices"),
        count("edge").alias("edges"),
        count("edge", "self_loop").alias("self_loops"),
        (count("edge") - count("pair")).alias("parallel_extra"),
        count("vertex", "isolated").alias("isolated"),
        count("vertex", "sink").alias("sinks"),
        (count("raw") - count("known")).alias("dropped_rows"),
    )


# ------------------------------------------------------------------- time
# Subscribers whose messages are followed through later calls.
RELAY_SOURCES = [4354685564936845355, 3542786031735905101]


def overlapping_calls(spark: SparkSession, data_dir: str, bucket_minutes: int = 60) -> DataFrame:
    """Subscribers in two or more calls at the same time, which suggests a cloned card.

    Calls without a positive length take no part, and a call to oneself is one
    call. No task compares more of a subscriber's calls than one time bucket holds.
    """
    second = 1_000_000
    records = read_table(spark, data_dir, "calls").where("relationship > 0").withColumn("start", F.unix_micros("started_at"))
    seen = records.agg(F.count(F.lit(1)).alias("n"), F.max("start").alias("latest")).first()
    partitions = loop_partitions(spark, 2 * seen["n"], per_partition=500_000)
    calls = records.select("call_id", "src", "dst", "start", "relationship").repartition(partitions, "call_id").dropDuplicates(["call_id"])
    # Nothing can begin to overlap after the last call has started, so longer calls end there.
    length = F.least("relationship", F.floor((F.lit(seen["latest"] or 0) - F.col("start")) / second).cast("long") + 1)
    ends = calls.select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("owner"), F.col("call_id").alias("key"), "start", (F.col("start") + length * second).alias("end")
    )
    found = overlaps(ends.where("owner IS NOT NULL"), bucket_minutes * 60 * second, partitions)
    # Few have overlapping calls, so outside numbers are left out last.
    known = found.join(read_table(spark, data_dir, "subscribers"), F.col("owner") == F.col("id"), "left_semi")
    return known.select(
        F.col("owner").alias("id"), F.col("overlapping").alias("overlapping_calls"), "most_at_once", F.timestamp_micros("first_at").alias("first_at")
    )


def call_relays(spark: SparkSession, data_dir: str, sources: list[int] = RELAY_SOURCES) -> DataFrame:
    """Whom a message from each source could have reached through later and later calls, and when first."""
    g = call_graph(spark, data_dir, repeats=True)
    return earliest_arrivals(g.edges.select("src", "dst", F.col("started_at").alias("at")), g.vertex_ids().where(F.col("id").isin(sources)))


def busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving call records per UTC hour, split by whether either end is an outside number.

    Re-delivered records count as records, not as calls. An unknown callee is
    neither inside nor outside, so ``dst_outside`` is null for it.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    # Copies share their time of arrival, so they meet in the first aggregation and calls are counted in the second.
    calls = read_table(spark, data_dir, "calls").groupBy("call_id", "src", "dst", hour.alias("hour")).agg(F.count("*").alias("n"))
    ids = read_table(spark, data_dir, "subscribers").select("id")
    for end in ("src", "dst"):
        known = ids.select(F.col("id").alias(end), F.lit(False).alias("_inside"))
        outside = F.when(F.col(end).isNotNull(), F.coalesce("_inside", F.lit(True)))
        calls = calls.join(known, end, "left").withColumn(f"{end}_outside", outside).drop("_inside")
    return calls.groupBy("hour", "src_outside", "dst_outside").agg(F.sum("n").alias("records"), F.count("*").alias("calls"))


def call_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many others news from each subscriber could reach within two and within three calls."""
    return reach_sizes(call_graph(spark, data_dir, repeats=True), steps=3).select("id", "within_2", "within_3")


# ----------------------------------------------------------- call records
def call_pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted edge per (caller, callee): total seconds and number of calls."""
    g = call_graph(spark, data_dir)
    return g.edges.groupBy("src", "dst").agg(
        F.sum("relationship").alias("relationship"), F.count(F.lit(1)).alias("calls")
    )


def subscriber_call_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's call seconds recomputed from the records, against the billed total."""
    g = call_graph(spark, data_dir)
    touched = g.edges.select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"), "relationship"
    )
    computed = touched.groupBy("id").agg(F.sum("relationship").alias("computed"))
    reported = g.vertices.select("id", F.col("call_count").alias("reported"))
    joined = reported.join(computed, "id", "left").select(
        "id", "reported", F.coalesce(F.col("computed"), F.lit(0)).cast("bigint").alias("computed")
    )
    return joined.withColumn("matches", F.col("reported") == F.col("computed"))


def approx_distinct_callees(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different numbers each calling subscriber called (outside numbers included).

    The count is exact: distinct (caller, callee) pairs are formed first,
    which spreads a bulk caller over many tasks by callee, then counted per
    caller with a partial aggregation. Unlike a per-caller sketch, the
    state is small for the many callers with few callees.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    calls = read_table(spark, data_dir, "calls")
    callers = calls.where(F.col("dst").isNotNull()).join(
        subscribers.select(F.col("id").alias("src")), "src", "left_semi"
    )
    pairs = callers.select("src", "dst").distinct()
    return pairs.groupBy("src").agg(F.count(F.lit(1)).cast("double").alias("distinct_callees"))


def call_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of calls between two different subscribers that have a call back.

    Every distinct call counts; a call is returned when the callee ever
    called the caller.
    """
    return call_graph(spark, data_dir).reciprocity()


def late_call_records(spark: SparkSession, data_dir: str, late_after_seconds: int = 86_400) -> DataFrame:
    """Per arrival day: distinct call records, those arriving late, and the largest delay.

    A record is late when it arrived more than ``late_after_seconds`` after
    the call started. This sizes the state that exact streaming
    deduplication must keep and shows whether a watermark would drop data.
    """
    calls = read_table(spark, data_dir, "calls").select("call_id", "started_at", "received_at")
    once = calls.dropDuplicates(["call_id"])
    delay = F.unix_micros("received_at") - F.unix_micros("started_at")
    return once.groupBy(F.to_date("received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(delay > F.lit(late_after_seconds * 1_000_000), 1)).alias("late_records"),
        (F.max(delay) / 1e6).alias("max_delay_seconds"),
    )


def hub_callers(spark: SparkSession, data_dir: str, one_in: int = 100) -> DataFrame:
    """Subscribers who make more than one in ``one_in`` of all calls, with their share.

    These are the sources whose edges iterative jobs may have to slice.
    """
    out = reliable(call_graph(spark, data_dir).out_degrees())
    total = out.agg(F.sum("outDegree")).first()[0] or 0
    hubs = out.where(F.col("outDegree") * one_in > F.lit(total))
    return hubs.select("id", "outDegree", (F.col("outDegree") / F.lit(total)).alias("share"))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each subscriber sits in a group that calls each other: its core number."""
    return communities.core_numbers(call_graph(spark, data_dir, repeats=True))


# --------------------------------------------------------------- pagerank
def pagerank_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call edge with its PageRank transition weight ``1 / outDegree(src)``."""
    g = call_graph(spark, data_dir)
    weighted = pagerank.edge_weights(g)
    return weighted.select("call_id", "src", "dst", "relationship", "weight")


def pagerank_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerance PageRank (reset 0.15, tolerance 0.01) of every subscriber."""
    return pagerank.pagerank_tolerance(call_graph(spark, data_dir), reset=0.15, tol=0.01)


def top_pagerank_callers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most influential subscribers by tolerance PageRank.

    Values within 1e-9 of their neighbour are floating-point noise of equal
    ranks: they are tied, and ties go to the smaller id.
    """
    return top_k_tied(pagerank_tolerance(spark, data_dir), k, "pagerank", "id", 1e-9).select(
        F.col("rank").cast("int"), "id", "pagerank"
    )


# ------------------------------------------------------------- components
def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers linked by calls in either direction, named by their smallest id."""
    return communities.connected_components(call_graph(spark, data_dir, repeats=True))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every connected component, isolated subscribers as size 1."""
    comps = connected_components(spark, data_dir)
    return comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers that reach each other along call direction, named by their smallest id."""
    return communities.strong_components(call_graph(spark, data_dir, repeats=True))


def scc_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every strong component, singletons included."""
    comps = strong_components(spark, data_dir)
    return comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of triangles among subscribers, ignoring call direction."""
    return triangles.triangle_total(call_graph(spark, data_dir, repeats=True))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) for the exact jobs.
# --------------------------------------------------------------------------
CALL_EDGES_SQL = """
WITH e AS (
  SELECT DISTINCT c.* FROM calls c
  WHERE c.dst IS NOT NULL
    AND c.src IN (SELECT id FROM subscribers)
    AND c.dst IN (SELECT id FROM subscribers)
)
"""

IN_DEGREE_SQL = CALL_EDGES_SQL + "SELECT dst AS id, count(*) AS inDegree FROM e GROUP BY dst"

OUT_DEGREE_SQL = CALL_EDGES_SQL + "SELECT src AS id, count(*) AS outDegree FROM e GROUP BY src"

TOP_IN_DEGREE_SQL = CALL_EDGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY inDegree DESC, id) AS INTEGER) AS rank, id, inDegree
FROM (SELECT dst AS id, count(*) AS inDegree FROM e GROUP BY dst)
ORDER BY inDegree DESC, id LIMIT 20
"""

DEGREE_DISTRIBUTION_SQL = CALL_EDGES_SQL + """
, ends AS (SELECT src AS id FROM e UNION ALL SELECT dst AS id FROM e)
, d AS (
  SELECT s.id, CAST(count(ends.id) AS BIGINT) AS degree
  FROM subscribers s LEFT JOIN ends ON ends.id = s.id GROUP BY s.id
)
SELECT degree, count(*) AS vertices FROM d GROUP BY degree
"""

GRAPH_SUMMARY_SQL = CALL_EDGES_SQL + """
, known AS (
  SELECT c.* FROM calls c
  WHERE c.dst IS NOT NULL
    AND c.src IN (SELECT id FROM subscribers)
    AND c.dst IN (SELECT id FROM subscribers)
)
SELECT
  (SELECT count(*) FROM subscribers) AS vertices,
  (SELECT count(*) FROM e) AS edges,
  (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS parallel_extra,
  (SELECT count(*) FROM subscribers s
     WHERE s.id NOT IN (SELECT src FROM e) AND s.id NOT IN (SELECT dst FROM e)) AS isolated,
  (SELECT count(*) FROM subscribers s WHERE s.id NOT IN (SELECT src FROM e)) AS sinks,
  (SELECT count(*) FROM calls) - (SELECT count(*) FROM known) AS dropped_rows
"""

CALL_PAIR_EDGES_SQL = CALL_EDGES_SQL + """
SELECT src, dst, CAST(sum(relationship) AS BIGINT) AS relationship, count(*) AS calls
FROM e GROUP BY src, dst
"""

SUBSCRIBER_CALL_TOTALS_SQL = CALL_EDGES_SQL + """
, touched AS (
  SELECT src AS id, relationship FROM e
  UNION ALL SELECT dst AS id, relationship FROM e WHERE dst <> src
)
, t AS (SELECT id, sum(relationship) AS s FROM touched GROUP BY id)
SELECT s.id, s.call_count AS reported, CAST(coalesce(t.s, 0) AS BIGINT) AS computed,
       s.call_count = CAST(coalesce(t.s, 0) AS BIGINT) AS matches
FROM subscribers s LEFT JOIN t ON t.id = s.id
"""

APPROX_DISTINCT_CALLEES_SQL = """
SELECT src, CAST(count(DISTINCT dst) AS DOUBLE) AS distinct_callees
FROM calls
WHERE dst IS NOT NULL AND src IN (SELECT id FROM subscribers)
GROUP BY src
"""

PAGERANK_EDGE_WEIGHTS_SQL = CALL_EDGES_SQL + """
, o AS (SELECT src, count(*) AS n FROM e GROUP BY src)
SELECT e.call_id, e.src, e.dst, e.relationship, 1.0 / o.n AS weight FROM e JOIN o USING (src)
"""

# Components by propagating the smallest id reached, over calls taken either way.
COMPONENTS_SQL = CALL_EDGES_SQL + """
, und AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst AS a, src AS b FROM e)
, lbl AS (
  WITH RECURSIVE reach(id, comp) AS (
    SELECT id, id FROM subscribers
    UNION
    SELECT und.b, reach.comp FROM reach JOIN und ON und.a = reach.id
  )
  SELECT id, min(comp) AS component FROM reach GROUP BY id
)
"""

CONNECTED_COMPONENTS_SQL = COMPONENTS_SQL + "SELECT id, component FROM lbl"

COMPONENT_SIZES_SQL = COMPONENTS_SQL + "SELECT component, count(*) AS size FROM lbl GROUP BY component"

# Strong components from the directed reachability closure, joined to its reverse.
STRONG_SQL = CALL_EDGES_SQL + """
, dir AS (SELECT DISTINCT src AS a, dst AS b FROM e)
, reach AS (
  WITH RECURSIVE r(a, b) AS (
    SELECT id, id FROM subscribers
    UNION
    SELECT r.a, dir.b FROM r JOIN dir ON dir.a = r.b
  )
  SELECT a, b FROM r
)
, scc AS (
  SELECT f.b AS id, min(f.a) AS component
  FROM reach f JOIN reach g ON g.a = f.b AND g.b = f.a
  GROUP BY f.b
)
"""

STRONG_COMPONENTS_SQL = STRONG_SQL + "SELECT id, component FROM scc"

SCC_SIZES_SQL = STRONG_SQL + "SELECT component, count(*) AS size FROM scc GROUP BY component"

TRIANGLE_TOTAL_SQL = CALL_EDGES_SQL + """
, p AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM e WHERE src <> dst)
SELECT count(*) AS triangles
FROM p p1 JOIN p p2 ON p2.u = p1.u AND p2.v > p1.v
JOIN p p3 ON p3.u = p1.v AND p3.v = p2.v
"""

CALL_RECORDS_SQL = "SELECT * FROM calls"

CALL_RECIPROCITY_SQL = CALL_EDGES_SQL + """
, n AS (SELECT src, dst FROM e WHERE src <> dst)
SELECT count(*) AS edges,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM n r WHERE r.src = n.dst AND r.dst = n.src)) AS reciprocated,
       CASE WHEN count(*) > 0 THEN
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM n r WHERE r.src = n.dst AND r.dst = n.src)) / count(*)
       END::DOUBLE AS ratio
FROM n
"""

HUB_CALLERS_SQL = CALL_EDGES_SQL + """
, n AS (SELECT count(*) AS total FROM e)
SELECT src AS id, count(*) AS outDegree, count(*) / any_value(total)::DOUBLE AS share
FROM e, n GROUP BY src HAVING 100 * count(*) > any_value(total)
"""

LATE_CALL_RECORDS_SQL = """
WITH once AS (SELECT DISTINCT call_id, started_at, received_at FROM calls)
SELECT CAST(received_at AS DATE) AS arrival_day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(started_at) > 86400000000) AS late_records,
       max(epoch_us(received_at) - epoch_us(started_at)) / 1e6 AS max_delay_seconds
FROM once GROUP BY 1
"""

# Every two calls of a subscriber are compared; a moment of most calls is always a start.
OVERLAPPING_CALLS_SQL = """
WITH c AS (SELECT DISTINCT call_id, src, dst, started_at AS s, started_at + to_seconds(relationship) AS t
           FROM calls WHERE relationship > 0)
, p AS (SELECT src AS id, call_id, s, t FROM c UNION SELECT dst, call_id, s, t FROM c)
, o AS (SELECT a.id, a.call_id, greatest(a.s, min(b.s)) AS first_at, count(*) FILTER (WHERE b.s <= a.s) AS running
        FROM p a JOIN p b ON b.id = a.id AND b.call_id <> a.call_id AND b.s < a.t AND a.s < b.t
        WHERE a.id IN (SELECT id FROM subscribers) GROUP BY a.id, a.call_id, a.s)
SELECT id, count(*) AS overlapping_calls, max(running) + 1 AS most_at_once, min(first_at) AS first_at FROM o GROUP BY id
"""

# All moments at which somebody could get the message, then the first of each.
CALL_RELAYS_SQL = CALL_EDGES_SQL + f"""
, got AS (
  WITH RECURSIVE r(source, id, moment) AS (
    SELECT id, id, TIMESTAMPTZ '-infinity' FROM subscribers WHERE id IN ({", ".join(map(str, RELAY_SOURCES))})
    UNION
    SELECT r.source, e.dst, e.started_at FROM r JOIN e ON e.src = r.id AND e.started_at > r.moment WHERE e.dst <> r.source
  )
  SELECT source, id, min(moment) AS moment FROM r GROUP BY source, id
)
SELECT g.source, g.id, g.moment AS reached_at, min(e.src) AS via
FROM got g JOIN e ON e.dst = g.id AND e.started_at = g.moment JOIN got c ON c.source = g.source AND c.id = e.src AND c.moment < g.moment
WHERE g.id <> g.source GROUP BY g.source, g.id, g.moment
"""

# The exact numbers that the sketches of call_reach estimate.
CALL_REACH_SQL = CALL_EDGES_SQL + """
, p AS (SELECT DISTINCT src, dst FROM e)
, one AS (SELECT id AS src, id AS dst FROM subscribers UNION SELECT * FROM p)
, two AS (SELECT DISTINCT one.src, b.dst FROM one JOIN one b ON b.src = one.dst)
, three AS (SELECT DISTINCT two.src, b.dst FROM two JOIN one b ON b.src = two.dst)
SELECT a.id, a.n AS within_2, b.n AS within_3
FROM (SELECT src AS id, count(*) - 1 AS n FROM two GROUP BY src) a
JOIN (SELECT src AS id, count(*) - 1 AS n FROM three GROUP BY src) b ON b.id = a.id
"""

BUSY_HOURS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour, src NOT IN (SELECT id FROM subscribers) AS src_outside,
       dst NOT IN (SELECT id FROM subscribers) AS dst_outside, count(*) AS records, count(DISTINCT call_id) AS calls
FROM calls GROUP BY ALL
"""
