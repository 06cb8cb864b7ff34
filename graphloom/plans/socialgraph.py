"""Jobs over the social graph: members are vertices, links are edges.

A link becomes an edge when its target is known and both ends are members;
every such row is an edge, so repeated rows, parallel links and self-links
all count. Link labels are kept exactly as stored: predicates such as
``relationship = 'friend'`` compare exact text, so 'Friend' or ' friend'
do not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import communities, motifs, pagerank, traversal, triangles
from graphloom.operators.graph import Graph, dangling_edges as quarantine_rows, endpoints_known
from graphloom.operators.tables import count_where as count_rows_where
from graphloom.operators.tables import global_min as table_min
from graphloom.operators.tables import rank_rows
from graphloom.operators.cut_vertices import cut_vertices
from graphloom.operators.suggestions import suggest_neighbours
from graphloom.session import reliable
from graphloom.sources.files import write_parquet
from graphloom.sources.tables import read_table

# Members the searches and personalised rankings start from or aim at.
SEARCH_FROM_NAME = "Ysolde Brannock"
LANDMARKS = ["m632be59bd9b4e019", "m01635f5558ff5c2e"]
PERSONAL_SOURCE = "m01635f5558ff5c2e"

MUTUAL = [("a", "e", "b"), ("b", "e2", "a")]
CHAIN = [("a", "ab", "b"), ("b", "bc", "c"), ("c", "cd", "d")]


def social_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The social graph: all members, every link row whose two ends are members."""
    members = read_table(spark, data_dir, "members")
    links = read_table(spark, data_dir, "links")
    return Graph(members, endpoints_known(members, links))


def build_social_graph(spark: SparkSession, data_dir: str, quarantine_path: str) -> Graph:
    """Build and check the social graph, setting rejected links aside.

    Fails if a member id is null or repeated. Links with a null target or an
    endpoint that is not a member are written (with the reason) as Parquet
    to ``quarantine_path``, replacing an earlier quarantine.
    """
    g = social_graph(spark, data_dir).validate()
    links = read_table(spark, data_dir, "links")
    write_parquet(quarantine_rows(g.vertices, links), quarantine_path)
    return g


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows that cannot be edges, with the reason (null_dst, unknown_src, unknown_dst)."""
    members = read_table(spark, data_dir, "members")
    links = read_table(spark, data_dir, "links")
    return quarantine_rows(members, links)


def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of edges labelled exactly 'follow'."""
    return count_rows_where(social_graph(spark, data_dir).edges, "relationship = 'follow'", "follow_edges")


def global_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the youngest member (nulls ignored)."""
    return table_min(read_table(spark, data_dir, "members"), "age", "min_age")


def degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges touching each member that touches any; a self-link counts twice."""
    return social_graph(spark, data_dir).degrees()


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by degree, highest first, then by id; ``rank`` numbers that order."""
    degrees = social_graph(spark, data_dir).degrees()
    return rank_rows(degrees, [F.desc("degree"), F.asc("id")])


# -------------------------------------------------------------- subgraphs
def filter_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph with only 'friend' links and every member, as one table."""
    return social_graph(spark, data_dir).filter_edges("relationship = 'friend'").as_table()


def filter_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members over 30 and the links among them, as one table."""
    return social_graph(spark, data_dir).filter_vertices("age > 30").as_table()


def drop_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members touching some link, and every link, as one table."""
    return social_graph(spark, data_dir).drop_isolated().as_table()


def subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend links among members over 30, without members left unlinked."""
    g = social_graph(spark, data_dir)
    return (
        g.filter_edges("relationship = 'friend'").filter_vertices("age > 30").drop_isolated().as_table()
    )


# --------------------------------------------------------------- patterns
def motif_mutual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of links in opposite directions: (a)-[e]->(b); (b)-[e2]->(a)."""
    return motifs.match(social_graph(spark, data_dir), MUTUAL)


def mutual_pairs_over_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual pairs where at least one of the two members is over 30."""
    return motif_mutual(spark, data_dir).where("b.age > 30 or a.age > 30")


def motif_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed walks of three links: (a)-[ab]->(b); (b)-[bc]->(c); (c)-[cd]->(d)."""
    return motifs.match(social_graph(spark, data_dir), CHAIN)


def friend_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-link walks with at least two 'friend' links, and how many they have."""
    friends = motifs.count_matching_edges(["ab", "bc", "cd"], lambda e: e["relationship"] == "friend")
    chains = motif_chain(spark, data_dir).withColumn("num_friends", friends.cast("int"))
    return chains.where(F.col("num_friends") >= 2)


def reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-self links whose reverse link exists."""
    return social_graph(spark, data_dir).reciprocity()


# ----------------------------------------------------------------- search
def bfs_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shortest link paths from members named Ysolde Brannock to members under 32."""
    g = social_graph(spark, data_dir)
    return traversal.shortest_paths(
        g, F.col("name") == F.lit(SEARCH_FROM_NAME), "age < 32", max_path_length=10
    )


def bfs_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same search over links not labelled 'friend', at most 3 hops."""
    g = social_graph(spark, data_dir)
    return traversal.shortest_paths(
        g,
        F.col("name") == F.lit(SEARCH_FROM_NAME),
        "age < 32",
        edge_filter="relationship != 'friend'",
        max_path_length=3,
    )


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hops from every member to each landmark member it can reach."""
    return traversal.landmark_distances(social_graph(spark, data_dir), LANDMARKS)


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each member, ignoring link direction."""
    return triangles.triangle_count(social_graph(spark, data_dir))


# --------------------------------------------------------------- rankings
def pagerank_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank after exactly 10 rounds, reset probability 0.15."""
    return pagerank.pagerank_fixed(social_graph(spark, data_dir), reset=0.15, max_iter=10)


def pagerank_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank restarting at one member, 10 rounds, reset probability 0.15."""
    return pagerank.pagerank_personalized(
        social_graph(spark, data_dir), PERSONAL_SOURCE, reset=0.15, max_iter=10
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank at its fixed point, every value within 1e-4 relative."""
    return pagerank.pagerank_converged(social_graph(spark, data_dir), reset=0.15, relative_accuracy=1e-4)


# ------------------------------------------------------------ communities
def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities after exactly five rounds of label voting, ties to the smallest label."""
    return communities.label_propagation(social_graph(spark, data_dir), max_iter=5)


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of members holding each label after label propagation."""
    labels = label_propagation(spark, data_dir)
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("members"))


def community_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every community's size, links inside and across its border, leader and modularity.

    The leader is the member with most links to it; ties go to the smallest id.
    """
    g = social_graph(spark, data_dir)
    labels = reliable(communities.label_propagation(g, max_iter=5))
    ends = g.edges.select("src", "dst")
    for end in ("src", "dst"):
        ends = ends.join(labels.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")), end)
    same = F.col("src_label") == F.col("dst_label")
    sides = ends.select(same.alias("same"), F.explode(F.array_distinct(F.array("src_label", "dst_label"))).alias("label"))
    links = sides.groupBy("label").agg(F.count(F.when(F.col("same"), 1)).alias("inner"), F.count(F.when(~F.col("same"), 1)).alias("outer"))
    popularity = F.struct(-F.coalesce("inDegree", F.lit(0)), "id")
    members = labels.join(reliable(g.in_degrees()), "id", "left").groupBy("label").agg(
        F.count(F.lit(1)).alias("members"), F.min(popularity)["id"].alias("leader")
    )
    m = g.edges.count()
    inner, outer = F.coalesce("inner", F.lit(0)), F.coalesce("outer", F.lit(0))
    modularity = inner / m - F.pow((2 * inner + outer) / (2 * m), F.lit(2.0)) if m else F.lit(None).cast("double")
    return members.join(links, "label", "left").select(
        "label", "members", inner.alias("inner"), outer.alias("outer"), "leader", modularity.alias("modularity")
    )


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members joined by chains of 'friend' links in either direction."""
    g = social_graph(spark, data_dir).filter_edges("relationship = 'friend'")
    return communities.connected_components(g)


def friendship_graph(spark: SparkSession, data_dir: str) -> Graph:
    """All members, and the links labelled exactly 'friend' between two of them."""
    return social_graph(spark, data_dir).filter_edges("relationship = 'friend'")


def component_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members without whom their circle of friends would fall apart."""
    return cut_vertices(friendship_graph(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str, most: int = 20) -> DataFrame:
    """For every member the people who share most friends with it and are not its friends yet."""
    found = suggest_neighbours(friendship_graph(spark, data_dir), most)
    return found.withColumnRenamed("common", "common_friends")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) for the exact jobs.
# --------------------------------------------------------------------------
SOCIAL_EDGES_SQL = """
WITH e AS (
  SELECT l.* FROM links l
  WHERE l.dst IS NOT NULL
    AND l.src IN (SELECT id FROM members)
    AND l.dst IN (SELECT id FROM members)
)
"""

DANGLING_EDGES_SQL = """
SELECT l.*, CASE
    WHEN l.dst IS NULL THEN 'null_dst'
    WHEN l.src NOT IN (SELECT id FROM members) THEN 'unknown_src'
    ELSE 'unknown_dst' END AS reason
FROM links l
WHERE l.dst IS NULL
   OR l.src NOT IN (SELECT id FROM members)
   OR l.dst NOT IN (SELECT id FROM members)
"""

GRAPH_BUILD_SQL = SOCIAL_EDGES_SQL + "SELECT src, dst, relationship, created_at FROM e"

COUNT_WHERE_SQL = SOCIAL_EDGES_SQL + "SELECT count(*) AS follow_edges FROM e WHERE relationship = 'follow'"

GLOBAL_MIN_SQL = "SELECT min(age) AS min_age FROM members"

DEGREE_SQL = SOCIAL_EDGES_SQL + """
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst AS id FROM e) GROUP BY id
"""

SORT_DESCENDING_SQL = SOCIAL_EDGES_SQL + """
, d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst AS id FROM e) GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS BIGINT) AS rank, id, degree FROM d
"""

FILTER_EDGES_SQL = SOCIAL_EDGES_SQL + """
SELECT 'vertex' AS kind, id, NULL::VARCHAR AS src, NULL::VARCHAR AS dst, NULL::VARCHAR AS relationship FROM members
UNION ALL
SELECT 'edge', NULL, src, dst, relationship FROM e WHERE relationship = 'friend'
"""

FILTER_VERTICES_SQL = SOCIAL_EDGES_SQL + """
, v AS (SELECT id FROM members WHERE age > 30)
SELECT 'vertex' AS kind, id, NULL::VARCHAR AS src, NULL::VARCHAR AS dst, NULL::VARCHAR AS relationship FROM v
UNION ALL
SELECT 'edge', NULL, src, dst, relationship FROM e
WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
"""

DROP_ISOLATED_SQL = SOCIAL_EDGES_SQL + """
SELECT 'vertex' AS kind, id, NULL::VARCHAR AS src, NULL::VARCHAR AS dst, NULL::VARCHAR AS relationship
FROM members WHERE id IN (SELECT src FROM e) OR id IN (SELECT dst FROM e)
UNION ALL
SELECT 'edge', NULL, src, dst, relationship FROM e
"""

SUBGRAPH_SQL = SOCIAL_EDGES_SQL + """
, v AS (SELECT id FROM members WHERE age > 30)
, f AS (SELECT * FROM e WHERE relationship = 'friend'
        AND src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))
SELECT 'vertex' AS kind, id, NULL::VARCHAR AS src, NULL::VARCHAR AS dst, NULL::VARCHAR AS relationship
FROM v WHERE id IN (SELECT src FROM f) OR id IN (SELECT dst FROM f)
UNION ALL
SELECT 'edge', NULL, src, dst, relationship FROM f
"""

_MEMBER = "struct_pack(id := {t}.id, name := {t}.name, age := {t}.age, joined_at := {t}.joined_at)"
_LINK = "struct_pack(src := {t}.src, dst := {t}.dst, relationship := {t}.relationship, created_at := {t}.created_at)"

MOTIF_MUTUAL_SQL = SOCIAL_EDGES_SQL + f"""
SELECT {_MEMBER.format(t="ma")} AS a, {_LINK.format(t="e1")} AS e,
       {_MEMBER.format(t="mb")} AS b, {_LINK.format(t="e2")} AS e2
FROM e e1 JOIN e e2 ON e2.src = e1.dst AND e2.dst = e1.src
JOIN members ma ON ma.id = e1.src JOIN members mb ON mb.id = e1.dst
"""

MUTUAL_PAIRS_OVER_30_SQL = f"SELECT * FROM ({MOTIF_MUTUAL_SQL}) WHERE b.age > 30 OR a.age > 30"

MOTIF_CHAIN_SQL = SOCIAL_EDGES_SQL + f"""
SELECT {_MEMBER.format(t="ma")} AS a, {_LINK.format(t="ab")} AS ab,
       {_MEMBER.format(t="mb")} AS b, {_LINK.format(t="bc")} AS bc,
       {_MEMBER.format(t="mc")} AS c, {_LINK.format(t="cd")} AS cd,
       {_MEMBER.format(t="md")} AS d
FROM e ab JOIN e bc ON bc.src = ab.dst JOIN e cd ON cd.src = bc.dst
JOIN members ma ON ma.id = ab.src JOIN members mb ON mb.id = ab.dst
JOIN members mc ON mc.id = bc.dst JOIN members md ON md.id = cd.dst
"""

FRIEND_CHAINS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST((coalesce(ab.relationship = 'friend', false))::INT
               + (coalesce(bc.relationship = 'friend', false))::INT
               + (coalesce(cd.relationship = 'friend', false))::INT AS INTEGER) AS num_friends
  FROM ({MOTIF_CHAIN_SQL})
) WHERE num_friends >= 2
"""

RECIPROCITY_SQL = SOCIAL_EDGES_SQL + """
, n AS (SELECT * FROM e WHERE src <> dst)
SELECT count(*) AS edges,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM n r WHERE r.src = n.dst AND r.dst = n.src)) AS reciprocated,
       CASE WHEN count(*) > 0 THEN
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM n r WHERE r.src = n.dst AND r.dst = n.src)) / count(*)
       END::DOUBLE AS ratio
FROM n
"""

TRIANGLE_COUNT_SQL = SOCIAL_EDGES_SQL + """
, p AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM e WHERE src <> dst)
, t AS (
  SELECT p1.u AS x, p1.v AS y, p2.v AS z
  FROM p p1 JOIN p p2 ON p2.u = p1.u AND p2.v > p1.v
  JOIN p p3 ON p3.u = p1.v AND p3.v = p2.v
)
, c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id)
SELECT m.id, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM members m LEFT JOIN c ON c.id = m.id
"""

# Friend components by propagating the smallest id reached over friend links taken either way.
FRIEND_COMPONENTS_SQL = SOCIAL_EDGES_SQL + """
, f AS (SELECT src, dst FROM e WHERE relationship = 'friend')
, und AS (SELECT src AS a, dst AS b FROM f UNION SELECT dst AS a, src AS b FROM f)
, reach AS (
  WITH RECURSIVE r(id, comp) AS (
    SELECT id, id FROM members
    UNION
    SELECT und.b, r.comp FROM r JOIN und ON und.a = r.id
  )
  SELECT * FROM r
)
SELECT id, min(comp) AS component FROM reach GROUP BY id
"""

# Hop distances to each landmark, by searching backwards from the landmarks.
LANDMARK_DISTANCES_SQL = SOCIAL_EDGES_SQL + """
, rev AS (SELECT DISTINCT dst AS a, src AS b FROM e)
, hops AS (
  WITH RECURSIVE h(id, landmark, d) AS (
    SELECT id, id, 0 FROM members WHERE id IN ('m632be59bd9b4e019', 'm01635f5558ff5c2e')
    UNION
    SELECT rev.b, h.landmark, h.d + 1 FROM h JOIN rev ON rev.a = h.id WHERE h.d < (SELECT count(*) FROM members)
  )
  SELECT id, landmark, CAST(min(d) AS INTEGER) AS d FROM h GROUP BY id, landmark
)
SELECT m.id, coalesce(map_from_entries(list(struct_pack(k := hops.landmark, v := hops.d))
                        FILTER (WHERE hops.landmark IS NOT NULL)), MAP {}::MAP(VARCHAR, INTEGER)) AS distances
FROM members m LEFT JOIN hops ON hops.id = m.id GROUP BY m.id
"""

FRIENDS_SQL = SOCIAL_EDGES_SQL + """
, und AS (SELECT src AS a, dst AS b FROM e WHERE relationship = 'friend' AND src <> dst
          UNION SELECT dst, src FROM e WHERE relationship = 'friend' AND src <> dst)
"""

# Without member v, its smallest friend must still reach all its other friends.
COMPONENT_BRIDGES_SQL = FRIENDS_SQL + f"""
, reached AS (
  WITH RECURSIVE r(v, id) AS (
    SELECT a, min(b) FROM und GROUP BY a
    UNION
    SELECT r.v, und.b FROM r JOIN und ON und.a = r.id WHERE und.b <> r.v
  )
  SELECT * FROM r
)
SELECT c.id, c.component FROM ({FRIEND_COMPONENTS_SQL}) c
WHERE EXISTS (SELECT 1 FROM und WHERE und.a = c.id
              AND NOT EXISTS (SELECT 1 FROM reached r WHERE r.v = c.id AND r.id = und.b))
"""

FRIEND_SUGGESTIONS_SQL = FRIENDS_SQL + """
, c AS (SELECT x.a AS id, y.b AS suggested, count(*) AS common_friends
        FROM und x JOIN und y ON y.a = x.b AND y.b <> x.a GROUP BY ALL)
SELECT * FROM (
  SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY common_friends DESC, suggested) AS INTEGER) AS rank,
         suggested, common_friends
  FROM c WHERE NOT EXISTS (SELECT 1 FROM und WHERE und.a = c.id AND und.b = c.suggested)
) WHERE rank <= 20
"""
