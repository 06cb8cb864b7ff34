"""Directed property graphs as two DataFrames, with degrees and subgraphs.

A ``Graph`` holds a vertex table with an ``id`` column and an edge table with
``src`` and ``dst`` columns; all other columns are free attributes. Self-loops
and parallel edges are ordinary edges. Constructing a graph checks column
names only and starts no Spark job; ``validate`` runs the id checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.functions.predicates import as_column


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        if "id" not in self.vertices.columns:
            raise ValueError("vertex table needs an 'id' column")
        missing = {"src", "dst"} - set(self.edges.columns)
        if missing:
            raise ValueError(f"edge table lacks columns {sorted(missing)}")

    # ----------------------------------------------------------------- checks
    def validate(self) -> Graph:
        """Fail if a vertex id is null or repeated (one shuffle of the vertex ids)."""
        bad = (
            self.vertices.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("id").isNull() | (F.col("n") > 1))
            .limit(1)
            .collect()
        )
        if bad:
            raise ValueError(f"vertex id {bad[0]['id']!r} is null or appears {bad[0]['n']} times")
        return self

    # ---------------------------------------------------------------- degrees
    def in_degrees(self) -> DataFrame:
        """``id, inDegree`` for vertices with at least one incoming edge."""
        return self.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("inDegree"))

    def out_degrees(self) -> DataFrame:
        """``id, outDegree`` for vertices with at least one outgoing edge."""
        return self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outDegree"))

    def degrees(self) -> DataFrame:
        """``id, degree`` for vertices touching an edge; a self-loop counts twice."""
        ends = self.edges.select(F.explode(F.array("src", "dst")).alias("id"))
        return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))

    def degree_table(self, include_isolated: bool = True) -> DataFrame:
        """``id, inDegree, outDegree, degree`` in one aggregation over the edges.

        Each edge contributes one row per endpoint, which the partial
        aggregation collapses before the shuffle, so a hub costs one row per
        map task. With ``include_isolated`` every vertex appears, with zeros.
        """
        ends = self.edges.select(
            F.explode(
                F.array(
                    F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                    F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                )
            ).alias("end")
        )
        counts = ends.groupBy(F.col("end.id").alias("id")).agg(
            F.sum("end.i").cast("bigint").alias("inDegree"),
            F.sum("end.o").cast("bigint").alias("outDegree"),
        )
        if include_isolated:
            counts = self.vertices.select("id").join(counts, "id", "left").fillna(
                0, subset=["inDegree", "outDegree"]
            )
        return counts.withColumn("degree", F.col("inDegree") + F.col("outDegree"))

    # -------------------------------------------------------------- subgraphs
    def filter_edges(self, condition: str | Column) -> Graph:
        """Keep the edges matching ``condition`` and every vertex."""
        return Graph(self.vertices, self.edges.where(as_column(condition)))

    def filter_vertices(self, condition: str | Column) -> Graph:
        """Keep matching vertices and the edges whose two endpoints both match."""
        kept = self.vertices.where(as_column(condition))
        ids = kept.select("id")
        edges = self.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
            ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
        )
        return Graph(kept, edges.select(*self.edges.columns))

    def drop_isolated(self) -> Graph:
        """Remove vertices that are neither source nor destination of any edge."""
        touched = self.edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        return Graph(self.vertices.join(touched, "id", "left_semi"), self.edges)

    # ----------------------------------------------------------- reciprocity
    def reciprocity(self) -> DataFrame:
        """One row: ``edges`` (non-self edges), ``reciprocated`` (those whose
        reverse edge exists) and their ``ratio`` (null without edges).

        Each edge is checked by a semi join against the distinct reversed
        pairs, so parallel edges count separately but are looked up once.
        """
        edges = self.edges.where(F.col("src") != F.col("dst")).select("src", "dst")
        reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")).distinct()
        returned = edges.join(reverse, ["src", "dst"], "left_semi")
        # One aggregation over both row sets, told apart by a tag.
        tagged = edges.select(F.lit(0).alias("returned")).unionByName(returned.select(F.lit(1).alias("returned")))
        counts = tagged.agg(
            F.count(F.when(F.col("returned") == 0, 1)).alias("edges"),
            F.count(F.when(F.col("returned") == 1, 1)).alias("reciprocated"),
        )
        ratio = F.when(F.col("edges") > 0, F.col("reciprocated") / F.col("edges"))
        return counts.select("edges", "reciprocated", ratio.cast("double").alias("ratio"))

    # --------------------------------------------------------------- helpers
    def vertex_ids(self) -> DataFrame:
        return self.vertices.select("id")

    def as_table(self, edge_columns: list[str] | None = None) -> DataFrame:
        """Both tables stacked as one: ``kind`` 'vertex' rows carry ``id``,
        'edge' rows carry the edge columns; the other side's columns are null."""
        edge_columns = edge_columns or ["src", "dst", "relationship"]
        id_type = self.vertices.schema["id"].dataType
        vertex_rows = self.vertices.select(
            F.lit("vertex").alias("kind"),
            F.col("id"),
            *[F.lit(None).cast(self.edges.schema[c].dataType).alias(c) for c in edge_columns],
        )
        edge_rows = self.edges.select(
            F.lit("edge").alias("kind"), F.lit(None).cast(id_type).alias("id"), *edge_columns
        )
        return vertex_rows.unionByName(edge_rows)


def endpoints_known(vertex_ids: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Raw edge rows whose ``dst`` is present and whose two endpoints are vertices.

    Two semi joins against the id table; Spark broadcasts the ids when their
    measured size is small and otherwise shuffles, splitting skewed endpoint
    partitions when adaptive execution is on.
    """
    ids = vertex_ids.select("id")
    return (
        raw_edges.where(F.col("dst").isNotNull())
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select(*raw_edges.columns)
    )


def dangling_edges(vertex_ids: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Raw edge rows that cannot be edges, with ``reason``.

    'null_dst' when ``dst`` is null, else 'unknown_src' when ``src`` is not a
    vertex, else 'unknown_dst'.
    """
    ids = vertex_ids.select("id")
    src_known = ids.select(F.col("id").alias("_s"), F.lit(True).alias("_src_ok"))
    dst_known = ids.select(F.col("id").alias("_d"), F.lit(True).alias("_dst_ok"))
    flagged = raw_edges.join(src_known, raw_edges["src"] == src_known["_s"], "left").join(
        dst_known, raw_edges["dst"] == dst_known["_d"], "left"
    )
    reason = (
        F.when(F.col("dst").isNull(), "null_dst")
        .when(F.col("_src_ok").isNull(), "unknown_src")
        .when(F.col("_dst_ok").isNull(), "unknown_dst")
    )
    return flagged.select(*raw_edges.columns, reason.alias("reason")).where(F.col("reason").isNotNull())
