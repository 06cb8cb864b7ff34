"""Edge layout for iterative message passing along directed edges.

Every round of PageRank-style algorithms sends a value from each vertex
along its outgoing edges and sums what arrives at each destination. The
edges are laid out once, hash-partitioned by source and written to the
reliable checkpoint folder, so later rounds shuffle only the (much smaller)
per-vertex values, never the edges again.

A hub source could hold a third of all edges and would then be a single
task. Its edges are therefore split into ``ceil(fanout / chunk)`` salted
slices by destination, and its value is replicated to each slice, so no
task receives more than about ``chunk`` edges of one source. Each edge also
carries the slice count of its destination, so the sums arriving at a
vertex are ready to be sent on in the next round without another join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import reliable

DEFAULT_CHUNK = 1_000_000
#: Rows that a task of a loop joins at most on average; its other side is hashed in memory.
ROWS_PER_PARTITION = 2_000_000


def loop_partitions(spark: SparkSession, rows: int, per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for a table of ``rows`` rows: the session's setting, or more for large tables."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // per_partition))


class EdgeLayout:
    """Directed edges merged per (src, dst) pair with weight ``pairs / outDegree``.

    ``slices`` has one row per vertex with outgoing edges: ``id, k``, the
    number of slices of its edges. ``edges`` holds ``src, salt, dst, w, k_dst``
    partitioned by ``(src, salt)``; ``k_dst`` is null when the destination
    has no outgoing edges (it then never sends).
    """

    def __init__(self, edges: DataFrame, chunk: int = DEFAULT_CHUNK, partitions: int | None = None):
        spark = edges.sparkSession
        # The pairs are read three times; the edges they come from may need several shuffles.
        pairs = reliable(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c")))
        per_src = pairs.groupBy("src").agg(
            F.sum("c").alias("out_degree"), F.count(F.lit(1)).alias("fanout")
        )
        slices = reliable(
            per_src.select(
                F.col("src").alias("id"),
                F.col("out_degree"),
                F.greatest(F.lit(1), F.ceil(F.col("fanout") / F.lit(chunk))).cast("int").alias("k"),
                "fanout",
            )
        )
        partitions = partitions or loop_partitions(spark, slices.agg(F.sum("fanout")).first()[0] or 0)
        src_side = slices.select(F.col("id").alias("src"), "out_degree", "k")
        dst_side = slices.select(F.col("id").alias("dst"), F.col("k").alias("k_dst"))
        laid = (
            pairs.join(src_side, "src")
            .join(dst_side, "dst", "left")
            .select(
                "src",
                F.pmod(F.xxhash64("dst"), F.col("k")).cast("int").alias("salt"),
                "dst",
                (F.col("c") / F.col("out_degree")).alias("w"),
                "k_dst",
            )
        )
        # The reliable copies of pairs and slices bound the lineage; re-partitioning
        # with an explicit count and caching the result gives a relation whose
        # hash partitioning Spark knows, so every round's join shuffles only the
        # senders and reads the edges where they are.
        self.edges = laid.repartition(partitions, "src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
        self.slices = slices.select("id", "k")

    def release(self) -> None:
        self.edges.unpersist(blocking=False)

    def with_slices(self, vertices: DataFrame) -> DataFrame:
        """Attach ``k`` (null for vertices without outgoing edges) to ``vertices``."""
        return vertices.join(self.slices, "id", "left")

    def spread(self, senders: DataFrame, values: list[str]) -> DataFrame:
        """Sum ``w * value`` over arriving edges for each of ``values``: ``id, k, <values>``.

        ``senders`` needs ``id``, ``k`` and the value columns; rows with null
        ``k`` send nothing. A destination receives a row only if some edge
        reaches it.
        """
        out = senders.where(F.col("k").isNotNull()).select(
            F.col("id").alias("src"),
            F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("salt"),
            *[F.col(v).alias(f"_v_{v}") for v in values],
        )
        # The senders are the build side of a shuffle-hash join: they are
        # shuffled to the edges' partitioning and hashed per task, while the
        # edges are read in place and never shuffled or broadcast.
        return (
            self.edges.join(out.hint("shuffle_hash"), ["src", "salt"])
            .groupBy(F.col("dst").alias("id"))
            .agg(
                F.first("k_dst").alias("k"),
                *[F.sum(F.col("w") * F.col(f"_v_{v}")).alias(v) for v in values],
            )
        )


class SlicedTable:
    """A large table that every round meets a small per-key table on ``key``.

    The table, which the caller has checkpointed, is hash-partitioned by
    ``(key, _salt)`` and cached once, so rounds never shuffle it. Rows of
    a key held by more than ``chunk`` rows are spread over
    ``ceil(rows / chunk)`` salted slices by ``spread_by``; the small side's
    row for such a key is replicated to each slice. Only those hot keys are
    broadcast, and there are at most ``table rows / chunk`` of them.
    """

    def __init__(
        self, table: DataFrame, key: str, spread_by: str, chunk: int = DEFAULT_CHUNK, partitions: int | None = None
    ):
        spark = table.sparkSession
        partitions = partitions or loop_partitions(spark, table.count())
        counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        self.hot = reliable(
            counts.where(F.col("_n") > F.lit(chunk)).select(
                F.col(key).alias("_hot"), F.ceil(F.col("_n") / F.lit(chunk)).cast("int").alias("_k")
            )
        )
        laid = table.join(F.broadcast(self.hot), table[key] == F.col("_hot"), "left").select(
            *[F.col(c) for c in table.columns],
            F.when(F.col("_k").isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64(spread_by), F.col("_k")))
            .cast("int")
            .alias("_salt"),
        )
        self.key = key
        self.table = laid.repartition(partitions, key, "_salt").persist(StorageLevel.MEMORY_AND_DISK)

    def meet(self, small: DataFrame) -> DataFrame:
        """Inner join of the table with ``small`` (which has a ``key`` column) on ``key``."""
        hot = F.broadcast(self.hot)
        copies = small.join(hot, small[self.key] == F.col("_hot"), "left").select(
            *[F.col(c) for c in small.columns],
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_k"), F.lit(1)) - 1)).alias("_salt"),
        )
        return self.table.join(copies.hint("shuffle_hash"), [self.key, "_salt"]).drop("_salt")

    def release(self) -> None:
        self.table.unpersist(blocking=False)
