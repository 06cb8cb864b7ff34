"""Nearest neighbours by largest inner product, over p-stable hash tables.

Each table projects a vector on a few Gaussian directions, cuts the lines into
cells and takes the cell numbers as the bucket. A query visits not only its own
bucket but also those behind the walls it stands close to, in the order in
which they are likely to hold near vectors. What the buckets of all tables hold
is ranked by the exact inner product.

Inner products become distances by one more coordinate, which brings all rows
to the same length. Large buckets are dealt out in slices, so no task holds
more than a slice; every slice returns only the best rows for each query.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import reliable


@dataclass(frozen=True)
class Tables:
    """Hash tables: more of them, wider cells or more probes find more, at more work.

    ``width`` is the width of a cell in lengths of the longest vector.
    """

    tables: int = 8
    directions: int = 4
    width: float = 1.2
    probes: int = 24
    seed: int = 7

    def project(self, vectors: np.ndarray, extra: np.ndarray, longest: float) -> np.ndarray:
        """Position on each line in cells, as (table, vector, direction)."""
        rng = np.random.default_rng(self.seed)
        lines = rng.normal(size=(self.tables, vectors.shape[1] + 1, self.directions))
        shifts = rng.uniform(0, 1, (self.tables, 1, self.directions))
        return np.column_stack([vectors, extra]) @ lines / (self.width * longest) + shifts

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        """Cell numbers as one 64-bit number; other cells may share it, which only adds candidates."""
        out = np.zeros(cells.shape[:-1], np.int64)
        for i in range(self.directions):
            out = out * np.int64(1_000_003) + cells[..., i]
        return out

    def visited(self, positions: np.ndarray) -> np.ndarray:
        """Buckets to visit, likeliest first, as (table, query, probe)."""
        steps = np.array(list(itertools.product((0, -1, 1), repeat=self.directions)))
        cells = np.floor(positions).astype(np.int64)
        inside = positions - cells
        walls = np.stack([np.zeros_like(inside), (1 - inside) ** 2, inside**2], -1)  # by step 0, 1, -1
        cost = sum(walls[..., i, :][..., steps[:, i]] for i in range(self.directions))
        chosen = np.argsort(cost, axis=-1, kind="stable")[..., : self.probes]
        return self.buckets(cells[..., None, :] + steps[chosen])


def _matrix(packed: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind).reshape(len(packed), -1).astype(np.float64)


def _placed(tables: Tables, kind: str, longest: float, probing: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, vector) to one row per table and bucket that each belongs to or visits."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 512) for i in range(0, whole.num_rows, 512)):
                vectors = _matrix(batch["vector"], kind)
                if probing:
                    buckets = tables.visited(tables.project(vectors, np.zeros(len(vectors)), longest))
                else:
                    missing = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(1)))
                    buckets = tables.buckets(np.floor(tables.project(vectors, missing, longest)).astype(np.int64))[..., None]
                table, row, _ = (a.ravel() for a in np.indices(buckets.shape))
                rows = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table, pa.int32()), pa.array(buckets.ravel()), rows["id"], rows["vector"]],
                    ["table", "bucket", "id", "vector"],
                )

    return place


def _best(k: int, kind: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The k best rows of a slice for each query that visits it."""

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if rows.num_rows and queries.num_rows:
            rows = rows.sort_by("id")
            ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"], kind)
            for i in range(0, queries.num_rows, 256):
                part = queries.slice(i, 256)
                names, asked = part["id"].to_numpy(), _matrix(part["vector"], kind)
                rough = asked @ vectors.T
                rough[names[:, None] == ids] = -np.inf
                # A matrix product adds in any order, so all that may belong to the best are scored again, one by one.
                least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                slack = 1e-12 * np.linalg.norm(asked, axis=1) * np.linalg.norm(vectors, axis=1).max()
                query, column = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
                scores = np.einsum("ij,ij->i", asked[query], vectors[column])
                order = np.lexsort((column, -scores, query))
                place = np.arange(len(order)) - np.searchsorted(query, query[order])
                best = order[place < k]
                found.append((names[query[best]], ids[column[best]], scores[best]))
        parts = [np.concatenate(p) for p in zip(*found, strict=True)] or [np.zeros(0)] * 3
        return pa.table({"query_id": pa.array(parts[0], pa.int64()), "vec_id": pa.array(parts[1], pa.int64()), "score": pa.array(parts[2], pa.float64())})

    return search


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, tables: Tables | None = None, slice_rows: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` rows with the largest inner product.

    Both inputs have ``vec_id`` and ``embedding`` (an array of float or
    double). A row is never its own neighbour; of rows with one id, one counts.
    Ties go to the smaller id. Vectors that are null, zero, of another length
    than most or hold a null or non-finite number take no part. A query whose
    buckets hold fewer than ``k`` rows is compared with all rows, in slices.
    """
    tables = tables or Tables()
    number = rows.schema["embedding"].dataType.elementType.typeName()
    kind = "<f4" if number == "float" else "<f8"

    def packed(df: DataFrame) -> DataFrame:
        vector = F.col("embedding")
        bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (
            df.where(F.col("vec_id").isNotNull() & vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("id"), "embedding")
            .dropDuplicates(["id"])
        )

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = pa.array((np.array(v.as_py(), kind).tobytes() for v in batch["embedding"]), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], vectors], ["id", "vector"])

    usable = packed(rows)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("longest")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same_size = F.size("embedding") == sizes["size"]
    index = reliable(usable.where(same_size).mapInArrow(as_bytes, "id long, vector binary"))
    asked = reliable(packed(queries).where(same_size).mapInArrow(as_bytes, "id long, vector binary"))

    schema = "table int, bucket long, id long, vector binary"
    stored = index.mapInArrow(_placed(tables, kind, sizes["longest"], False), schema)
    probes = asked.mapInArrow(_placed(tables, kind, sizes["longest"], True), schema).dropDuplicates(["table", "bucket", "id"])
    slices = stored.groupBy("table", "bucket").agg(F.ceil(F.count("*") / slice_rows).cast("int").alias("slices"))
    keys = ["table", "bucket", "slice"]
    dealt = stored.join(slices, ["table", "bucket"]).withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")).drop("slices")
    visiting = probes.join(slices, ["table", "bucket"]).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    result = "query_id long, vec_id long, score double"
    found = dealt.groupBy(*keys).cogroup(visiting.groupBy(*keys)).applyInArrow(_best(k, kind), result)
    found = reliable(_ranked(found, k))

    n = index.count()
    short = asked.join(found.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1)), asked["id"] == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return found
    count = -(-n // slice_rows)
    everywhere = short.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    whole = index.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    more = whole.groupBy("slice").cogroup(everywhere.groupBy("slice")).applyInArrow(_best(k, kind), result)
    return _ranked(found.select("query_id", "vec_id", "score").unionByName(more), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
