"""Table-level operators: global ranks, top-k, counts and shapes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.predicates import as_column
from graphloom.session import reliable

_LOW_33_BITS = (1 << 33) - 1


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be a total order), without a single-task window.

    The rows are range-partitioned and sorted by Spark; each row's position
    inside its sorted partition comes from ``monotonically_increasing_id``
    (partition index in the upper bits, row number in the lower 33 bits).
    Partition sizes are then summed into offsets over a table with one row
    per partition, which is the only data that meets in one place.
    """
    positioned = reliable(df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), 33)
    sizes = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = positioned.join(F.broadcast(offsets), part == F.col("_part"))
    rank = F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_LOW_33_BITS)) + 1
    return ranked.select(rank.cast("bigint").alias(rank_col), *df.columns)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition
    keeps its best ``k``); only those ``k`` rows are numbered together.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def top_k_tied(df: DataFrame, k: int, value: str, key: str, tolerance: float) -> DataFrame:
    """The ``k`` rows with the largest ``value``; near-equal neighbours count as tied.

    Two neighbours in descending order are tied if they differ by at most
    ``tolerance`` of the larger, and ties carry on from row to row. Within a tie
    the smaller ``key`` comes first, also where the tie reaches beyond ``k``.
    """
    order = [F.desc(value), F.asc(key)]
    # Ties seldom reach far beyond place k, so a short list usually settles them; else all rows are ranked.
    df = reliable(df)
    few = 100 * k
    ranked = reliable(top_k(df, few, order))
    gap = F.lag(value).over(Window.orderBy("rank"))
    ends = ranked.withColumn("_gap", gap - F.col(value) > gap * tolerance).where((F.col("rank") > k) & F.col("_gap"))
    if ranked.count() == few and not ends.take(1):
        ranked = reliable(rank_rows(df, order))
    following = ranked.select((F.col("rank") - 1).alias("rank"), F.col(value).alias("_next"))
    parted = ranked.join(following, "rank").where(F.col(value) - F.col("_next") > F.col(value) * tolerance).select("rank")
    parted = reliable(parted)
    # At most k - 1 ties end before place k; the next one to end closes the list.
    ends = [row["rank"] for row in parted.where(F.col("rank") < k).collect()]
    last = parted.where(F.col("rank") >= k).agg(F.min("rank")).first()[0]
    rows = ranked if last is None else ranked.where(F.col("rank") <= last)
    tie = sum((F.when(F.col("rank") > end, 1).otherwise(0) for end in ends), F.lit(0))
    return top_k(rows.withColumn("_tie", tie).drop("rank"), k, [F.asc("_tie"), F.asc(key)]).drop("_tie")


def count_where(df: DataFrame, predicate: str | Column, name: str = "count") -> DataFrame:
    """One row: the number of rows matching ``predicate`` (a null result does not match)."""
    return df.where(as_column(predicate)).agg(F.count(F.lit(1)).alias(name))


def global_min(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row: the minimum of ``column`` over the table, nulls ignored."""
    return df.agg(F.min(column).alias(name or f"min_{column}"))


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, row_count, column_count``."""
    shapes = [
        df.agg(
            F.lit(name.lower()).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    result = shapes[0]
    for shape in shapes[1:]:
        result = result.unionByName(shape)
    return result
