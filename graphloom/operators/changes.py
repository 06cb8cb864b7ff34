"""What changed between two deliveries of a table, and a stored copy that follows them.

Deliveries hold whole tables, but few of their records differ. Rows are compared
by a digest of all their values, so that only keys and digests are shuffled, and
the stored copy is cut into slots by key, so that only the slots with changed
records are written again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import reliable

BEFORE, AFTER = 1, 2


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of all values; null differs from every text, also from the empty one."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``key, change, rows_before, rows_after`` of every key whose set of different rows changed.

    ``change`` is 'added', 'removed' or 'changed'; the counts are the sizes of
    the two sets. Row order and exact copies do not matter, and all rows without
    a key form one group. Both tables must have the same columns.
    """
    if sorted(before.columns) != sorted(after.columns):
        raise ValueError("the two deliveries have different columns")
    digest = row_digest(before.columns).alias("_digest")
    sides = before.select(key, digest, F.lit(BEFORE).alias("_side")).unionByName(after.select(key, digest, F.lit(AFTER).alias("_side")))
    rows = sides.groupBy(key, "_digest").agg(F.bit_or("_side").alias("_sides"))
    counted = rows.groupBy(key).agg(
        F.count_if(F.col("_sides") != AFTER).alias("rows_before"),
        F.count_if(F.col("_sides") != BEFORE).alias("rows_after"),
        F.count_if(F.col("_sides") != BEFORE | AFTER).alias("_different"),
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return counted.where("_different > 0").select(key, change.alias("change"), "rows_before", "rows_after")


@dataclass(frozen=True)
class StoredCopy:
    """A Parquet copy of a table, each different row once, in ``slots`` folders by key.

    A slot that has lost all its records keeps one row marked as empty, since a
    folder without new rows would keep its old files.
    """

    path: str
    key: str
    slots: int = 256

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.slots)).cast("int")

    def create(self, rows: DataFrame) -> None:
        """Write the first delivery; fails if the folder exists."""
        distinct = rows.dropDuplicates().select("*", F.lit(False).alias("_empty"), self._slot().alias("_slot"))
        distinct.repartition("_slot").write.partitionBy("_slot").parquet(self.path)

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).where("not _empty").drop("_empty", "_slot")

    def follow(self, delivery: DataFrame) -> DataFrame:
        """Bring the copy to the state of ``delivery`` and return its changed keys.

        Slots without changes are not touched. If the job dies while it writes,
        running it again completes the update.
        """
        changes = reliable(changed_keys(self.rows(delivery.sparkSession), delivery, self.key))
        touched = reliable(changes.select(self._slot().alias("_slot")).distinct())
        rows = delivery.withColumn("_slot", self._slot()).join(touched, "_slot", "left_semi").dropDuplicates()
        rows = rows.withColumn("_empty", F.lit(False)).unionByName(
            touched.withColumn("_empty", F.lit(True)), allowMissingColumns=True
        )
        writer = rows.repartition("_slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("_slot").parquet(self.path)
        return changes
