"""Session-level helpers: where iterative jobs cut their lineage.

Iterative graph algorithms run one Spark job per round. Their plans grow with
every round, so the state is persisted each round and written reliably to the
cluster's checkpoint folder every few rounds. That keeps plans short and lets
a job survive the loss of any executor: cached blocks that disappear are
recomputed from the last reliable checkpoint.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, configuring it if needed.

    The folder named by ``spark.checkpoint.dir`` (shared storage on a cluster)
    is used when the context has none yet. Only a local-mode session without
    any setting gets a fresh private folder; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="graphloom-checkpoint-"))
    else:
        raise RuntimeError(
            "Iterative operators need spark.checkpoint.dir set to a folder on "
            "storage shared by all executors."
        )
    return sc.getCheckpointDir()


class RoundKeeper:
    """Materializes the state of an iterative algorithm once per round.

    Every ``checkpoint_every`` rounds the state is checkpointed to the
    reliable folder, which truncates both the lineage and the logical plan;
    in between it is persisted (memory, spilling to disk). Loops whose round
    reads the previous state more than once must checkpoint every round:
    otherwise the logical plan, which persisting does not shorten, grows
    geometrically and planning dominates the run. Only loops that read the
    previous state once (PageRank deltas) use a longer interval.
    """

    def __init__(self, spark: SparkSession, checkpoint_every: int = 1):
        checkpoint_dir(spark)
        self.every = max(1, checkpoint_every)
        self.rounds = 0
        self._held: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist (or checkpoint) ``df`` and return the frame to use next round.

        Persisting also truncates the plan: later rounds read the cached
        relation instead of re-planning every earlier round. Earlier rounds
        stay cached until :meth:`release_older` is called, which the caller
        does once nothing will read them again.
        """
        self.rounds += 1
        if self.rounds % self.every == 0:
            kept = df.checkpoint(eager=True)
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(kept)
        return kept

    def release_older(self) -> None:
        """Unpersist every kept frame except the newest one."""
        while len(self._held) > 1:
            self._held.pop(0).unpersist(blocking=False)

    def release_all(self) -> None:
        for df in self._held:
            df.unpersist(blocking=False)
        self._held.clear()


def reliable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's reliable folder and return the copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable folder and return what was written.

    A checkpoint keeps the size that Spark estimated for its plan. Where a loop
    joins its state with itself, these estimates are multiplied in every round,
    until working with the numbers takes longer than the joins. A table that is
    read back has its true size.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/round-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
