"""Streaming ingest of call records and running in/out degree counts.

Call records can be re-delivered (identical rows under the same
``call_id``) and can arrive days after the call started. Deduplication is
keyed on ``call_id`` alone and is not bounded by a watermark, so a late
record is never dropped and a late copy is never counted twice; its state
lives in the checkpoint (use the RocksDB state store provider for large
key counts).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from graphloom.operators import bursts
from graphloom.sources.tables import SCHEMAS


def _call_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["calls"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def ingest_calls(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each call record once (by ``call_id``) to the Parquet edge table.

    The file sink commits each micro-batch in its own log, so a restart from
    ``checkpoint_path`` neither loses nor repeats rows. With ``available_now``
    the query processes what has arrived and stops.
    """
    deduped = _call_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["call_id"])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def degree_count_updates(spark: SparkSession, source_dir: str, subscribers: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running ``id, inDegree, outDegree`` per subscriber over the call stream.

    Records whose callee is missing or whose ends are not subscribers are
    skipped; each ``call_id`` counts once. The aggregation combines partially
    before its shuffle, so a bulk caller adds one row per task per batch.
    """
    ids = subscribers.select("id")
    calls = _call_stream(spark, source_dir, max_files_per_trigger)
    edges = (
        calls.where(F.col("dst").isNotNull())
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .dropDuplicates(["call_id"])
    )
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("end")
    )
    return ends.groupBy(F.col("end.id").alias("id")).agg(
        F.sum("end.i").cast("bigint").alias("inDegree"), F.sum("end.o").cast("bigint").alias("outDegree")
    )


def track_degree_counts(
    spark: SparkSession,
    source_dir: str,
    subscribers: DataFrame,
    updates_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    snapshot_every: int = 100,
) -> StreamingQuery:
    """Keep running degree counts; every micro-batch writes the rows it changed.

    Batch ``n`` overwrites ``updates_path/changes/batch=n``, so replaying a batch
    after a restart replaces its own output instead of adding to it. Every
    ``snapshot_every`` batches (a number that must stay the same over restarts)
    the counts of all subscribers go to ``updates_path/snapshots``, so that
    :func:`current_degree_counts` never reads more than that many batches.
    """
    updates = degree_count_updates(spark, source_dir, subscribers, max_files_per_trigger)
    return _keep_changes(updates, updates_path, checkpoint_path, _latest, snapshot_every, available_now)


def _keep_changes(
    updates: DataFrame,
    updates_path: str,
    checkpoint_path: str,
    latest: Callable[[DataFrame], DataFrame],
    snapshot_every: int,
    available_now: bool,
) -> StreamingQuery:
    """Write the changed rows of every batch, and regularly the ``latest`` row of each key."""
    return _each_batch(
        updates.writeStream.outputMode("update"),
        lambda batch, batch_id: _store(batch, batch_id, updates_path.rstrip("/"), latest, snapshot_every),
        checkpoint_path,
        available_now,
    )


def _each_batch(
    writer: DataStreamWriter, write_batch: Callable[[DataFrame, int], None], checkpoint_path: str, available_now: bool
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _store(
    rows: DataFrame, batch_id: int, root: str, latest: Callable[[DataFrame], DataFrame], snapshot_every: int
) -> None:
    """Write the ``rows`` of a batch, and a snapshot of all batches so far if one is due."""
    rows.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
    if batch_id % snapshot_every == 0:
        since = _stored(rows.sparkSession, root, max(0, batch_id - snapshot_every), batch_id, bool(batch_id))
        latest(since).write.mode("overwrite").parquet(f"{root}/snapshots/batch={batch_id}")


def _stored(spark: SparkSession, root: str, first: int, last: int, snapshot: bool = True) -> DataFrame:
    """Rows of the batches ``first`` to ``last``, the first one from its snapshot if there is one."""
    changes = [f"{root}/changes/batch={n}" for n in range(first + snapshot, last + 1)]
    parts = [spark.read.option("basePath", f"{root}/changes").parquet(*changes)] if changes else []
    if snapshot:
        parts.append(spark.read.option("basePath", f"{root}/snapshots").parquet(f"{root}/snapshots/batch={first}"))
    return reduce(DataFrame.unionByName, parts)


def _latest(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("id").agg(F.max_by(F.struct("inDegree", "outDegree"), F.col("batch")).alias("c"))
    return latest.select("id", "c.inDegree", "c.outDegree")


def current_degree_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """The latest ``id, inDegree, outDegree`` per subscriber: the newest snapshot and the changes since."""
    return _current(spark, updates_path, _latest)


def _current(spark: SparkSession, updates_path: str, latest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    root = updates_path.rstrip("/")
    snapshots = spark.read.parquet(f"{root}/snapshots")
    newest = snapshots.agg(F.max("batch")).first()[0]
    changes = spark.read.parquet(f"{root}/changes")
    if newest is None:  # there was nothing to keep when the last snapshot was written
        return latest(changes)
    return latest(changes.where(F.col("batch") > newest).unionByName(snapshots.where(F.col("batch") == newest)))


def watch_bursts(
    spark: SparkSession,
    source_dir: str,
    subscribers: DataFrame,
    alerts_path: str,
    checkpoint_path: str,
    least: int = 5,
    span_minutes: int = 30,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    snapshot_every: int = 100,
) -> StreamingQuery:
    """Watch the call stream for subscribers who make ``least`` calls within ``span_minutes``.

    Every micro-batch writes the periods whose calls it changed, so an alert is up
    as soon as its calls are in, and a late call corrects it. Calls may arrive days
    late, so all that have come are kept, as files under ``alerts_path/calls``; a
    batch reads back those from around the times of its own calls. Copies of a call
    change nothing. Read the alerts with :func:`current_bursts`.
    """
    span = span_minutes * 60_000_000
    root = alerts_path.rstrip("/")
    calls = _call_stream(spark, source_dir, max_files_per_trigger)
    known = calls.join(subscribers.select(F.col("id").alias("src")), "src", "left_semi")
    events = known.select(F.col("src").alias("id"), F.col("call_id").alias("key"), F.unix_micros("started_at").alias("at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _store(batch, batch_id, f"{root}/calls", _different_calls, snapshot_every)
        came = session.read.schema(batch.schema).parquet(f"{root}/calls/changes/batch={batch_id}")
        first, last = came.agg(F.min("at"), F.max("at")).first()
        around = (bursts.SPANS + 2) * span  # a period and the span on either side of it
        so_far = _stored(session, f"{root}/calls", batch_id - batch_id % snapshot_every, batch_id).drop("batch")
        near = so_far.where(F.col("at").between((first or 0) - around, (last or 0) + around)).distinct()
        changed = bursts.in_periods(came, span).select("id", "period").distinct()
        crowd = bursts.in_periods(near, span).join(changed, ["id", "period"], "left_semi")
        found = bursts.pieces(crowd, least, span).groupBy("id", "period")
        alerts = found.agg(F.collect_list(F.struct("started_at", "ended_at", "reach", "calls")).alias("pieces"))
        _store(alerts, batch_id, root, _latest_pieces, snapshot_every)

    return _each_batch(events.writeStream, write_batch, checkpoint_path, available_now)


def _different_calls(rows: DataFrame) -> DataFrame:
    """Each call once, in order of time, so that a reader of a few days can skip most files."""
    return rows.select("id", "key", "at").distinct().sort("at")


def _latest_pieces(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "period").agg(F.max_by("pieces", "batch").alias("pieces"))


def current_bursts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """``id, started_at, ended_at, calls`` of every burst in the calls that have arrived so far."""
    parts = _current(spark, alerts_path, _latest_pieces).select("id", F.inline("pieces"))
    times = [F.timestamp_micros(c).alias(c) for c in ("started_at", "ended_at")]
    return bursts.joined(parts, "id").select("id", *times, "calls")
