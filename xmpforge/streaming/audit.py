"""Jobs over the catalog's change log (``asset_audit``) read as a stream.

The log is append-only, may deliver a row twice (same ``id``) and may
deliver rows late. Streaming jobs here drop copies by ``id`` with state, then
keep aggregates per key in the state store, in update mode. Each
micro-batch's updated rows are appended to a changelog table under the
job's folder, keyed by batch id; a reader takes the newest row per key.

Restarting with the same folder resumes from the checkpoint: processed
files are not read again, and a batch replayed after a crash finds its
committed output and writes nothing, so no event is lost or counted twice.
For large logs, run with the RocksDB state store provider.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmpforge.functions import paths
from xmpforge.operators.selection import select_assets
from xmpforge.session import finished_tables
from xmpforge.sources.catalog import ASSET_AUDIT

MICROS_PER_DAY = 86_400_000_000


def audit_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The audit log at ``path`` as a streaming DataFrame with a fixed schema.

    ``path`` is normally a folder new log files are added to; a single file
    is read by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(ASSET_AUDIT)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        reader = reader.option("pathGlobFilter", place.getName())
        path = place.getParent().toString()
    return reader.parquet(path)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))
                                  / F.lit(MICROS_PER_DAY)).cast("int"))


def _batch_sink(out_dir: str):
    """foreachBatch writer: one committed folder per batch id, written at most once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch_dir = os.path.join(out_dir, f"batch={batch_id}")
        if not finished_tables(batch.sparkSession, f"{batch_dir}/*"):
            batch.write.parquet(os.path.join(batch_dir, f"attempt={uuid.uuid4().hex[:12]}"))
    return write


def _run_update_stream(agg: DataFrame, job_dir: str) -> str:
    """Run an update-mode aggregation to completion over the data available now."""
    changes = os.path.join(job_dir, "changes")
    query = (agg.writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(job_dir, "checkpoint"))
             .foreachBatch(_batch_sink(changes))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return changes


def _committed_changes(spark: SparkSession, changes: str, schema: str) -> DataFrame:
    """Rows of every committed batch attempt, with their batch id."""
    committed = {os.path.dirname(attempt): attempt for attempt in finished_tables(spark, f"{changes}/*/*")}
    if not committed:
        return spark.createDataFrame([], schema + ", batch int")
    return (spark.read.schema(schema).parquet(*committed.values())
            .withColumn("batch", F.regexp_extract(F.col("_metadata.file_path"),
                                                   r"batch=([0-9]+)", 1).cast("int")))


def latest_asset_state(spark: SparkSession, audit_path: str, job_dir: str) -> DataFrame:
    """``(assetId, action, createdAt, events)``: each asset's latest change.

    The latest change has the greatest ``createdAt``, ties broken by the
    greatest ``id``; ``events`` counts distinct ids. Arrival order and
    lateness do not matter: both are order-free aggregates over
    de-duplicated events.
    """
    events = audit_stream(spark, audit_path).dropDuplicates(["id"])
    agg = events.groupBy("assetId").agg(
        F.max(F.struct("createdAt", "id", "action")).alias("latest"),
        F.count(F.lit(1)).alias("events"))
    flat = agg.select("assetId", F.col("latest.action").alias("action"),
                      F.col("latest.createdAt").alias("createdAt"), "events")
    changes = _run_update_stream(flat, job_dir)
    rows = _committed_changes(spark, changes,
                              "assetId string, action string, createdAt timestamp, events bigint")
    newest = rows.groupBy("assetId").agg(
        F.max_by(F.struct("action", "createdAt", "events"), "batch").alias("s"))
    return newest.select("assetId", "s.action", "s.createdAt", "s.events")


def events_per_day(spark: SparkSession, audit_path: str, job_dir: str) -> DataFrame:
    """``(day, action, events)``: distinct events per UTC day of occurrence and action.

    A late event updates the count of the day it happened in, however late
    it arrives (the per-day counts stay in state, a few rows per day).
    """
    events = audit_stream(spark, audit_path).dropDuplicates(["id"])
    agg = (events.groupBy(utc_day(F.col("createdAt")).alias("day"), "action")
           .agg(F.count(F.lit(1)).alias("events")))
    changes = _run_update_stream(agg, job_dir)
    rows = _committed_changes(spark, changes, "day date, action string, events bigint")
    newest = rows.groupBy("day", "action").agg(F.max_by("events", "batch").alias("events"))
    return newest.select("day", "action", "events")


def reexport_queue(latest: DataFrame, asset: DataFrame, since) -> DataFrame:
    """``(id, SourceFile, changedAt)``: live assets created or updated since ``since``.

    ``latest`` is the per-asset latest state; assets whose latest change is
    a DELETE, or that are gone from the catalog, are left out.
    """
    recent = (latest.filter(F.col("action").isin("CREATE", "UPDATE")
                            & (F.col("createdAt") >= F.lit(since).cast("timestamp")))
              .select(F.col("assetId").alias("id"), F.col("createdAt").alias("changedAt")))
    live = select_assets(asset).select(
        "id", paths.sidecar_path(F.col("sidecarPath"), F.col("originalPath")).alias("SourceFile"))
    return live.join(recent, "id", "inner").select("id", "SourceFile", "changedAt")


def changed_assets(asset: DataFrame, audit: DataFrame, since) -> DataFrame:
    """The assets that the log says were created or updated at or after ``since``, each once."""
    changes = audit.filter(F.col("action").isin("CREATE", "UPDATE") & (F.col("createdAt") >= F.lit(since).cast("timestamp")))
    return asset.join(changes.select(F.col("assetId").alias("id")), "id", "left_semi")


def late_audit_events(audit: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """``(id, assetId, createdAt, loggedAt, delay_seconds)`` for events logged late.

    Copies of an event (same id) are reported once.
    """
    micros = F.unix_micros("loggedAt") - F.unix_micros("createdAt")
    delay = (micros / F.lit(1_000_000)).cast("long")
    return (audit.dropDuplicates(["id"])
            .filter(micros > F.lit(threshold_seconds * 1_000_000))
            .select("id", "assetId", "createdAt", "loggedAt", delay.alias("delay_seconds")))


# --- reference SQL (DuckDB dialect) over the whole log, used to test the jobs above -------

LATE_AUDIT_EVENTS_SQL = """
SELECT DISTINCT id, assetId, createdAt, loggedAt,
       CAST(trunc((epoch_us(loggedAt) - epoch_us(createdAt)) / 1000000) AS BIGINT) AS delay_seconds
FROM asset_audit WHERE epoch_us(loggedAt) - epoch_us(createdAt) > 3600000000
"""

STREAM_LATEST_ASSET_STATE_SQL = """
WITH ev AS (SELECT DISTINCT id, assetId, action, createdAt FROM asset_audit),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY assetId ORDER BY createdAt DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY assetId) AS events
  FROM ev)
SELECT assetId, action, createdAt, events FROM ranked WHERE rn = 1
"""

AUDIT_EVENTS_PER_DAY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(createdAt) / 86400000000) AS INTEGER) AS day,
       action, count(DISTINCT id) AS events
FROM asset_audit GROUP BY 1, 2
"""

STREAM_REEXPORT_QUEUE_SQL = ("WITH latest AS (" + STREAM_LATEST_ASSET_STATE_SQL + """)
SELECT a.id, coalesce(a.sidecarPath, a.originalPath || '.xmp') AS SourceFile,
       l.createdAt AS changedAt
FROM latest l JOIN asset a ON a.id = l.assetId
WHERE l.action IN ('CREATE', 'UPDATE') AND l.createdAt >= TIMESTAMPTZ '2026-10-01 00:00:00+00'
  AND a.deletedAt IS NULL AND a.originalPath NOT IN ('', '*')
""")
