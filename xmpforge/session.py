"""Session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "xmpforge", cores: int | str = "*",
                  shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs rely on AQE being on and on ``spark.checkpoint.dir`` naming a
    shared folder, and the streaming jobs want the RocksDB state store.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming dedup keeps every event id; RocksDB holds that state off-heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ship_package(spark)
    return spark


def _shared_base(spark: SparkSession) -> str | None:
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base and base.startswith("file:"):
        base = base[len("file:"):]
    return base or None


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the cluster's shared checkpoint folder.

    Jobs that must materialize intermediate results (a saved plan, a
    snapshot, streaming checkpoints) write them here, never to a
    machine-local temporary folder. The folder comes from
    ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    """
    base = _shared_base(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "intermediate tables")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so that it is computed once."""
    path = shared_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_tables(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write has finished, on any storage that Spark reads."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    files = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().getParent().toString() for found in files.globStatus(marker) or [])


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python in tasks (sidecar parsing, diffs) need the package
    on every executor. ``spark-submit --py-files`` does that on a cluster;
    this helper does the same for a running session, once per context. The
    archive is built in the driver's temporary folder, from where Spark
    itself hands it to the executors.
    """
    sc = spark.sparkContext
    if getattr(sc, "_xmpforge_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.realpath(tempfile.mkdtemp(prefix="xmpforge-pyfiles-"))
    archive = shutil.make_archive(os.path.join(out, "xmpforge"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="xmpforge")
    sc.addPyFile(archive)
    sc._xmpforge_shipped = True
