"""Session helpers: building a session for command-line runs and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for zoneless timestamps, adaptive execution for
# runtime re-planning (partition coalescing, skew splits, size-checked broadcast joins).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state (pending fragments, running totals, de-duplication keys) lives in RocksDB on
    # local disk, checkpointed incrementally, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app: str = "weave", conf: dict | None = None) -> SparkSession:
    """Return a session with the defaults above; ``master`` is only needed outside a cluster launcher."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a fresh folder of its own, which is then registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        # setCheckpointDir adds a unique child folder; jobs share its parent.
        return os.path.dirname(existing.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="weave-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job`` inside the work folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers (once per session).

    Jobs with Pandas functions pickle references to package functions; workers must import them.
    When the package is not installed on the cluster, it is zipped into the work folder and added
    with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_weave_shipped", False):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{work_dir(spark)}/pyfiles/{uuid.uuid4().hex}"
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        # A remote work folder: build the archive locally, then add it from there.
        local = tempfile.mkdtemp(prefix="weave-pkg-")
    archive = shutil.make_archive(os.path.join(local, "weave"), "zip", os.path.dirname(package_dir), "weave")
    sc.addPyFile(archive)
    sc._weave_shipped = True
