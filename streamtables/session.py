"""Session settings and the shared work folder of a job.

Jobs write their tables, side outputs and streaming checkpoints below the
folder the cluster names in ``spark.checkpoint.dir``; on a cluster that is a
shared file system, so a lost executor or a restarted driver finds every file
again. Only a local session without that setting gets a fresh folder of its
own, the way a test would set one.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


_shipped_lock = threading.Lock()
_shipped: set[int] = set()


def _package_archive() -> str:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="streamtables-py-"), "streamtables.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    return archive


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Arrow UDFs, state functions and ``foreachBatch`` functions refer to
    functions of this package by module name; workers on other machines (or
    started outside the package's folder) can import them only when the
    package is shipped. The package is zipped once per session and added
    with ``addPyFile``, which distributes it to every executor; the archive
    also goes on the ``PYTHONPATH`` Spark gives the Python processes it
    starts next to the driver (state-processor and batch-function runners),
    which do not read ``addPyFile`` archives. A Spark Connect session gets it
    as a Python artifact instead.
    """
    with _shipped_lock:
        try:
            context = spark.sparkContext
            key = id(context._jsc)
        except Exception:
            context, key = None, id(spark)
        if key in _shipped:
            return
        archive = _package_archive()
        if context is None:
            try:
                spark.addArtifacts(archive, pyfile=True)
            except Exception:
                return
        else:
            context.addPyFile(archive)
            existing = context.environment.get("PYTHONPATH")
            context.environment["PYTHONPATH"] = archive + (os.pathsep + existing if existing else "")
        _shipped.add(key)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints."""
    ship_package(spark)
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) that every executor and the driver can reach"
        )
    root = tempfile.mkdtemp(prefix="streamtables-")
    spark.conf.set("spark.checkpoint.dir", root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, below the shared work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to disk and is required by
    named state (``transformWithStateInPandas``)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != _ROCKSDB:
        spark.conf.set(key, _ROCKSDB)
