"""Session helpers: shipping this package to Python workers and finding the
shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def active_session() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active SparkSession")
    return spark


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``quire`` importable in the session's Python workers.

    Zips the installed package once per SparkContext and adds it with
    ``addPyFile``; Spark copies it to every executor.  A no-op when the
    package is already shipped.
    """
    spark = spark or active_session()
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="quire-pyfiles-")
    archive = os.path.join(out_dir, "quire.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg_dir):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write lineage-cutting checkpoints and intermediate tables there, so
    that a lost executor never forces the PDF parse to run again.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if not d and sc.master.startswith("local"):
            # a single-machine session: its local disk is shared by every task
            d = tempfile.mkdtemp(prefix="quire-checkpoints-")
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return d


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique location under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def recommended_conf(cores: int) -> dict:
    """Session settings suited to profiling many small files.

    * pack many small files into one scan task instead of one task each;
    * cap the bytes of one Arrow batch, so a batch of large PDFs cannot
      exhaust a Python worker;
    * list the many file paths of a stream's micro-batch with a bounded
      number of listing tasks.

    For streams that will take hundreds of millions of files, also choose
    ``RocksDBStateStoreProvider`` as state store before the first run, so the
    one-key-per-path de-duplication state lives on local disk rather than
    the executor heap (the provider cannot be changed for an existing
    checkpoint).
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.openCostInBytes": str(64 << 10),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(max(1, int(cores))),
    }


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared checkpoint
    folder and return that table.

    Cuts the lineage like a reliable checkpoint, but runs the plan exactly
    once (a reliable ``checkpoint()`` of an unpersisted plan computes it a
    second time to write it), which matters when the plan parses PDFs or
    writes files.  A lost executor afterwards costs a re-read, never a
    re-parse.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
