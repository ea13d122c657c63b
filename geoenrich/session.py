"""Session helpers: table loading, the shared work folder and materialization.

Intermediate results that must not be recomputed (generated ids, written
tables, stream checkpoints) live under the folder the cluster names in
``spark.checkpoint.dir``. It is read from the session; only a local session
without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "geoenrich", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Checkpoint files of materialized intermediates are removed by Spark
        # once nothing references them, so long sessions do not fill the
        # shared folder.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh temporary folder; a cluster
    session without one is a configuration error, because a machine-local
    folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="geoenrich-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used after non-deterministic steps (generated ids) so that a lost
    executor cannot recompute different values.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Lineage ends there, so a lost executor recomputes nothing before it, and
    later joins may split hot keys, as they have to shuffle the table anew.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Executor-side operators (``mapInPandas``) unpickle functions of this
    package. On a cluster the package is installed on the workers like any
    dependency; a local session gets a zip of it, written under the shared
    folder and added with ``addPyFile``, once per application.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _shipped or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = new_work_dir(spark, "pyfiles")
    local = target[len("file:"):] if target.startswith("file:") else target
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "geoenrich.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
