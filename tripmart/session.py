"""Session helpers: building a session for the command line and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tripmart", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on; cluster settings come from spark-defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only a
    local-mode session without one gets a fresh private folder; a cluster session
    must name a shared folder, since machine-local space is lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tripmart-{purpose}-{uuid.uuid4().hex[:12]}"


def computed_once(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, kept as compressed Parquet under the shared checkpoint folder.

    Cuts the lineage like ``checkpoint`` does, in a fraction of its space.  Later steps read only
    the columns they need, and joins know how small the rows really are.
    """
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def local_path(path: str) -> str | None:
    """The local file-system path of a file: URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):] if not path.startswith("file://") else path[len("file://"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
