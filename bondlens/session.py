"""Session construction and shared working folders.

Jobs never pick a machine-local folder for intermediate data: they use the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session without
that setting (a laptop or a unit test) creates one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting. The inspection's per-piece
# windows reuse the partitioning of the join before them; allowing adaptive
# execution to split a skewed join partition anyway (and shuffle again for
# the windows) keeps one hot machine-and-index key from holding up a task.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "bondlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a cluster gets an error; a local session gets a private
    folder, registered so that later calls and ``DataFrame.checkpoint`` use it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # The context appends a per-application subfolder; use its parent
        # when the configured folder is known.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        return configured or root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="bondlens-ckpt-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/bondlens/{name}-{uuid.uuid4().hex}"
