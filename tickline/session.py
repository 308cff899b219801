"""Session-level settings the operators rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and state, as the cluster names it.

    A folder that the application gave its ``SparkContext`` counts first, then
    ``spark.checkpoint.dir``.  Only a local run without either takes a fresh
    folder of its own; on a cluster other machines couldn't read that.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if root:
        return os.path.dirname(root)  # Spark appends a folder for each application
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not context.master.partition("[")[0] == "local":
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="tickline-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    context.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df):
    """Compute ``df`` once and cut its lineage (a reliable checkpoint in the
    shared checkpoint folder).

    Used where one computed frame feeds several branches of a plan: the
    branches prune different columns, so Spark could not reuse their
    shuffles and would recompute the upstream work once per branch.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
