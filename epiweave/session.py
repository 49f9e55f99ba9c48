"""Where jobs keep lineage cuts and stored results.

Jobs never pick a machine-local folder: iterative jobs cut lineage with ``checkpoint()``
into the directory named by ``spark.checkpoint.dir``, and stored results (graph tables,
caches, streaming sinks) go below ``epiweave.store.dir`` or, when that is unset, below a
``epiweave-store`` folder inside the checkpoint directory.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory of the cluster (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if path:
        if current.isEmpty():
            spark.sparkContext.setCheckpointDir(path)
        return path
    if not current.isEmpty():
        # setCheckpointDir appends a per-application folder; its parent is the shared root.
        return posixpath.dirname(current.get())
    raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared folder")


def store_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for stored results, below ``epiweave.store.dir`` or the checkpoint dir."""
    root = spark.conf.get("epiweave.store.dir", None)
    if not root:
        root = posixpath.join(checkpoint_dir(spark), "epiweave-store")
    return posixpath.join(root, *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint directory and cut its lineage.

    Used by loops (graph traversals) so that plans stay small and a lost executor only
    recomputes the last step.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
