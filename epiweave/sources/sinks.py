"""Sinks: tables, result caches and sorted text exports."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; a rerun with ``overwrite`` replaces, never duplicates."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def input_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Every file below the given paths with its size and time of change, in order."""
    found = []
    for path in paths:
        fs, root = hadoop_path(spark, path)
        files = fs.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame], inputs: list[str]) -> DataFrame:
    """Return the result stored below ``path`` for the present state of its inputs, else build it.

    Each result lies in a folder named after a digest of the list of input files, with their
    sizes and times, and the list is stored beside it. So new or changed files under the same path lead
    to a new result. A result counts as complete by its ``_SUCCESS`` marker, which the Parquet
    committer writes last: one half-written by an interrupted job is rebuilt, not trusted.
    """
    files = input_files(spark, inputs)
    folder = posixpath.join(path, hashlib.sha256("\n".join(files).encode()).hexdigest()[:16])
    if not path_exists(spark, posixpath.join(folder, "result", "_SUCCESS")):
        write_table(spark.createDataFrame([(f,) for f in files], "file string"), posixpath.join(folder, "inputs"))
        write_table(build(), posixpath.join(folder, "result"))
    return spark.read.parquet(posixpath.join(folder, "result"))


def write_sorted_text(df: DataFrame, column: str, path: str, one_file: bool = True) -> None:
    """The distinct values of ``column`` as sorted text, in one file or in several that follow one another.

    A global sort range-partitions the values; ``coalesce(1)`` after it keeps the order, but a
    single task then sorts and writes everything, which suits small exports only.
    """
    values = df.select(F.col(column).cast("string").alias("value")).distinct().orderBy("value")
    (values.coalesce(1) if one_file else values).write.mode("overwrite").text(path)
