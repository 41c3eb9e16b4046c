"""Small file-system helpers over the Hadoop FileSystem the session is configured with.

They work on any URI scheme Spark can write (local, HDFS, object stores) and are used only
for existence checks, names of folders, small text files and removing scratch folders that this
library created itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, p: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, p: str) -> bool:
    path, fs = _path(spark, p)
    return bool(fs.exists(path))


def remove_own(spark: SparkSession, p: str) -> None:
    """Delete a scratch folder that this library created in the same run."""
    path, fs = _path(spark, p)
    if fs.exists(path):
        fs.delete(path, True)


def names_in(spark: SparkSession, root: str, pattern: str = "*") -> list[str]:
    """Names of what lies directly under ``root`` in one call however many there are."""
    path, fs = _path(spark, f"{root}/{pattern}")
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(path)
    if not found:
        return []
    text = jvm.scala.runtime.ScalaRunTime.stringOf(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found))  # Array(path, path)
    return [n.rsplit("/", 1)[-1] for n in text[len("Array(") : -1].split(", ")]


def read_text(spark: SparkSession, p: str) -> str | None:
    """The text of a small file; None if there is none."""
    path, fs = _path(spark, p)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, p: str, text: str) -> None:
    path, fs = _path(spark, p)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, made the context's checkpoint dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/opslake/{name}-{uuid.uuid4().hex[:12]}"
