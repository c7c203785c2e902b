"""Versioned Parquet tables: write a new version, then it becomes current.

A Parquet folder cannot be updated in place, and overwriting the folder that a
plan is still reading destroys it.  Each write therefore goes to a fresh
folder ``<root>/<table>/v-<n>`` with ``n`` one more than any existing
version.  A version is current once its write job has committed, which the
job marks with a ``_SUCCESS`` file; readers take the highest-numbered
committed version.  A failed write leaves no marker, so the previous version
stays current and unchanged, and its folder number is never reused.

Finding the current version lists one folder through the Hadoop file system
API (local disk, HDFS or object stores alike); no Spark job is needed.  Old
versions keep their plaintext until the owner deletes them.  Writers are
assumed not to race on one table, as with a keyed update on a quiet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"
PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _versions(spark: SparkSession, root: str, table: str) -> list[tuple[int, str, bool]]:
    """(number, path, committed) of every version folder, newest first."""
    fs, base = _fs(spark, f"{root.rstrip('/')}/{table}")
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            path = status.getPath().toString()
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            found.append((int(name[len(PREFIX):]), path, bool(fs.exists(marker))))
    return sorted(found, reverse=True)


def current_version_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Folder of the newest committed version, or None when none was written."""
    for _, path, committed in _versions(spark, root, table):
        if committed:
            return path
    return None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    path = current_version_path(spark, root, table)
    return None if path is None else spark.read.parquet(path)


def publish(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as the next version of ``table`` under ``root``; it is current once committed."""
    spark = df.sparkSession
    existing = _versions(spark, root, table)
    number = existing[0][0] + 1 if existing else 1
    path = f"{root.rstrip('/')}/{table}/{PREFIX}{number:09d}"
    df.write.mode("errorifexists").parquet(path)
    fs, folder = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, MARKER)
    if not fs.exists(marker):
        # The committer was told not to mark jobs; the write has committed, so mark it here.
        fs.create(marker).close()
    return path
