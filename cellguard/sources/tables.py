"""Reading tables: Parquet folders, JDBC tables, and the keyed scan.

Tables are Parquet datasets named ``<root>/<name>.parquet``.  Reads go through
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the
scan; nothing here collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system (local, HDFS, S3...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a glob pattern, in any store that Spark reaches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def try_read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet dataset, or return None when the path does not exist."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def try_read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read a table, or return None when it does not exist."""
    return try_read_parquet(spark, table_path(root, name))


def as_text(c: Column, dtype: str) -> Column:
    """A target value as text: strings unchanged, decimals as plain digits, NULL stays NULL."""
    return c if dtype == "string" else c.cast("string")


def scan_keyed(df: DataFrame, keys: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """Keys (renamed ``pk_<name>``, type kept) and every target as text, in one pass.

    Only the key and target columns are selected, so the Parquet scan reads
    nothing else.  No ordering is imposed: nothing downstream depends on it
    and a sort would cost a shuffle.
    """
    types = dict(df.dtypes)
    missing = [c for c in [*keys, *targets] if c not in types]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(
        *[F.col(k).alias(f"pk_{k}") for k in keys],
        *[as_text(F.col(t), types[t]).alias(t) for t in targets],
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    fetchsize: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table over JDBC, split into key ranges when bounds are given.

    A numeric key with bounds lets Spark issue ``num_partitions`` range
    queries in parallel instead of one cursor over the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetchsize))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None and lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
