"""Tables bucketed by key, so that keyed updates move the changes and not the table.

A bucketed table is a folder of Parquet files dealt and sorted by key.  Spark keeps the
number of buckets in its catalog only; here it also travels with the key column, and
a table is entered into the session's catalog when it is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellguard.operators.updates import apply_changes

BUCKETS = "cellguard.buckets"


def _new_name() -> str:
    return f"cellguard_{uuid.uuid4().hex}"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to a new folder, dealt into ``buckets`` by ``key``.

    Rows that are already dealt that way, such as an updated bucketed table, aren't shuffled.
    """
    name = _new_name()
    df = df.withMetadata(key, {**df.schema[key].metadata, BUCKETS: buckets})
    df.write.mode("error").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    # Forgets the name; the files of a table with a path of its own stay.
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_bucketed(spark: SparkSession, path: str, key: str) -> DataFrame:
    """A table that ``write_bucketed`` wrote, with its buckets known to the planner and its columns' metadata."""
    schema = spark.read.parquet(path).schema
    name = _new_name()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    clause = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {schema[key].metadata[BUCKETS]} BUCKETS"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {clause} LOCATION '{path}'")
    df = spark.table(name)
    for f in schema:
        if f.metadata:
            df = df.withMetadata(f.name, f.metadata)
    return df


def updated_rows(table: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """A bucketed table with a change set applied; only the changes are shuffled."""
    # Dealt like the table; with another number of partitions Spark might rather shuffle the table.
    dealt = changes.repartition(table.schema[key].metadata[BUCKETS], key)
    updated = apply_changes(table, dealt, [key], columns)
    for f in table.schema:
        updated = updated.withMetadata(f.name, f.metadata)
    return updated


def update_bucketed(spark: SparkSession, path: str, out: str, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Apply a change set (one row a key, NULL leaves a cell alone) and write the result to ``out``, bucketed alike.

    Only ``changes`` is shuffled, however large the table is.  Returns the table written.
    """
    table = read_bucketed(spark, path, key)
    write_bucketed(updated_rows(table, changes, key, columns), out, key, table.schema[key].metadata[BUCKETS])
    return read_bucketed(spark, out, key)
