"""Readable copies of protected values in columns that nobody registered for protection."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.functions.cells import MOCK_PREFIX, is_eligible, trimmed
from cellguard.operators.control import parse_columns


def registered_columns(config: DataFrame) -> set[tuple[str, str]]:
    """(table, column) of everything the control table lists, whatever its status."""
    listed = config.select("target_table_name", F.explode(parse_columns(F.col("target_column_name"))).alias("c"))
    return {tuple(r) for r in listed.collect()}


def column_values(table: DataFrame, name: str, registered: Collection[tuple[str, str]]) -> DataFrame:
    """Each distinct value of a table's text columns once per column: value, the column, and its cells.

    A registered column's value is its text without mock prefixes.  Of the others only
    readable cells count; ``cells`` is NULL for registered columns.
    """
    cells = []
    for c, kind in table.dtypes:
        if kind == "string":
            known = (name, c) in registered
            value = F.replace(F.col(c), F.lit(MOCK_PREFIX), F.lit("")) if known else F.when(is_eligible(c), F.col(c))
            cells.append(F.struct(F.lit(c).alias("column_name"), F.lit(known).alias("registered"), trimmed(value).alias("value")))
    if not cells:
        return table.sparkSession.createDataFrame([], "value string, table_name string, column_name string, registered boolean, cells bigint")
    # Counted before anything meets: a value in a third of all rows is one row for each column from here on.
    counted = table.select(F.inline(F.array(*cells))).where(F.col("value").rlike(r"[\p{L}\p{Nd}]"))
    counted = counted.groupBy("value", "column_name", "registered").agg(F.count("*").alias("cells"))
    return counted.select("value", F.lit(name).alias("table_name"), "column_name", "registered", "cells")


def unregistered_copies(tables: Mapping[str, DataFrame], config: DataFrame) -> DataFrame:
    """Which unregistered columns repeat values of which registered ones in readable form, and in how many cells.

    Every table is read once.  Values meet with the columns that hold them, so a value's
    group is never larger than the number of columns.  Texts are compared without outer
    white space; case and Unicode form matter.  Text without a letter or digit never counts.
    """
    registered = registered_columns(config)
    values = None
    for name, table in tables.items():
        found = column_values(table, name, registered)
        values = found if values is None else values.unionByName(found)
    place = F.struct("table_name", "column_name", "cells")
    holders = values.groupBy("value").agg(
        F.collect_list(F.when(F.col("registered"), place)).alias("known"), F.collect_list(F.when(~F.col("registered"), place)).alias("others")
    )
    pairs = holders.select(F.explode("known").alias("k"), "others").select("k", F.explode("others").alias("o"))
    return pairs.groupBy(
        F.col("k.table_name").alias("registered_table"),
        F.col("k.column_name").alias("registered_column"),
        F.col("o.table_name").alias("table_name"),
        F.col("o.column_name").alias("column_name"),
    ).agg(F.sum("o.cells").alias("cells"))
