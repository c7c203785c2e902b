"""The control table and the key catalog.

The control table (``migration_config``) names each table to protect, its
comma-separated target columns, a status and a priority.  A NULL status or
exactly ``ACTIVE`` means "process"; ``COMPLETE`` means done; anything else
(``INACTIVE``, ``active``, `` ACTIVE``) is left out.  The catalog tables
``table_constraints`` and ``key_column_usage`` give each table's primary key.

The control table holds one row per table, so its size is bounded by the
catalog, not by the data; ordering it in one partition is cheap.  Status
changes return a new version of the table instead of updating it in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONFIG_COLUMNS = ("target_table_name", "target_column_name", "status", "priority")
ACTIVE = "ACTIVE"
COMPLETE = "COMPLETE"
INACTIVE = "INACTIVE"
# Characters Java's trim() removes: everything up to U+0020.
_EDGE_BLANKS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def is_active(status: Column) -> Column:
    """NULL or exactly 'ACTIVE' (case and spaces matter)."""
    return status.isNull() | (status == F.lit(ACTIVE))


def run_order_window() -> Window:
    return Window.orderBy(F.col("priority").asc_nulls_last(), F.col("target_table_name").asc())


def active_configs(config: DataFrame) -> DataFrame:
    """Control rows a run will process, with ``run_order`` (1-based) by priority, NULL last, then name."""
    active = config.where(is_active(F.col("status")))
    return active.select(*CONFIG_COLUMNS, F.row_number().over(run_order_window()).cast("int").alias("run_order"))


def config_lookup(config: DataFrame, table_name: str) -> DataFrame:
    """The control row whose name equals ``table_name`` exactly, whatever its status."""
    return config.where(F.col("target_table_name") == F.lit(table_name)).select(*CONFIG_COLUMNS).limit(1)


def parse_columns(text: Column) -> Column:
    """Split column text on ',', trim chars up to U+0020, drop empties and repeats (first seen wins)."""
    items = F.transform(F.split(text, ","), lambda x: F.regexp_replace(x, _EDGE_BLANKS, ""))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def target_columns(config: DataFrame) -> DataFrame:
    """Active control rows with their clean, ordered column lists."""
    active = config.where(is_active(F.col("status")))
    return active.select("target_table_name", parse_columns(F.col("target_column_name")).alias("columns"))


def primary_keys(table_constraints: DataFrame, key_column_usage: DataFrame, schema: str = "public") -> DataFrame:
    """Each table's primary-key columns in ordinal order.

    Schema, table and constraint name must all match between the two catalog
    tables, so a same-named table or constraint in another schema is ignored.
    """
    pk = table_constraints.where(
        (F.col("constraint_type") == F.lit("PRIMARY KEY")) & (F.col("table_schema") == F.lit(schema))
    ).select("table_schema", "table_name", "constraint_name")
    cols = key_column_usage.select("table_schema", "table_name", "constraint_name", "column_name", "ordinal_position")
    joined = pk.join(cols, ["table_schema", "table_name", "constraint_name"], "inner")
    ordered = F.sort_array(F.collect_set(F.struct("ordinal_position", "column_name")))
    return joined.groupBy("table_name").agg(
        F.transform(ordered, lambda s: s["column_name"]).alias("key_columns")
    )


def work_list(
    config: DataFrame, table_constraints: DataFrame, key_column_usage: DataFrame, schema: str = "public"
) -> DataFrame:
    """The ordered plan of a run: run_order, table_name, columns, key_columns (empty when none)."""
    active = active_configs(config).select(
        "run_order",
        F.col("target_table_name").alias("table_name"),
        parse_columns(F.col("target_column_name")).alias("columns"),
    )
    keys = primary_keys(table_constraints, key_column_usage, schema)
    return active.join(keys, "table_name", "left").select(
        "run_order",
        "table_name",
        "columns",
        F.coalesce(F.col("key_columns"), F.array().cast("array<string>")).alias("key_columns"),
    )


def validate_configs(
    config: DataFrame,
    table_columns: DataFrame,
    table_constraints: DataFrame,
    key_column_usage: DataFrame,
    schema: str = "public",
) -> DataFrame:
    """The first problem that would make each control row's table fail, or NULL.

    ``table_columns`` has one row per existing table: ``table_name`` and its
    ``column_names``.  Checks in order: missing_table, no_columns,
    unknown_column (case-insensitive), no_key, key_as_target.
    """
    keys = primary_keys(table_constraints, key_column_usage, schema)
    rows = config.select(
        "target_table_name", "status", parse_columns(F.col("target_column_name")).alias("columns")
    )
    known = table_columns.select(
        F.col("table_name").alias("target_table_name"),
        F.transform("column_names", lambda c: F.lower(c)).alias("known"),
    )
    keyed = keys.select(
        F.col("table_name").alias("target_table_name"),
        F.transform("key_columns", lambda c: F.lower(c)).alias("keys"),
    )
    lowered = F.transform("columns", lambda c: F.lower(c))
    unknown = F.exists(lowered, lambda c: ~F.array_contains(F.col("known"), c))
    key_target = F.exists(lowered, lambda c: F.array_contains(F.col("keys"), c))
    problem = (
        F.when(F.col("known").isNull(), F.lit("missing_table"))
        .when(F.size("columns") == 0, F.lit("no_columns"))
        .when(unknown, F.lit("unknown_column"))
        .when(F.col("keys").isNull() | (F.size("keys") == 0), F.lit("no_key"))
        .when(key_target, F.lit("key_as_target"))
    )
    return (
        rows.join(known, "target_table_name", "left")
        .join(keyed, "target_table_name", "left")
        .select("target_table_name", "status", problem.alias("problem"))
    )


def set_status(config: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mark tables whose outcome succeeded as COMPLETE; every other row keeps its values.

    ``outcomes`` has ``table_name`` and ``succeeded``.  Outcomes naming no
    control row add nothing (see ``unmatched_outcomes``).
    """
    done = outcomes.where(F.col("succeeded")).select(F.col("table_name").alias("target_table_name")).distinct()
    flagged = config.join(done.withColumn("_done", F.lit(True)), "target_table_name", "left")
    return flagged.select(
        "target_table_name",
        "target_column_name",
        F.when(F.col("_done"), F.lit(COMPLETE)).otherwise(F.col("status")).alias("status"),
        "priority",
    )


def unmatched_outcomes(config: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcomes that name no control row (reported, never inserted)."""
    names = config.select(F.col("target_table_name").alias("table_name"))
    return outcomes.join(names, "table_name", "left_anti")


def deactivate_table(config: DataFrame, table_name: str) -> DataFrame:
    """Set the named row's status to INACTIVE; other rows are unchanged."""
    hit = F.col("target_table_name") == F.lit(table_name)
    return config.select(
        "target_table_name",
        "target_column_name",
        F.when(hit, F.lit(INACTIVE)).otherwise(F.col("status")).alias("status"),
        "priority",
    )


def reactivate_complete_tables(config: DataFrame, table_name: str | None = None) -> DataFrame:
    """Turn status COMPLETE back into ACTIVE, for all rows or only the named one."""
    hit = F.col("status") == F.lit(COMPLETE)
    if table_name is not None:
        hit = hit & (F.col("target_table_name") == F.lit(table_name))
    return config.select(
        "target_table_name",
        "target_column_name",
        F.when(F.coalesce(hit, F.lit(False)), F.lit(ACTIVE)).otherwise(F.col("status")).alias("status"),
        "priority",
    )


def register_targets(config: DataFrame, new_rows: DataFrame, order_column: str = "seq") -> DataFrame:
    """Add control rows for new tables; rows for names already present are ignored.

    Among new rows with the same name the one with the smallest
    ``order_column`` wins.  NULL status becomes ACTIVE and NULL priority 0.
    """
    first = new_rows.groupBy("target_table_name").agg(
        F.min_by(F.struct("target_column_name", "status", "priority"), F.col(order_column)).alias("r")
    )
    fresh = first.join(config.select("target_table_name"), "target_table_name", "left_anti").select(
        "target_table_name",
        F.col("r.target_column_name").alias("target_column_name"),
        F.coalesce(F.col("r.status"), F.lit(ACTIVE)).alias("status"),
        F.coalesce(F.col("r.priority"), F.lit(0)).cast("int").alias("priority"),
    )
    return config.select(*CONFIG_COLUMNS).unionByName(fresh)


def table_columns_frame(spark, schemas: Mapping[str, Sequence[str]]) -> DataFrame:
    """A small frame of (table_name, column_names) from table schemas known on the driver."""
    return spark.createDataFrame(
        [(name, list(cols)) for name, cols in schemas.items()], "table_name string, column_names array<string>"
    )
