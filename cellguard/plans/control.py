"""Ready-made queries on the control table, the key catalog and table progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.functions import sql_text as q
from cellguard.operators import control, ledger
from cellguard.operators.audit import Target, eligible_cell_counts
from cellguard.plans.common import DATA_TABLES, load
from cellguard.sources.tables import try_read_table

CONFIG = "migration_config"


def _config(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, CONFIG)


def active_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Control rows a run will process, with their run order."""
    return control.active_configs(_config(spark, sf_dir))


ACTIVE_CONFIGS_SQL = """
SELECT target_table_name, target_column_name, status, priority,
  CAST(row_number() OVER (ORDER BY priority ASC NULLS LAST, target_table_name ASC) AS INTEGER) AS run_order
FROM migration_config WHERE status IS NULL OR status = 'ACTIVE'
"""


def config_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The control row of crm_order, whatever its status."""
    return control.config_lookup(_config(spark, sf_dir), "crm_order")


CONFIG_LOOKUP_SQL = (
    "SELECT target_table_name, target_column_name, status, priority FROM migration_config "
    "WHERE target_table_name = 'crm_order' LIMIT 1"
)


def target_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each active control row's clean, ordered list of column names."""
    return control.target_columns(_config(spark, sf_dir))


TARGET_COLUMNS_SQL = f"""
WITH items AS (
  SELECT target_table_name, {q.trimmed_items('target_column_name')} AS l
  FROM migration_config WHERE status IS NULL OR status = 'ACTIVE')
SELECT target_table_name, {q.first_seen('l')} AS columns FROM items
"""


def primary_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Primary-key columns of each table in schema public, in key order."""
    return control.primary_keys(load(spark, sf_dir, "table_constraints"), load(spark, sf_dir, "key_column_usage"))


PRIMARY_KEYS_SQL = """
SELECT tc.table_name, list(k.column_name ORDER BY k.ordinal_position) AS key_columns
FROM (SELECT DISTINCT * FROM table_constraints) tc
JOIN (SELECT DISTINCT * FROM key_column_usage) k
  ON tc.table_schema = k.table_schema AND tc.table_name = k.table_name AND tc.constraint_name = k.constraint_name
WHERE tc.constraint_type = 'PRIMARY KEY' AND tc.table_schema = 'public'
GROUP BY tc.table_name
"""


def work_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ordered plan of a run: each active table with its target and key columns."""
    return control.work_list(
        _config(spark, sf_dir), load(spark, sf_dir, "table_constraints"), load(spark, sf_dir, "key_column_usage")
    )


WORK_LIST_SQL = f"""
WITH pk AS ({PRIMARY_KEYS_SQL}),
a AS (
  SELECT target_table_name AS table_name, {q.trimmed_items('target_column_name')} AS l,
    CAST(row_number() OVER (ORDER BY priority ASC NULLS LAST, target_table_name ASC) AS INTEGER) AS run_order
  FROM migration_config WHERE status IS NULL OR status = 'ACTIVE')
SELECT run_order, a.table_name, {q.first_seen('l')} AS columns,
  coalesce(pk.key_columns, CAST([] AS VARCHAR[])) AS key_columns
FROM a LEFT JOIN pk ON a.table_name = pk.table_name
"""


def table_schemas(spark: SparkSession, sf_dir: str, names=DATA_TABLES) -> dict[str, list[str]]:
    """Column names of each existing table (read from file metadata, no data scan)."""
    out = {}
    for n in names:
        df = try_read_table(spark, sf_dir, n)
        if df is not None:
            out[n] = df.columns
    return out


def validate_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first problem of every control row that would make its table fail, or NULL."""
    schemas = control.table_columns_frame(spark, table_schemas(spark, sf_dir))
    return control.validate_configs(
        _config(spark, sf_dir), schemas, load(spark, sf_dir, "table_constraints"), load(spark, sf_dir, "key_column_usage")
    )


_DATA_TABLE_LIST = ", ".join(f"'{t}'" for t in DATA_TABLES)
VALIDATE_CONFIGS_SQL = f"""
WITH known AS (
  SELECT table_name AS t, list(lower(column_name)) AS cols FROM information_schema.columns
  WHERE table_name IN ({_DATA_TABLE_LIST}) GROUP BY table_name),
pk AS (SELECT table_name AS t, list_transform(key_columns, lambda x: lower(x)) AS keys FROM ({PRIMARY_KEYS_SQL})),
c AS (SELECT target_table_name, status, {q.trimmed_items('target_column_name')} AS l FROM migration_config),
p AS (SELECT target_table_name, status, list_transform({q.first_seen('l')}, lambda x: lower(x)) AS items FROM c)
SELECT target_table_name, status,
  CASE WHEN known.t IS NULL THEN 'missing_table'
       WHEN len(items) = 0 THEN 'no_columns'
       WHEN len(list_filter(items, lambda x: NOT list_contains(known.cols, x))) > 0 THEN 'unknown_column'
       WHEN pk.t IS NULL OR len(pk.keys) = 0 THEN 'no_key'
       WHEN len(list_filter(items, lambda x: list_contains(pk.keys, x))) > 0 THEN 'key_as_target'
  END AS problem
FROM p LEFT JOIN known ON p.target_table_name = known.t LEFT JOIN pk ON p.target_table_name = pk.t
"""


def deactivate_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The control table with crm_order set INACTIVE."""
    return control.deactivate_table(_config(spark, sf_dir), "crm_order")


DEACTIVATE_TABLE_SQL = """
SELECT target_table_name, target_column_name,
  CASE WHEN target_table_name = 'crm_order' THEN 'INACTIVE' ELSE status END AS status, priority
FROM migration_config
"""


def reactivate_complete_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The control table with every COMPLETE row turned back to ACTIVE."""
    return control.reactivate_complete_tables(_config(spark, sf_dir))


REACTIVATE_COMPLETE_TABLES_SQL = """
SELECT target_table_name, target_column_name,
  CASE WHEN status = 'COMPLETE' THEN 'ACTIVE' ELSE status END AS status, priority
FROM migration_config
"""


def table_status_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each control row's status next to the outcome and time of its table's last step."""
    return ledger.table_status_report(_config(spark, sf_dir), load(spark, sf_dir, "step_runs"))


TABLE_STATUS_REPORT_SQL = """
WITH s AS (
  SELECT substr(step_name, 16) AS t, step_execution_id, status, end_time, write_count
  FROM step_runs WHERE starts_with(step_name, 'encryptionStep_')),
last AS (SELECT t, arg_max(status, step_execution_id) AS st, arg_max(end_time, step_execution_id) AS et,
  sum(write_count) AS w FROM s GROUP BY t)
SELECT c.target_table_name, c.status, c.priority, last.st AS last_step_status, last.et AS last_end_time,
  CAST(coalesce(last.w, 0) AS BIGINT) AS total_written
FROM migration_config c LEFT JOIN last ON c.target_table_name = last.t
"""


# --- progress against the data -------------------------------------------

PROGRESS_TABLES = ("crm_customer", "crm_order", "tb_user", "order_item")
CONSISTENCY_TABLES = (*PROGRESS_TABLES, "order_feed")


def _config_targets(spark: SparkSession, sf_dir: str, tables, active_only: bool) -> list[tuple[str, str | None, list[str]]]:
    """Control rows naming one of ``tables``: (name, status, listed columns present in the table).

    The control table has one row per table, so it is small enough to bring
    to the driver; the table scans stay distributed.
    """
    cfg = _config(spark, sf_dir)
    if active_only:
        cfg = cfg.where(control.is_active(F.col("status")))
    rows = cfg.select(
        "target_table_name", "status", control.parse_columns(F.col("target_column_name")).alias("columns")
    ).where(F.col("target_table_name").isin(*tables)).collect()
    out = []
    for r in rows:
        df = load(spark, sf_dir, r["target_table_name"])
        present = [c for c in r["columns"] if c in df.columns]
        out.append((r["target_table_name"], r["status"], present))
    return out


def _cell_counts(spark: SparkSession, sf_dir: str, rows) -> DataFrame:
    frames = []
    for name, status, cols in rows:
        df = load(spark, sf_dir, name)
        if cols:
            counts = eligible_cell_counts([Target.of(name, df, [], cols)])
        else:
            counts = spark.createDataFrame(
                [(name, 0, 0, 0)], "table_name string, value_cells bigint, protected_cells bigint, eligible_cells bigint"
            )
        frames.append(counts.withColumn("status", F.lit(status).cast("string")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def migration_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per active table: value cells, protected cells and the protected share."""
    rows = _config_targets(spark, sf_dir, PROGRESS_TABLES, active_only=True)
    if not rows:
        return spark.createDataFrame(
            [], "table_name string, status string, value_cells bigint, protected_cells bigint, protected_share double"
        )
    counts = _cell_counts(spark, sf_dir, rows)
    return counts.select(
        "table_name",
        "status",
        "value_cells",
        "protected_cells",
        F.when(F.col("value_cells") > 0, F.col("protected_cells") / F.col("value_cells")).alias("protected_share"),
    )


def status_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Control rows whose status disagrees with the data in their table."""
    rows = _config_targets(spark, sf_dir, CONSISTENCY_TABLES, active_only=False)
    if not rows:
        return spark.createDataFrame([], "table_name string, status string, eligible_cells bigint, verdict string")
    counts = _cell_counts(spark, sf_dir, rows)
    verdict = (
        F.when((F.col("status") == F.lit("COMPLETE")) & (F.col("eligible_cells") > 0), F.lit("complete_with_plaintext"))
        .when(control.is_active(F.col("status")) & (F.col("eligible_cells") == 0), F.lit("active_but_done"))
        .otherwise(F.lit("consistent"))
    )
    return counts.select("table_name", "status", "eligible_cells", verdict.alias("verdict"))


# String columns of each table, unpacked for the reference SQL below.
_STRING_COLUMNS = {
    "crm_customer": ("customer_name", "phone", "email", "address"),
    "crm_order": ("recipient_name", "recipient_phone", "delivery_address", "status"),
    "tb_user": ("name", "mobile_no", "name_bak", "mobile_no_bak"),
    "order_item": ("price",),
    "order_feed": ("recipient_name", "recipient_phone", "delivery_address", "status", "op"),
}


def _cells_sql(tables) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS t, '{c}' AS c, {c} AS v FROM {t}" for t in tables for c in _STRING_COLUMNS[t]
    )


def _progress_sql(tables, active_only: bool) -> str:
    names = ", ".join(f"'{t}'" for t in tables)
    where = "AND (status IS NULL OR status = 'ACTIVE')" if active_only else ""
    return f"""
WITH c AS (SELECT target_table_name AS t, status, {q.trimmed_items('target_column_name')} AS l
           FROM migration_config WHERE target_table_name IN ({names}) {where}),
tc AS (SELECT t, status, unnest({q.first_seen('l')}) AS c FROM c),
cells AS ({_cells_sql(tables)}),
agg AS (
  SELECT tc.t,
    count(*) FILTER (WHERE {q.has_value('v')}) AS value_cells,
    count(*) FILTER (WHERE {q.has_value('v')} AND ({q.is_mock('v')} OR {q.is_shaped('v')})) AS protected_cells,
    count(*) FILTER (WHERE {q.is_eligible('v')}) AS eligible_cells
  FROM tc JOIN cells ON tc.t = cells.t AND tc.c = cells.c GROUP BY tc.t)
SELECT c.t AS table_name, c.status, CAST(coalesce(value_cells, 0) AS BIGINT) AS value_cells,
  CAST(coalesce(protected_cells, 0) AS BIGINT) AS protected_cells,
  CAST(coalesce(eligible_cells, 0) AS BIGINT) AS eligible_cells
FROM c LEFT JOIN agg ON c.t = agg.t"""


MIGRATION_PROGRESS_SQL = f"""
SELECT table_name, status, value_cells, protected_cells,
  CASE WHEN value_cells > 0 THEN protected_cells / value_cells END AS protected_share
FROM ({_progress_sql(PROGRESS_TABLES, True)})
"""

STATUS_CONSISTENCY_SQL = f"""
SELECT table_name, status, eligible_cells,
  CASE WHEN status = 'COMPLETE' AND eligible_cells > 0 THEN 'complete_with_plaintext'
       WHEN (status IS NULL OR status = 'ACTIVE') AND eligible_cells = 0 THEN 'active_but_done'
       ELSE 'consistent' END AS verdict
FROM ({_progress_sql(CONSISTENCY_TABLES, False)})
"""
