"""Ready-made reports over the run ledger and table sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellguard.operators import ledger
from cellguard.plans.common import load

COUNTED_TABLES = ("crm_customer", "crm_order", "order_item", "tb_user", "order_feed")
RECONCILED_TABLES = ("crm_customer", "crm_order", "order_item", "tb_user")


def latest_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most recent runs with their launch parameters."""
    return ledger.latest_runs(load(spark, sf_dir, "job_runs"), 10)


LATEST_RUNS_SQL = """
WITH top AS (SELECT * FROM job_runs ORDER BY run_id DESC LIMIT 10),
p AS (SELECT run_id, unnest(parameters) AS kv FROM top)
SELECT top.run_id, top.status, top.start_time, top.end_time, top.exit_message,
  p.kv.key AS param_key, p.kv.value AS param_value
FROM top LEFT JOIN p ON top.run_id = p.run_id
"""


def latest_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty most recent steps of known runs, with the run's status."""
    return ledger.latest_steps(load(spark, sf_dir, "job_runs"), load(spark, sf_dir, "step_runs"), 20)


LATEST_STEPS_SQL = """
SELECT s.step_execution_id, s.run_id, s.step_name, s.status, s.read_count, s.write_count, s.filter_count,
  s.start_time, s.end_time, r.status AS run_status
FROM step_runs s JOIN job_runs r ON s.run_id = r.run_id
ORDER BY s.step_execution_id DESC LIMIT 20
"""


def last_run_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every step of the most recent run with its counters."""
    return ledger.last_run_steps(load(spark, sf_dir, "job_runs"), load(spark, sf_dir, "step_runs"))


LAST_RUN_STEPS_SQL = """
SELECT step_seq, step_name, status, read_count, write_count, filter_count, skip_count, start_time, end_time
FROM step_runs WHERE run_id = (SELECT max(run_id) FROM job_runs)
"""


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count of each target table and of the feed."""
    return ledger.table_row_counts({t: load(spark, sf_dir, t) for t in COUNTED_TABLES})


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in COUNTED_TABLES
)


def reconcile_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each table's row count against the rows read by its latest completed step."""
    return ledger.reconcile_row_counts(
        {t: load(spark, sf_dir, t) for t in RECONCILED_TABLES}, load(spark, sf_dir, "step_runs")
    )


RECONCILE_ROW_COUNTS_SQL = f"""
WITH c AS ({chr(10).join(
    ('UNION ALL ' if i else '') + f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for i, t in enumerate(RECONCILED_TABLES))}),
s AS (
  SELECT substr(step_name, 16) AS table_name, max(step_execution_id) AS last_step_id,
    arg_max(read_count, step_execution_id) AS last_read_count
  FROM step_runs WHERE status = 'COMPLETED' AND starts_with(step_name, 'encryptionStep_') GROUP BY 1)
SELECT c.table_name, c.row_count, s.last_step_id, s.last_read_count, c.row_count - s.last_read_count AS difference
FROM c LEFT JOIN s ON c.table_name = s.table_name
"""


def step_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows read per second per table over completed steps."""
    return ledger.step_throughput(load(spark, sf_dir, "step_runs"))


STEP_THROUGHPUT_SQL = """
SELECT regexp_replace(step_name, '^encryptionStep_', '') AS table_name, count(*) AS steps,
  sum(read_count) AS rows_read,
  sum(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds,
  sum(read_count) / (sum(epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS rows_per_second
FROM step_runs WHERE status = 'COMPLETED' AND end_time > start_time GROUP BY 1
"""


def failed_runs_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Failed or stopped runs with the step where each stopped."""
    return ledger.failed_runs_report(load(spark, sf_dir, "job_runs"), load(spark, sf_dir, "step_runs"))


FAILED_RUNS_REPORT_SQL = """
WITH s AS (
  SELECT run_id, arg_max(step_name, step_seq) AS step_name, arg_max(status, step_seq) AS step_status,
    arg_max(write_count, step_seq) AS write_count, count(*) FILTER (WHERE status = 'COMPLETED') AS completed_steps
  FROM step_runs GROUP BY run_id)
SELECT r.run_id, r.status, r.start_time, r.exit_message, s.step_name, s.step_status, s.write_count,
  CAST(coalesce(s.completed_steps, 0) AS BIGINT) AS completed_steps
FROM job_runs r LEFT JOIN s ON r.run_id = s.run_id
WHERE r.status IN ('FAILED', 'STOPPED')
"""
