"""Reports over the run ledger.

``job_runs`` has one row per run (id, job name, launch parameters, status,
times, exit message); ``step_runs`` one row per table step of a run with its
counters.  A step belongs to table ``t`` when its name is exactly
``encryptionStep_<t>``.  "Latest" reports use ``orderBy(...).limit(n)``,
which Spark plans as a distributed top-k, not a global sort.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.operators.control import COMPLETE

STEP_PREFIX = "encryptionStep_"


def step_table(col: str = "step_name"):
    """The table a step worked on, or NULL when the name lacks the prefix."""
    name = F.col(col)
    return F.when(name.startswith(STEP_PREFIX), F.expr(f"substring({col}, {len(STEP_PREFIX) + 1})"))


def latest_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` runs with the greatest run_id, one row per launch parameter."""
    top = runs.orderBy(F.col("run_id").desc()).limit(n)
    return top.select(
        "run_id", "status", "start_time", "end_time", "exit_message", F.explode_outer("parameters").alias("p")
    ).select(
        "run_id",
        "status",
        "start_time",
        "end_time",
        "exit_message",
        F.col("p.key").alias("param_key"),
        F.col("p.value").alias("param_value"),
    )


def latest_steps(runs: DataFrame, steps: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent steps that belong to a known run, with the run's status."""
    joined = steps.join(runs.select("run_id", F.col("status").alias("run_status")), "run_id", "inner")
    return joined.orderBy(F.col("step_execution_id").desc()).limit(n).select(
        "step_execution_id",
        "run_id",
        "step_name",
        "status",
        "read_count",
        "write_count",
        "filter_count",
        "start_time",
        "end_time",
        "run_status",
    )


def last_run_steps(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Every step of the run with the greatest run_id."""
    last = runs.agg(F.max("run_id").alias("run_id"))
    return steps.join(last, "run_id", "left_semi").select(
        "step_seq",
        "step_name",
        "status",
        "read_count",
        "write_count",
        "filter_count",
        "skip_count",
        "start_time",
        "end_time",
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, repeated rows counted each time."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reconcile_row_counts(tables: Mapping[str, DataFrame], steps: DataFrame) -> DataFrame:
    """Current row count next to the rows read by the table's latest COMPLETED step."""
    counts = table_row_counts(tables)
    last = (
        steps.where(F.col("status") == F.lit("COMPLETED"))
        .select(step_table().alias("table_name"), "step_execution_id", "read_count")
        .groupBy("table_name")
        .agg(F.max(F.struct("step_execution_id", "read_count")).alias("s"))
    )
    return counts.join(last, "table_name", "left").select(
        "table_name",
        "row_count",
        F.col("s.step_execution_id").alias("last_step_id"),
        F.col("s.read_count").alias("last_read_count"),
        (F.col("row_count") - F.col("s.read_count")).alias("difference"),
    )


def step_throughput(steps: DataFrame) -> DataFrame:
    """Rows read per second per table over completed steps that took time."""
    done = steps.where(
        (F.col("status") == F.lit("COMPLETED")) & (F.col("end_time") > F.col("start_time"))
    ).select(
        F.regexp_replace("step_name", "^" + STEP_PREFIX, "").alias("table_name"),
        "read_count",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)).alias("secs"),
    )
    return (
        done.groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.sum("read_count").alias("rows_read"),
            F.sum("secs").cast("double").alias("seconds"),
        )
        .withColumn("rows_per_second", F.col("rows_read") / F.col("seconds"))
    )


def failed_runs_report(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Failed or stopped runs with their last step, what it wrote, and how many steps completed."""
    failed = runs.where(F.col("status").isin("FAILED", "STOPPED"))
    per_run = steps.groupBy("run_id").agg(
        F.max(F.struct("step_seq", "step_name", F.col("status").alias("step_status"), "write_count")).alias("s"),
        F.count_if(F.col("status") == F.lit("COMPLETED")).alias("completed_steps"),
    )
    return failed.join(per_run, "run_id", "left").select(
        "run_id",
        "status",
        "start_time",
        "exit_message",
        F.col("s.step_name").alias("step_name"),
        F.col("s.step_status").alias("step_status"),
        F.col("s.write_count").alias("write_count"),
        F.coalesce(F.col("completed_steps"), F.lit(0)).cast("bigint").alias("completed_steps"),
    )


def table_status_report(config: DataFrame, steps: DataFrame) -> DataFrame:
    """Each control row's status next to its table's last step and total rows written."""
    per_table = (
        steps.select(step_table().alias("target_table_name"), "step_execution_id", "status", "end_time", "write_count")
        .where(F.col("target_table_name").isNotNull())
        .groupBy("target_table_name")
        .agg(
            F.max(F.struct("step_execution_id", "status", "end_time")).alias("s"),
            F.sum("write_count").alias("total_written"),
        )
    )
    return config.join(per_table, "target_table_name", "left").select(
        "target_table_name",
        "status",
        "priority",
        F.col("s.status").alias("last_step_status"),
        F.col("s.end_time").alias("last_end_time"),
        F.coalesce(F.col("total_written"), F.lit(0)).cast("bigint").alias("total_written"),
    )


def settled_steps(runs: DataFrame, steps: DataFrame, config: DataFrame) -> DataFrame:
    """What the last run's table steps mean for the control table: one row per step with its outcome.

    ``not_completed``: the step didn't finish; ``no_control_row``: no control row names its
    table; ``already_complete``; ``marked_complete``: the row is to be set to COMPLETE.
    """
    last = runs.agg(F.max("run_id").alias("run_id"))
    done = steps.join(last, "run_id", "left_semi").select(
        "step_execution_id", step_table().alias("table_name"), F.col("status").alias("step_status")
    )
    complete = F.coalesce(F.col("status") == COMPLETE, F.lit(False))
    named = config.groupBy(F.col("target_table_name").alias("table_name")).agg(F.bool_and(complete).alias("_complete"))
    outcome = (
        F.when(~F.col("step_status").eqNullSafe("COMPLETED"), "not_completed")
        .when(F.col("_complete").isNull(), "no_control_row")
        .when(F.col("_complete"), "already_complete")
        .otherwise("marked_complete")
    )
    found = done.where("table_name is not null").join(named, "table_name", "left")
    return found.select("step_execution_id", "table_name", "step_status", outcome.alias("outcome"))


DAY_MICROS = 86_400_000_000


def changes_during_steps(steps: DataFrame, feed: DataFrame, table: str, zone: str) -> DataFrame:
    """Each distinct feed row whose change fell into a step over ``table``: step_execution_id and the row.

    Ledger times are instants; the feed's ``updated_at`` is local time in ``zone``.
    Steps and changes meet by day and are then compared exactly, so no change is
    compared with every step.
    """
    spans = steps.where(F.col("step_name") == STEP_PREFIX + table).select(
        "step_execution_id", F.unix_micros("start_time").alias("_from"), F.unix_micros("end_time").alias("_to")
    )
    days = F.sequence(F.expr(f"_from div {DAY_MICROS}"), F.expr(f"_to div {DAY_MICROS}"))
    spans = spans.where("_from <= _to").withColumn("_day", F.explode(days))
    local = F.col("updated_at")
    parts = [f(local) for f in (F.year, F.month, F.day, F.hour, F.minute)]
    at = F.unix_micros(F.make_timestamp(*parts, F.extract(F.lit("SECOND"), local), F.lit(zone)))
    timed = feed.withColumn("_at", at).withColumn("_day", F.expr(f"_at div {DAY_MICROS}"))
    met = timed.join(spans, "_day").where("_at between _from and _to")
    return met.select("step_execution_id", *feed.columns).distinct()
