"""The migration job: protect every listed column of every active table.

For each table of the work list, in run order:

1. check the table exists, lists known columns, has a primary key that is
   not itself a target, and that the key has no NULL part and no repeat;
2. encrypt the eligible cells in one projection and publish the result as a
   new version; the run's counters are observed on the same pass
   (``DataFrame.observe``), so the data is read once;
3. record the step in the ledger, where the run has a row since its start;
4. only then mark the table COMPLETE in the control table (a new version of
   it), so that a lost status update can be made up for from the ledger.

The first table that fails stops the run; it keeps its old data and status.
A rerun reads the published versions, skips COMPLETE tables and leaves
protected cells alone, so retrying after any failure is safe.

Only the work list (one row per table) and the per-table counters come to
the driver; each table is processed by ordinary distributed Spark jobs.
"""

from __future__ import annotations

import logging
import time
import traceback
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cellguard.functions.ciphers import Cipher, MockCipher
from cellguard.operators.audit import metric_columns
from cellguard.operators.control import set_status, unmatched_outcomes, work_list
from cellguard.functions.cells import has_value
from cellguard.operators.key_checks import key_fits, with_key_check
from cellguard.operators.keys import any_null, check_keys
from cellguard.operators.protect import backup_columns, eligible_mask, encrypt_columns
from cellguard.operators.ledger import STEP_PREFIX
from cellguard.plans.store import JOB_RUNS_SCHEMA, STEP_RUNS_SCHEMA, TableStore, TooWide

log = logging.getLogger(__name__)

STEP_RESULT_SCHEMA = (
    "table_name string, run_order int, rows_read bigint, rows_written bigint, rows_filtered bigint, "
    "rows_skipped bigint, cells_encrypted bigint, cells_already_protected bigint, status string, "
    "problem string, status_updated boolean"
)


class NoActiveTables(RuntimeError):
    """The control table lists no active table, so there is nothing to run."""


class MigrationFailed(RuntimeError):
    """A table failed; the run stopped there."""


@dataclass
class StepResult:
    table_name: str
    run_order: int
    rows_read: int = 0
    rows_written: int = 0
    rows_filtered: int = 0
    rows_skipped: int = 0
    cells_encrypted: int = 0
    cells_already_protected: int = 0
    status: str = "FAILED"
    problem: str | None = None
    status_updated: bool = False
    start: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    end: datetime | None = None

    def row(self) -> tuple:
        return (
            self.table_name,
            self.run_order,
            self.rows_read,
            self.rows_written,
            self.rows_filtered,
            self.rows_skipped,
            self.cells_encrypted,
            self.cells_already_protected,
            self.status,
            self.problem,
            self.status_updated,
        )


@dataclass
class MigrationOptions:
    cipher: Cipher = field(default_factory=MockCipher)
    dry_run: bool = False
    backup: bool = False
    rerun: bool = False
    tables: Sequence[str] | None = None
    schema: str = "public"
    job_name: str = "migrationJob"
    fail_on_empty: bool = True
    raise_on_failure: bool = False
    # Declared widths of target columns, {(table, column): characters}; a table
    # whose protected cells would not fit fails before anything is written.
    widths: Mapping[tuple[str, str], int] | None = None
    # Also leave alone cells the cipher can open (trial decryption), so reruns
    # with AES never wrap ciphertext that the shape test misses.
    recognise_own: bool = True
    # Refuse a table whose stored key check this cipher cannot open: under a
    # wrong key all ciphertext looks like plaintext and would be encrypted again.
    check_cipher_key: bool = True
    # Check that keys have no NULL part and no repeat.  Parquet enforces no
    # constraint, so this is on; a source whose database enforces the primary
    # key can turn it off and save the key shuffle.
    verify_keys: bool = True


def resolve_columns(df: DataFrame, names: Sequence[str]) -> tuple[list[str], list[str]]:
    """Match listed names to the table's columns case-insensitively: (resolved, unknown)."""
    by_lower = {c.lower(): c for c in df.columns}
    resolved, unknown = [], []
    for n in names:
        hit = by_lower.get(n.lower())
        (resolved if hit else unknown).append(hit or n)
    return list(dict.fromkeys(resolved)), unknown


def key_and_metric_summary(df: DataFrame, keys: Sequence[str], columns: Sequence[str], own: Cipher | None = None) -> dict:
    """Key problems and run counters from one aggregation.

    Rows are first grouped by key (with partial aggregation), carrying each
    key's counters along, then summed; one shuffle answers both questions.
    Cells that the cipher ``own`` opens count as protected.
    """
    elig = list(eligible_mask(df, columns, cipher=own, recognise_own=own is not None).values())
    any_elig = F.lit(False)
    n_elig = F.lit(0)
    n_prot = F.lit(0)
    for c, e in zip(columns, elig):
        any_elig = any_elig | e
        n_elig = n_elig + e.cast("int")
        n_prot = n_prot + (has_value(F.col(c)) & ~e).cast("int")
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_elig).alias("w"),
        F.sum(n_elig).alias("e"),
        F.sum(n_prot).alias("p"),
    ).withColumn("_null", any_null(keys))
    row = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum("w"), F.lit(0)).alias("rows_written"),
        F.coalesce(F.sum("e"), F.lit(0)).alias("cells_encrypted"),
        F.coalesce(F.sum("p"), F.lit(0)).alias("cells_already_protected"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("duplicate_key_rows"),
    ).first()
    return row.asDict()


def mark_complete(store: TableStore, outcomes: DataFrame) -> list[str]:
    """Write the control table with every table that succeeded set to COMPLETE.

    ``outcomes`` has ``table_name`` and ``succeeded``, one row per table of a run.
    Returns the tables that succeeded but that no control row names; they are
    logged as a warning and add no row.
    """
    config = store.require("migration_config")
    lost = unmatched_outcomes(config, outcomes.where("succeeded")).select("table_name").distinct()
    unmatched = sorted(r["table_name"] for r in lost.collect())
    store.write("migration_config", set_status(config, outcomes))
    if unmatched:
        log.warning("No control row names these finished tables: %s", ", ".join(unmatched))
    return unmatched


def write_protected(store: TableStore, name: str, columns: Sequence[str], opts: MigrationOptions | None = None) -> dict:
    """Protect a table's columns, publish it and return the run counters observed on that same pass."""
    opts = opts or MigrationOptions()
    df = store.require(name)
    observation = Observation(f"protect_{name}")
    observed = df.observe(observation, *metric_columns(df, columns, own=opts.cipher if opts.recognise_own else None))
    protect = backup_columns if opts.backup else encrypt_columns
    protected = protect(observed, columns, opts.cipher, recognise_own=opts.recognise_own)
    store.write(name, with_key_check(protected, columns, opts.cipher), opts.widths)
    return observation.get


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _migrate_table(
    store: TableStore,
    name: str,
    columns: Sequence[str],
    keys: Sequence[str],
    step: StepResult,
    opts: MigrationOptions,
) -> None:
    df = store.read(name)
    if df is None:
        step.problem = "missing_table"
        return
    if not columns:
        step.problem = "no_columns"
        return
    targets, unknown = resolve_columns(df, columns)
    if unknown:
        step.problem = "unknown_column"
        return
    if not keys:
        step.problem = "no_key"
        return
    key_cols, unknown_keys = resolve_columns(df, keys)
    if unknown_keys:
        step.problem = "unknown_key"
        return
    if {k.lower() for k in key_cols} & {t.lower() for t in targets}:
        step.problem = "key_as_target"
        return
    if opts.check_cipher_key and not key_fits(df, targets, opts.cipher):
        step.problem = "key_mismatch"
        return

    own = opts.cipher if opts.recognise_own else None
    summary = None
    if opts.verify_keys and opts.dry_run:
        # A dry run takes its counters from the same aggregation as the key check.
        summary = key_and_metric_summary(df, key_cols, targets, own)
        checked = summary
    elif opts.verify_keys:
        checked = check_keys(df, key_cols, name).first()
    if opts.verify_keys:
        if checked["null_key_rows"]:
            step.problem = "null_key"
            return
        if checked["duplicate_key_rows"]:
            step.problem = "duplicate_key"
            return

    limits = store.limits(name, df.select(*targets), opts.widths)
    if limits and opts.dry_run:
        after = encrypt_columns(df.select(*limits), list(limits), opts.cipher, recognise_own=opts.recognise_own)
        over = after.agg(*[F.count_if(F.length(c) > F.lit(w)).alias(c) for c, w in limits.items()]).first()
        if any(over[c] for c in limits):
            step.problem = "width_overflow"
            return

    if opts.dry_run:
        counted = summary if summary is not None else df.agg(*metric_columns(df, targets, own=own)).first().asDict()
    else:
        try:
            counted = write_protected(store, name, targets, opts)
        except TooWide:
            step.problem = "width_overflow"
            return
    step.rows_read = int(counted["rows_read"])
    step.rows_written = int(counted["rows_written"])
    step.rows_filtered = step.rows_read - step.rows_written
    step.cells_encrypted = int(counted["cells_encrypted"])
    step.cells_already_protected = int(counted["cells_already_protected"])
    step.status = "COMPLETE"


def run_migration(store: TableStore, opts: MigrationOptions | None = None) -> DataFrame:
    """Run the migration over the store's control table; returns one row per table started."""
    opts = opts or MigrationOptions()
    spark = store.spark
    config = store.require("migration_config")
    plan_df = work_list(config, store.require("table_constraints"), store.require("key_column_usage"), opts.schema)
    plan = plan_df.orderBy("run_order").collect()
    if opts.tables is not None:
        wanted = set(opts.tables)
        plan = [p for p in plan if p["table_name"] in wanted]
    if not plan and opts.fail_on_empty:
        raise NoActiveTables("no active table in the control table")

    run = _Run(store, opts)
    results: list[StepResult] = []
    for position, item in enumerate(plan, start=1):
        step = StepResult(item["table_name"], position)
        # Noted only when a table starts: a run that started none changed nothing and leaves no trace.
        run.start()
        try:
            _migrate_table(store, item["table_name"], item["columns"], item["key_columns"], step, opts)
        except Exception as exc:  # a cipher or write error fails the table, as a failed chunk would
            step.problem = f"error: {type(exc).__name__}"
            step.status = "FAILED"
            # The message may hold cell values, so only the place and kind of the error are logged.
            kind = exc.getCondition() if isinstance(exc, PySparkException) else None
            log.error("%s failed with %s %s at\n%s", step.table_name, type(exc).__name__, kind or "", "".join(traceback.format_tb(exc.__traceback__)))
        if step.status != "COMPLETE":
            step.rows_read = step.rows_written = step.rows_filtered = 0
            step.cells_encrypted = step.cells_already_protected = 0
        step.end = _now()
        # In the ledger before the control table: a lost status update can be made up for from there.
        run.note_step(step)
        if step.status == "COMPLETE" and not opts.dry_run:
            outcome = spark.createDataFrame([(step.table_name, True)], "table_name string, succeeded boolean")
            step.status_updated = not mark_complete(store, outcome)
        results.append(step)
        if step.status != "COMPLETE":
            break

    bad = next((r for r in results if r.status != "COMPLETE"), None)
    run.end(bad)
    out = spark.createDataFrame([r.row() for r in results], STEP_RESULT_SCHEMA)
    if bad is not None and opts.raise_on_failure:
        raise MigrationFailed(f"{bad.table_name}: {bad.problem}")
    return out


class _Run:
    """A run's rows in the ledger, each written as soon as it is known; a dry run writes none."""

    def __init__(self, store: TableStore, opts: MigrationOptions):
        self.store, self.opts = store, opts
        self.id, self.started = int(time.time() * 1000), _now()
        self.noted = False

    def _note(self, status: str, end: datetime | None, message: str | None) -> None:
        params = [("timestamp", str(self.id)), ("run.id", str(self.id))] + ([("rerun", "true")] if self.opts.rerun else [])
        row = (self.id, self.opts.job_name, params, status, self.started, end, message)
        self.store.append_ledger("job_runs", self.store.spark.createDataFrame([row], JOB_RUNS_SCHEMA))

    def start(self) -> None:
        if not self.noted and not self.opts.dry_run:
            self._note("STARTED", None, None)
            self.noted = True

    def note_step(self, step: StepResult) -> None:
        if self.noted:
            status = "COMPLETED" if step.status == "COMPLETE" else "FAILED"
            counts = (step.rows_read, step.rows_written, step.rows_filtered, step.rows_skipped)
            row = (self.id * 1000 + step.run_order, self.id, step.run_order, STEP_PREFIX + step.table_name, status, *counts, step.start, step.end)
            self.store.append_ledger("step_runs", self.store.spark.createDataFrame([row], STEP_RUNS_SCHEMA))

    def end(self, bad: StepResult | None) -> None:
        if self.noted:
            self._note("COMPLETED" if bad is None else "FAILED", _now(), "" if bad is None else f"{bad.table_name}: {bad.problem}")


def run_one_table(store: TableStore, table: str, opts: MigrationOptions | None = None) -> DataFrame:
    """Manual run of one table, named exactly; returns the table as it stands afterwards.

    When the table's control row is missing or not active, nothing changes.  Raises
    ``MigrationFailed`` if the table fails.
    """
    opts = opts or MigrationOptions()
    opts = MigrationOptions(**{**opts.__dict__, "tables": [table], "fail_on_empty": False, "raise_on_failure": True})
    run_migration(store, opts)
    return store.require(table)

