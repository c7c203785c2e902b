"""Where a job reads its tables and publishes new versions.

``TableStore`` reads a table from the newest version published under
``warehouse`` when there is one, else from the source folder
(``<source>/<name>.parquet``).  Writes always publish a new version under
``warehouse``; the source is never written.  The run ledger is append-only
under ``warehouse`` and is read together with the source's history.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.operators.protect import refuse_wide
from cellguard.sources.tables import try_read_parquet, try_read_table
from cellguard.sources.versions import publish, read_current

JOB_RUNS_SCHEMA = (
    "run_id bigint, job_name string, parameters array<struct<key:string,value:string>>, status string, "
    "start_time timestamp, end_time timestamp, exit_message string"
)
STEP_RUNS_SCHEMA = (
    "step_execution_id bigint, run_id bigint, step_seq int, step_name string, status string, "
    "read_count bigint, write_count bigint, filter_count bigint, skip_count bigint, "
    "start_time timestamp, end_time timestamp"
)
LEDGER_SCHEMAS = {"job_runs": JOB_RUNS_SCHEMA, "step_runs": STEP_RUNS_SCHEMA}


# Marks the error of a write that met a cell over its declared width.
TOO_WIDE = "cell over declared width"


class TooWide(ValueError):
    """A cell doesn't fit the declared width of its column, so nothing was published."""


@dataclass
class TableStore:
    """Reads tables from ``source`` or their newest version under ``warehouse``; writes new versions.

    ``widths`` declares {(table, column): characters}; no write publishes a cell beyond them.
    """

    spark: SparkSession
    source: str
    warehouse: str
    widths: Mapping[tuple[str, str], int] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame | None:
        df = read_current(self.spark, self.warehouse, name)
        return df if df is not None else try_read_table(self.spark, self.source, name)

    def require(self, name: str) -> DataFrame:
        df = self.read(name)
        if df is None:
            raise LookupError(f"table {name!r} does not exist")
        return df

    def limits(self, name: str, df: DataFrame, widths: Mapping[tuple[str, str], int] | None = None) -> dict[str, int]:
        """The declared widths of the table's columns, with those of ``widths`` on top."""
        return {c: n for (t, c), n in {**self.widths, **(widths or {})}.items() if t == name and c in df.columns}

    def write(self, name: str, df: DataFrame, widths: Mapping[tuple[str, str], int] | None = None) -> str:
        """Publish the table's next version.

        Widths are checked on the same pass: a cell that doesn't fit fails the write
        with ``TooWide``, and the table stays as it was.
        """
        limits = self.limits(name, df, widths)
        try:
            return publish(refuse_wide(df, limits, f"{TOO_WIDE}: {name}."), self.warehouse, name)
        except Exception as error:
            if limits and TOO_WIDE in str(error):
                raise TooWide(f"{name} has cells over their declared width") from error
            raise

    def _ledger_path(self, name: str) -> str:
        return f"{self.warehouse.rstrip('/')}/_ledger/{name}"

    def append_ledger(self, name: str, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(self._ledger_path(name))

    def ledger(self, name: str) -> DataFrame:
        """Ledger rows from the source's history plus every row this store appended.

        A run is noted when it starts and again when it ends; the latter counts.
        """
        schema = LEDGER_SCHEMAS[name]
        empty = self.spark.createDataFrame([], schema)
        frames = [empty]
        history = try_read_table(self.spark, self.source, name)
        if history is not None:
            frames.append(history.select(*[F.col(f.name).cast(f.dataType) for f in empty.schema.fields]))
        appended = try_read_parquet(self.spark, self._ledger_path(name), schema)
        if appended is not None and name == "job_runs":
            last = F.max_by(F.struct(*appended.columns), F.col("end_time").isNotNull())
            appended = appended.groupBy("run_id").agg(last.alias("r")).select("r.*")
        if appended is not None:
            frames.append(appended)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

