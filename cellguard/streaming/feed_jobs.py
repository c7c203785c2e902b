"""Structured Streaming jobs over the order change feed.

The feed is read as a file stream: new Parquet files in the source folder
(or matching the source glob) are new rows.  Every job keeps its progress in
a checkpoint folder, so a restart continues after the last committed
micro-batch: no row is repeated or skipped.  By default a
run processes everything that has arrived and stops
(``availableNow``), which suits a nightly schedule; pass a ``trigger`` such
as ``{"processingTime": "1 minute"}`` to keep it running as a service.

* ``protect_feed`` - stateless: protect the recipient columns of every row.
* ``feed_change_set`` - stateless: per row with something to protect, its
  key, arrival time and newly protected cells.
* ``audit_feed`` - a running count of cell states; state is one counter per
  (column, state), so it never grows with the data.
* ``dedupe_feed`` - drop redelivered copies however far apart they arrive,
  by digests stored beside the rows already written; it keeps no state.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellguard.functions.cells import cell_state
from cellguard.functions.ciphers import Cipher, MockCipher
from cellguard.functions.digests import row_digest
from cellguard.operators.audit import unpack_cells
from cellguard.operators.key_checks import require_key, with_key_check
from cellguard.operators.protect import change_set, encrypt_columns
from cellguard.sources.tables import matching_paths, try_read_parquet
from cellguard.sources.versions import publish


def read_feed_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``source`` (a folder or a glob) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# Process everything that has arrived, then stop.  Pass e.g.
# {"processingTime": "1 minute"} to keep a job running as a service.
UNTIL_CAUGHT_UP = {"availableNow": True}
# The column that holds the digests of rows already written.
DIGEST = "_digest"


def append_to_table(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run ``stream`` into an append-only Parquet table.

    With the default trigger the call returns once all arrived input is
    done; with any other trigger it returns the running query.
    """
    trigger = trigger or UNTIL_CAUGHT_UP
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start(out)
    )
    if trigger == UNTIL_CAUGHT_UP:
        _run(query)
    return query


def _checked(protected: DataFrame, columns: Sequence[str], out: str, cipher: Cipher) -> DataFrame:
    """``protected`` with the cipher's key check; raises ``WrongKey`` if ``out`` was written under another key."""
    written = try_read_parquet(protected.sparkSession, out)
    if written is not None:
        require_key(written, columns, cipher)
    return with_key_check(protected, columns, cipher)


def protect_feed(
    stream: DataFrame,
    columns: Sequence[str],
    out: str,
    checkpoint: str,
    cipher: Cipher | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every feed row, with eligible cells of ``columns`` protected, to ``out``.

    Cells that ``cipher`` already protected elsewhere are left alone.  A restart under
    another cipher or key raises ``WrongKey``.
    """
    cipher = cipher or MockCipher()
    protected = encrypt_columns(stream, columns, cipher, recognise_own=True)
    return append_to_table(_checked(protected, columns, out, cipher), out, checkpoint, trigger)


def feed_change_set(
    stream: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    out: str,
    checkpoint: str,
    cipher: Cipher | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append, per feed row with an eligible cell, its keys and newly protected cells; keys are checked as in ``protect_feed``."""
    cipher = cipher or MockCipher()
    changes = change_set(stream, keys, columns, cipher, recognise_own=True)
    return append_to_table(_checked(changes, columns, out, cipher), out, checkpoint, trigger)


def audit_feed(
    stream: DataFrame,
    columns: Sequence[str],
    root: str,
    checkpoint: str,
    table: str = "feed_audit",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep running counts of cell states; each micro-batch publishes the full, small count table."""
    counts = (
        unpack_cells(stream.select(*columns), [], columns)
        .select("column_name", cell_state(F.col("value")).alias("state"))
        .groupBy("column_name", "state")
        .agg(F.count(F.lit(1)).alias("cells"))
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch.coalesce(1), root, table)

    trigger = trigger or UNTIL_CAUGHT_UP
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_batch)
        .trigger(**trigger)
        .start()
    )
    if trigger == UNTIL_CAUGHT_UP:
        _run(query)
    return query


def dedupe_feed(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, *, arrived: str | None = None
) -> StreamingQuery:
    """Append each distinct feed row once, dropping later copies whenever they arrive; read with ``read_distinct_feed``.

    Rows are known by digests that are stored beside them, so the stream itself keeps no
    state.  ``arrived`` names a column, such as the arrival time, by whose range the
    stored rows are narrowed down: copies agree in it too.  A micro-batch that is
    repeated after a stop is written once.
    """
    spark, columns = stream.sparkSession, stream.columns

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        if matching_paths(spark, f"{out}/{batch_id:012d}-*/_SUCCESS"):
            return
        rows = batch.select(*columns, row_digest(columns).alias(DIGEST)).dropDuplicates([DIGEST])
        before = _distinct_folders(spark, out)
        if before:
            known = spark.read.parquet(*before)
            if arrived is not None:
                first, last, unknown = batch.agg(F.min(arrived), F.max(arrived), F.bool_or(F.col(arrived).isNull())).first()
                known = known.where(F.col(arrived).between(F.lit(first), F.lit(last)) | (F.col(arrived).isNull() & F.lit(bool(unknown))))
            rows = rows.join(known.select(DIGEST), DIGEST, "left_anti").select(*columns, DIGEST)
        rows.write.parquet(f"{out}/{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    trigger = trigger or UNTIL_CAUGHT_UP
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep_new).trigger(**trigger).start()
    if trigger == UNTIL_CAUGHT_UP:
        _run(query)
    return query


def _distinct_folders(spark: SparkSession, out: str) -> list[str]:
    return [p.removesuffix("/_SUCCESS") for p in matching_paths(spark, f"{out}/*/_SUCCESS")]


def read_distinct_feed(spark: SparkSession, out: str, schema) -> DataFrame:
    """The rows that ``dedupe_feed`` has written so far; ``schema`` is the feed's."""
    folders = _distinct_folders(spark, out)
    return spark.read.parquet(*folders).drop(DIGEST) if folders else spark.createDataFrame([], schema)
