"""Ready-made streaming queries over the order feed of a table folder.

Each query runs its stream to completion over everything that has arrived,
with output and progress kept in a fresh folder under the shared checkpoint
folder, and returns the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellguard.functions import sql_text as q
from cellguard.session import new_workspace
from cellguard.sources.tables import table_path
from cellguard.sources.versions import read_current
from cellguard.streaming import feed_jobs

FEED = "order_feed"
FEED_TARGETS = ("recipient_name", "recipient_phone")


def feed_source(sf_dir: str, name: str = FEED) -> str:
    """A glob that matches only the feed's Parquet data (a single file or a folder of files)."""
    path = table_path(sf_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    schema = spark.read.parquet(table_path(sf_dir, FEED)).schema
    return feed_jobs.read_feed_stream(spark, feed_source(sf_dir), schema)


def encrypt_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every feed row with its recipient cells protected, as appended by the stream."""
    root = new_workspace(spark, "feed-protect")
    feed_jobs.protect_feed(_stream(spark, sf_dir), FEED_TARGETS, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


ENCRYPT_INCREMENTAL_SQL = (
    "SELECT order_id, customer_id, order_date, "
    f"{q.protect_mock('recipient_name')} AS recipient_name, {q.protect_mock('recipient_phone')} AS recipient_phone, "
    "delivery_address, total_amount, status, created_at, updated_at, op, ingested_at FROM order_feed"
)


def incremental_change_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arriving feed row with something to protect: key, arrival time, protected cells."""
    root = new_workspace(spark, "feed-changes")
    feed_jobs.feed_change_set(
        _stream(spark, sf_dir), ["order_id", "ingested_at"], FEED_TARGETS, f"{root}/out", f"{root}/checkpoint"
    )
    return spark.read.parquet(f"{root}/out")


INCREMENTAL_CHANGE_SET_SQL = (
    "SELECT order_id, ingested_at, "
    + ", ".join(f"CASE WHEN {q.is_eligible(c)} THEN '{q.PREFIX}' || {c} END AS {c}" for c in FEED_TARGETS)
    + " FROM order_feed WHERE "
    + " OR ".join(q.is_eligible(c) for c in FEED_TARGETS)
)


def streaming_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running counts of cell states in the feed's recipient columns."""
    root = new_workspace(spark, "feed-audit")
    feed_jobs.audit_feed(_stream(spark, sf_dir), FEED_TARGETS, root, f"{root}/checkpoint")
    out = read_current(spark, root, "feed_audit")
    if out is None:
        return spark.createDataFrame([], "column_name string, state string, cells bigint")
    return out


STREAMING_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {q.cell_state(c)} AS state, count(*) AS cells FROM order_feed GROUP BY ALL"
    for c in FEED_TARGETS
)


def feed_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct feed row exactly once."""
    root = new_workspace(spark, "feed-dedupe")
    stream = _stream(spark, sf_dir)
    feed_jobs.dedupe_feed(stream, f"{root}/out", f"{root}/checkpoint", arrived="ingested_at")
    return feed_jobs.read_distinct_feed(spark, f"{root}/out", stream.schema)


FEED_DEDUPE_SQL = "SELECT DISTINCT * FROM order_feed"
