"""The order change feed: compaction, merge into the order table, lateness.

A feed row is a full order row plus ``op`` (I, U or D) and ``ingested_at``.
Rows can arrive late or twice, and ``op`` need not agree with whether the
order exists, so the newest version of an order is decided by its own
``updated_at`` (then ``ingested_at``), never by arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.operators.lists import without_listed
from cellguard.operators.updates import newest_per_key

FEED_META = ("op", "ingested_at")


def compact_feed(feed: DataFrame, key: str = "order_id") -> DataFrame:
    """Newest version of each order: greatest updated_at, then greatest ingested_at.

    Copies collapse to one; delete rows are kept when newest.  Columns keep
    the feed's order.
    """
    newest = newest_per_key(feed, [key], ["updated_at", "ingested_at"])
    return newest.select(*feed.columns)


def merge_feed(table: DataFrame, feed: DataFrame, key: str = "order_id") -> DataFrame:
    """Upsert the feed's newest versions into the table; newest 'D' removes the order.

    Orders that the feed names leave the table and their newest versions join it,
    so a small feed is broadcast and the table isn't shuffled.  Applying the same
    feed twice gives the same table.
    """
    newest = compact_feed(feed, key)
    kept = table.join(newest.select(key), key, "left_anti").select(table.columns)
    return kept.unionByName(newest.where(F.coalesce("op", F.lit("")) != "D").select(table.columns))


def newest_versions(known: DataFrame | None, arrived: DataFrame, held: DataFrame, run_no: int, key: str = "order_id") -> DataFrame:
    """What is known of each order after run ``run_no``: its newest version's rank, and whether ``held`` had it before.

    ``known`` is the result of the run before, if any, and ``arrived`` the run's rows.
    ``newest`` orders versions by ``updated_at``, ``ingested_at``, the earlier run and
    deletion.  Whole rows aren't kept, so the result stays small.
    """
    deleted = F.coalesce(F.col("op") == "D", F.lit(False)).alias("deleted")
    version = F.struct("updated_at", "ingested_at", F.lit(-run_no).alias("minus_run"), deleted)
    new = arrived.groupBy(key).agg(F.max(version).alias("newest"))
    both = new if known is None else new.unionByName(known.select(key, "newest"))
    # The arrival's orders are few beside the table's, so this looks them up in its key column.
    before = held.select(key).join(new.select(key), key, "left_semi").withColumn("was_held", F.lit(True))
    newest = both.groupBy(key).agg(F.max("newest").alias("newest"))
    return newest.join(before, key, "left").fillna(False, ["was_held"])


def load_newest(held: DataFrame, arrived: DataFrame, newest: DataFrame, run_no: int, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """``held`` with the run's newest versions in place, and one row that counts the orders inserted, updated and deleted.

    Only versions that ``newest`` has from this run count; older late rows change
    nothing.  Loading the same arrival again gives the same table.
    """
    won = newest.where(F.col("newest.minus_run") == -run_no).select(key, "newest.deleted", "was_held")
    ranked = arrived.withColumn("_deleted", F.coalesce(F.col("op") == "D", F.lit(False)))
    rows = newest_per_key(ranked, [key], ["updated_at", "ingested_at", "_deleted"])
    loaded = rows.join(won.where("not deleted").select(key), key, "left_semi").select(held.columns)
    merged = without_listed(held, key, won).unionByName(loaded)
    changes = won.agg(
        F.count_if(F.expr("not was_held and not deleted")).alias("orders_inserted"),
        F.count_if(F.expr("was_held and not deleted")).alias("orders_updated"),
        F.count_if(F.expr("was_held and deleted")).alias("orders_deleted"),
    )
    return merged, changes


def latest_change_per_key(
    feed: DataFrame, columns: Sequence[str], key: str = "order_id", order_by: str = "ingested_at"
) -> DataFrame:
    """A change set from the feed: per key the row with the greatest ``order_by``, with ``columns``."""
    return newest_per_key(feed.select(key, order_by, *columns), [key], [order_by]).select(key, *columns)


def feed_lateness_report(feed: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per arrival day: rows, rows later than the limit, and the greatest lateness in whole seconds."""
    lateness_us = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("ingested_at"))
    rows = feed.select(F.to_date("ingested_at").alias("day"), lateness_us.alias("late_us"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("late_us") > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
        F.floor(F.max("late_us") / F.lit(1_000_000)).cast("bigint").alias("max_lateness_seconds"),
    )
