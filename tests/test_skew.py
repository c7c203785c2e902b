"""Skew: a key holding a third of all rows is combined map-side and gives correct results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellguard.operators import exposure, feed, keys, updates


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hot_feed(spark, n=3000):
    # Made-up feed for the test: order 1 holds a third of all rows, with copies.
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        order = 1 if i % 3 == 0 else i
        rows.append((order, base + dt.timedelta(minutes=i % 97), base + dt.timedelta(minutes=i), "U", f"name{i % 7}"))
    rows += rows[:50]
    return spark.createDataFrame(rows, "order_id long, updated_at timestamp_ntz, ingested_at timestamp_ntz, op string, v string")


def test_newest_per_key_with_a_hot_key(spark):
    df = _hot_feed(spark)
    got = {r["order_id"]: (r["updated_at"], r["ingested_at"]) for r in feed.compact_feed(df).collect()}
    want = {}
    for r in df.collect():
        key = (r["updated_at"], r["ingested_at"])
        if r["order_id"] not in want or key > want[r["order_id"]]:
            want[r["order_id"]] = key
    assert got == want
    assert "partial_max" in _plan(feed.compact_feed(df))


def test_key_checks_with_a_hot_key(spark):
    df = _hot_feed(spark)
    row = keys.check_keys(df, ["order_id"], "feed").first()
    counts = {}
    for r in df.collect():
        counts[r["order_id"]] = counts.get(r["order_id"], 0) + 1
    assert row["duplicate_key_rows"] == sum(n for n in counts.values() if n > 1)
    assert "partial_count" in _plan(keys.check_keys(df, ["order_id"], "feed"))
    kept, bad = keys.quarantine_bad_keys(df, ["order_id"])
    assert kept.count() + bad.count() == df.count()
    assert bad.where(F.col("order_id") == 1).count() == counts[1]


def test_exposure_with_a_hot_customer(spark):
    # Made-up tables for the test: customer 1 owns a third of all orders.
    orders = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else i % 50, f"010-{i:04d}", "Kim") for i in range(3000)],
        "order_id long, customer_id long, recipient_phone string, recipient_name string",
    )
    customers = spark.createDataFrame([(i, f"010-{i:04d}", None) for i in range(60)], "customer_id long, phone string, email string")
    got = {r["customer_id"]: r for r in exposure.customer_exposure(customers, orders).collect()}
    assert got[1]["orders"] == 1000 + sum(1 for i in range(3000) if i % 3 and i % 50 == 1)
    assert got[1]["order_cells"] == 2 * got[1]["orders"]
    assert "partial_sum" in _plan(exposure.customer_exposure(customers, orders))


def test_sparse_update_with_hot_change_key(spark):
    df = _hot_feed(spark)
    changes = feed.latest_change_per_key(df, ["v"])
    table = spark.createDataFrame([(1, "old"), (-2, "old")], "order_id long, v string")
    out = {r["order_id"]: r["v"] for r in updates.apply_changes(table, changes, ["order_id"], ["v"]).collect()}
    newest = max((r for r in df.collect() if r["order_id"] == 1), key=lambda r: (r["ingested_at"], r["v"]))
    assert out[1] == newest["v"] and out[-2] == "old"
