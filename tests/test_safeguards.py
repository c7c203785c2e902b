"""Nightly loads, searches, proofs and other safeguards: restarts, wrong keys and made-up faults."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellguard.functions import sql_text
from cellguard.functions.bound import BoundCipher, moved_cells, place
from cellguard.functions.ciphers import aes_ecb, aes_gcm
from cellguard.operators.copies import unregistered_copies
from cellguard.operators.feed import load_newest, newest_versions
from cellguard.operators.key_checks import WrongKey, key_fits, with_key_check
from cellguard.operators.name_index import NameIndex, orders_naming
from cellguard.operators.proofs import compare_by_month
from cellguard.operators.ranges import protect_in_key_ranges, read_ranges_output
from cellguard.operators.updates import apply_changes
from cellguard.plans import arrivals, jobs, safeguards
from cellguard.plans.common import ORDER_TARGETS, TEST_KEY, TEST_NEW_KEY, load
from cellguard.plans.migration import MigrationOptions, run_migration
from cellguard.plans.store import TableStore
from cellguard.session import new_workspace
from cellguard.sources import buckets
from cellguard.streaming import feed_jobs
from compare import duck_rows, duck_views, spark_rows

FEEDS = ["order_feed_1", "order_feed_2", "order_feed_3"]


class Stopped(Exception):
    pass


class FaultyStore(TableStore):
    """A store whose n-th write stops the job, before or after it took place."""

    fault = (0, False)
    writes = 0

    def _fail(self, after: bool) -> None:
        if (self.writes, after) == self.fault:
            raise Stopped

    def write(self, name, df, widths=None):
        self.writes += 1
        self._fail(False)
        path = super().write(name, df, widths)
        self._fail(True)
        return path

    def append_ledger(self, name, df):
        self.writes += 1
        self._fail(False)
        super().append_ledger(name, df)
        self._fail(True)


def faulty(spark, folder, fault):
    store = FaultyStore(spark, folder, new_workspace(spark, "faulty"))
    store.fault = fault
    return store


LOADED_ORDERS_SQL = """
WITH f AS (SELECT 1 AS r, * FROM order_feed_1 UNION ALL SELECT 2, * FROM order_feed_2 UNION ALL SELECT 3, * FROM order_feed_3),
n AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY order_id
  ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, r, op = 'D' DESC) = 1)
SELECT order_id, total_amount, updated_at FROM crm_order WHERE order_id NOT IN (SELECT order_id FROM n)
UNION ALL SELECT order_id, total_amount, updated_at FROM n WHERE op <> 'D'
"""


@pytest.mark.parametrize("fault", [(0, False), (1, True), (2, False), (2, True), (3, False), (3, True), (5, True)])
def test_nightly_load_goes_on_after_a_stop_anywhere(spark, data_root, fault):
    folder = os.path.join(data_root, "odd")
    store = faulty(spark, folder, fault)
    if fault[0]:
        with pytest.raises(Stopped):
            arrivals.load_arrivals(store, "crm_order", FEEDS, ORDER_TARGETS)
    counts = arrivals.load_arrivals(store, "crm_order", FEEDS, ORDER_TARGETS)
    con = duck_views(folder, ["crm_order", *FEEDS])
    assert spark_rows(counts) == duck_rows(con, arrivals.NIGHTLY_ORDER_LOAD_SQL)
    orders = store.require("crm_order")
    assert spark_rows(orders.select("order_id", "total_amount", "updated_at")) == duck_rows(con, LOADED_ORDERS_SQL)
    # Nothing is left to load.
    before = store.writes
    arrivals.load_arrivals(store, "crm_order", FEEDS, ORDER_TARGETS)
    assert store.writes == before


def test_orders_without_news_are_not_shuffled(spark):
    held = spark.range(0, 500, 1, 1).selectExpr("id as order_id", "timestamp'2025-01-01' as updated_at")
    arrived = spark.range(490, 510).selectExpr("id as order_id", "timestamp'2025-01-02' as updated_at", "timestamp'2025-01-02' as ingested_at", "'U' as op")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged, changes = load_newest(held, arrived, newest_versions(None, arrived, held, 1), 1)
        ids = [r["order_id"] for r in merged.collect()]
        assert ids[:490] == list(range(490)) and sorted(ids[490:]) == list(range(490, 510))  # a shuffle would change their order
        assert tuple(changes.first()) == (10, 10, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


AUDIT_SQL = """
WITH f AS (SELECT 1 AS r, * FROM order_feed_1 UNION ALL SELECT 2, * FROM order_feed_2 UNION ALL SELECT 3, * FROM order_feed_3),
c AS (SELECT r, order_date, 'recipient_name' AS c, recipient_name AS v FROM f UNION ALL SELECT r, order_date, 'recipient_phone', recipient_phone FROM f)
SELECT n AS run_no, CAST(date_trunc('month', order_date) AS DATE) AS month, c, count(*), count(*) FILTER (WHERE {eligible}), count(DISTINCT v) FILTER (WHERE {eligible})
FROM (SELECT unnest([1, 2, 3]) AS n) JOIN c ON r <= n GROUP BY 1, 2, 3
"""


@pytest.mark.parametrize("fault", [(0, False), (1, True), (3, True), (4, False)])
def test_arrival_audit_equals_a_full_audit(spark, sf_dir, fault):
    store = faulty(spark, sf_dir, fault)
    if fault[0]:
        with pytest.raises(Stopped):
            arrivals.audit_arrivals(store, FEEDS, ["recipient_name", "recipient_phone"])
    got = spark_rows(arrivals.audit_arrivals(store, FEEDS, ["recipient_name", "recipient_phone"]))
    want = duck_rows(duck_views(sf_dir, FEEDS), AUDIT_SQL.format(eligible=sql_text.is_eligible("v")))
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert all(abs(g[5] - w[5]) <= 0.05 * w[5] for g, w in zip(got, want))


def test_lost_status_updates_are_made_up_for(spark, sf_dir):
    # The third write is the ledger row of the first step; the control table's is the fourth.
    store = faulty(spark, sf_dir, (4, False))
    with pytest.raises(Stopped):
        run_migration(store)
    steps = jobs.settle_run(store).collect()
    assert [r["outcome"] for r in steps] == ["marked_complete"]
    status = {r["target_table_name"]: r["status"] for r in store.require("migration_config").collect()}
    assert status[steps[0]["table_name"]] == "COMPLETE"
    run_migration(store, MigrationOptions(rerun=True))
    last = store.ledger("job_runs").orderBy(F.desc("run_id")).limit(2).collect()
    assert [r["status"] for r in last][1] == "STARTED" and last[0]["end_time"] is not None


def test_key_ranges_refuse_another_key_after_a_stop(spark, sf_dir):
    root, orders = new_workspace(spark, "ranges"), load(spark, sf_dir, "crm_order")
    first, second = aes_ecb(TEST_KEY), aes_ecb(TEST_NEW_KEY)
    protect_in_key_ranges(orders, "order_id", ORDER_TARGETS, root, 2_000, cipher=first, ranges_per_commit=1, stop_after_commits=2)
    with pytest.raises(WrongKey):
        protect_in_key_ranges(orders, "order_id", ORDER_TARGETS, root, 2_000, cipher=second)
    protect_in_key_ranges(orders, "order_id", ORDER_TARGETS, root, 2_000, cipher=first)
    assert read_ranges_output(spark, root).count() == orders.count()


def test_streams_refuse_another_key_and_know_their_own_ciphertext(spark, sf_dir):
    root = new_workspace(spark, "feed")
    feed = load(spark, sf_dir, "order_feed_1").limit(500)
    once = aes_gcm(TEST_KEY)
    feed.withColumn("recipient_name", once.encrypt("recipient_name")).write.parquet(f"{root}/in")
    source = feed_jobs.read_feed_stream(spark, f"{root}/in", feed.schema)
    feed_jobs.protect_feed(source, ["recipient_name"], f"{root}/out", f"{root}/progress", once)
    twice = spark.read.parquet(f"{root}/out").where(once.opens(once.decrypt("recipient_name")))
    assert twice.count() == 0
    with pytest.raises(WrongKey):
        feed_jobs.protect_feed(source, ["recipient_name"], f"{root}/out", f"{root}/progress", aes_gcm(TEST_NEW_KEY))


# Sample vectors published with the standard: key, tweak, digits, result.
KEY = "2B7E151628AED2A6ABF7158809CF4F3C"
LONGER = KEY + "EF4359D8D580AA4F"
VECTORS = [
    (KEY, "", "0123456789", "2433477484"),
    (KEY, "39383736353433323130", "0123456789", "6124200773"),
    (LONGER, "", "0123456789", "2830668132"),
    (LONGER + "7F036D6F04FC6A94", "", "0123456789", "6657667009"),
]


def test_copies_are_found_whatever_holds_them(spark):
    config = spark.createDataFrame([("a", " x ,,y", "INACTIVE")], "target_table_name string, target_column_name string, status string")
    a = spark.createDataFrame([("Ann", "[ENCRYPTED]Bob", "ann", 1), ("--", None, " Ann\t", 2)] + [("Ann", "Bob", "Bob", 3)] * 200, "x string, y string, z string, n int")
    b = spark.createDataFrame([("Bob",), ("[ENCRYPTED]Ann",), ("--",), (None,)], "w string")
    got = {tuple(r) for r in unregistered_copies({"a": a, "b": b, "none": spark.range(3)}, config).collect()}
    assert got == {("a", "x", "a", "z", 1), ("a", "y", "a", "z", 200), ("a", "y", "b", "w", 1)}


def test_a_proof_sees_lost_doubled_and_changed_rows(spark):
    rows = [(m * 100 + i, f"2024-{m:02}-05", None if i % 3 else "") for m in range(1, 7) for i in range(5)] + [(1, None, "x")]
    expected = spark.createDataFrame(rows, "id long, day string, v string").withColumn("day", F.col("day").cast("date"))
    lost, doubled = expected.where("id != 200"), expected.where("id = 301")
    written = lost.union(doubled).withColumn("v", F.when(F.col("id") == 401, "").otherwise(F.col("v"))).where("day is null or month(day) != 5")
    written = written.repartition(5)
    got = {str(r["month"]): (r["rows_expected"], r["rows_written"], r["intact"]) for r in compare_by_month(expected, written, "day").collect()}
    assert got == {
        "2024-01-01": (5, 5, True), "2024-02-01": (5, 4, False), "2024-03-01": (5, 6, False), "2024-04-01": (5, 5, False),
        "2024-05-01": (5, 0, False), "2024-06-01": (5, 5, True), "None": (1, 1, True),
    }


def test_only_an_intact_table_is_marked_complete(spark, sf_dir):
    store = jobs.store_for(spark, sf_dir, "proof")
    orders = store.require("crm_order")
    fewer = orders.where(F.col("order_id") != orders.agg(F.max("order_id")).first()[0])
    store.write("crm_order", fewer)
    status = "target_table_name = 'crm_order' and status = 'COMPLETE'"
    safeguards.complete_if_intact(store, "crm_order", orders, "order_date")
    assert store.require("migration_config").where(status).isEmpty()
    safeguards.complete_if_intact(store, "crm_order", fewer, "order_date")
    assert not store.require("migration_config").where(status).isEmpty()


def test_a_retention_run_that_stopped_goes_on(spark, sf_dir):
    whole = safeguards.expire_personal_data(spark, sf_dir)
    store = faulty(spark, sf_dir, (2, True))
    with pytest.raises(Stopped):
        safeguards.expire_customers(store, "2025-01-01")
    assert spark_rows(safeguards.expire_customers(store, "2025-01-01")) == spark_rows(whole)
    for table in ("crm_order", "order_feed"):
        left = store.require(table).join(whole, "customer_id", "left_semi").where("coalesce(recipient_name, recipient_phone, delivery_address) is not null")
        assert left.isEmpty() and store.require(table).count() == load(spark, sf_dir, table).count()
    assert store.require("crm_customer").join(whole, "customer_id", "left_semi").isEmpty()


def test_names_are_found_and_tags_tell_nothing(spark):
    # Made-up names: one common name, spellings that count as equal, and cells without a name.
    names = ["Ann Lee"] * 300 + [f"Name {i}" for i in range(100)] + [" ANN lee", "1234", None, "José"]
    orders = spark.createDataFrame([(i, 1 if i % 2 else None, n) for i, n in enumerate(names)], "order_id long, customer_id long, recipient_name string")
    people = spark.createDataFrame([(1, "ann lee "), (2, "Ann Lee"), (3, "Nobody"), (4, "1234"), (5, "José")], "customer_id long, customer_name string")
    index = NameIndex.sized_for(orders, "recipient_name", aes_gcm(TEST_KEY), TEST_KEY)
    stored = index.protect(orders, "recipient_name").checkpoint()
    assert sorted(map(tuple, orders_naming(people, stored, index).collect())) == [(1, 301, 151), (2, 301, 301), (5, 1, 1)]
    tags = stored.where("order_id < 300").select("recipient_name_tag").distinct().count()
    shared = stored.where("order_id between 300 and 399").groupBy("recipient_name_tag").count().where("count > 1").count()
    assert tags > 4 and shared > 5


def test_bound_ciphertext_opens_only_at_home(spark):
    cipher = BoundCipher(TEST_KEY)
    df = spark.createDataFrame([(1, "same", "a"), (2, "same", None)], "id long, v string, w string")
    here = place("t", "v", ["id"])
    stored = df.withColumn("v", cipher.encrypt("v", here)).checkpoint()
    assert [r[0] for r in stored.select(cipher.decrypt("v", here)).collect()] == ["same", "same"]
    assert moved_cells(stored, "t", ["id"], ["v", "w"], cipher).isEmpty()
    copied = stored.withColumn("w", F.first("v").over(Window.orderBy("id")))
    assert copied.where(cipher.decrypt("w", place("t", "w", ["id"])).isNotNull()).isEmpty()
    got = sorted(map(tuple, moved_cells(copied, "t", ["id"], ["v", "w"], cipher).collect()))
    assert got == [(1, "w", ["1"], "v"), (2, "w", ["1"], "v")]


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_bucketed_updates_shuffle_the_changes_only(spark, sf_dir, partitions):
    orders, root = load(spark, sf_dir, "crm_order"), new_workspace(spark, "buckets")
    orders = with_key_check(orders, ["recipient_name"], aes_ecb(TEST_KEY))
    buckets.write_bucketed(orders.repartition(16, "order_id"), f"{root}/1", "order_id", 16)
    changes = orders.where("order_id % 3 = 0").select("order_id", F.lit("new").alias("status"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = buckets.updated_rows(buckets.read_bucketed(spark, f"{root}/1", "order_id"), changes, "order_id", ["status"])
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert text.count("Exchange") == 1 and "Exchange" not in text.split("FileScan")[0]
        written = buckets.update_bucketed(spark, f"{root}/1", f"{root}/2", changes, "order_id", ["status"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert spark_rows(written) == spark_rows(apply_changes(orders, changes, ["order_id"], ["status"]))
    assert key_fits(written, ["recipient_name"], aes_ecb(TEST_KEY)) and not key_fits(written, ["recipient_name"], aes_ecb(TEST_NEW_KEY))


def test_late_copies_are_dropped_without_state(spark, sf_dir):
    root, feed = new_workspace(spark, "distinct"), load(spark, sf_dir, "order_feed")
    for n, name in enumerate(FEEDS):
        load(spark, sf_dir, name).write.parquet(f"{root}/in/{n}")
        source = feed_jobs.read_feed_stream(spark, f"{root}/in/*", feed.schema, max_files_per_trigger=1)
        query = feed_jobs.dedupe_feed(source, f"{root}/out", f"{root}/progress", arrived="ingested_at")
        assert not query.lastProgress["stateOperators"]
    got = feed_jobs.read_distinct_feed(spark, f"{root}/out", feed.schema)
    assert spark_rows(got) == spark_rows(feed.distinct())
