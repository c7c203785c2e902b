"""Streaming restarts, estimates against exact answers, the learned detector and plan shapes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cellguard.functions.cells import is_eligible
from cellguard.operators import audit, detector, protect
from cellguard.plans import cells as cell_queries
from cellguard.plans.common import ORDER_TARGETS, load, pii_targets
from cellguard.sources.versions import read_current
from cellguard.streaming import feed_jobs
from compare import spark_rows

TARGETS = ("recipient_name", "recipient_phone")


def _split_feed(spark, sf_dir, folder, parts):
    """Write the feed as several files so a stream sees several arrivals."""
    feed = load(spark, sf_dir, "order_feed")
    chunks = feed.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks):
        chunk.write.parquet(os.path.join(folder, f"part{i}"))
    return feed


def test_incremental_restart_neither_repeats_nor_skips(spark, sf_dir, tmp_path):
    src = str(tmp_path / "src")
    feed = _split_feed(spark, sf_dir, src, 4)
    schema = feed.schema
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first_two = f"{src}/part[01]"
    feed_jobs.protect_feed(feed_jobs.read_feed_stream(spark, first_two, schema), TARGETS, out, ck)
    feed_jobs.protect_feed(feed_jobs.read_feed_stream(spark, first_two, schema), TARGETS, out, ck)
    everything = f"{src}/part*"
    feed_jobs.protect_feed(feed_jobs.read_feed_stream(spark, everything, schema), TARGETS, out, ck)
    want = protect.encrypt_columns(feed, TARGETS)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(want)


def test_dedupe_drops_copies_across_restarts(spark, sf_dir, tmp_path):
    src = str(tmp_path / "src")
    feed = _split_feed(spark, sf_dir, src, 3)
    # Made-up redelivery: every row again, arriving after a restart.
    feed.write.parquet(os.path.join(src, "part9"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed_jobs.dedupe_feed(feed_jobs.read_feed_stream(spark, f"{src}/part[0-2]", feed.schema), out, ck)
    feed_jobs.dedupe_feed(feed_jobs.read_feed_stream(spark, f"{src}/part*", feed.schema), out, ck)
    assert spark_rows(feed_jobs.read_distinct_feed(spark, out, feed.schema)) == spark_rows(feed.distinct())


def test_streaming_audit_counts_every_row(spark, sf_dir, tmp_path):
    src = str(tmp_path / "src")
    feed = _split_feed(spark, sf_dir, src, 3)
    root = str(tmp_path / "audit")
    stream = feed_jobs.read_feed_stream(spark, f"{src}/part*", feed.schema, max_files_per_trigger=1)
    feed_jobs.audit_feed(stream, TARGETS, root, str(tmp_path / "ck"))
    got = {(r["column_name"], r["state"]): r["cells"] for r in read_current(spark, root, "feed_audit").collect()}
    assert sum(got.values()) == 2 * feed.count()


def test_approximations_within_bounds(spark, sf_dir):
    est = {(r["table_name"], r["column_name"]): r for r in cell_queries.approx_distinct_plaintext(spark, sf_dir).collect()}
    qs = {(r["table_name"], r["column_name"]): r for r in cell_queries.approx_length_quantiles(spark, sf_dir).collect()}
    for t in pii_targets(spark, sf_dir):
        for c in t.columns:
            exact = t.df.where(is_eligible(F.col(c))).select(c).distinct().count()
            got = est[(t.name, c)]["approx_distinct"]
            assert (got == 0) if exact == 0 else abs(got - exact) <= 0.05 * exact
            lengths = sorted(r[0] for r in t.df.where(F.col(c).isNotNull()).select(F.octet_length(c)).collect())
            n = len(lengths)
            row = qs[(t.name, c)]
            assert row["max_length"] == lengths[-1]
            for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                lo = lengths[max(0, int((p - 0.01) * n) - 1)]
                hi = lengths[min(n - 1, int((p + 0.01) * n))]
                assert lo <= row[name] <= hi


def test_detector_beats_shape_test_on_held_out_cells(spark, sf_dir):
    test = {r["split"]: r for r in cell_queries.learned_ciphertext_detector(spark, sf_dir).collect()}["test"]
    assert test["accuracy"] > 0.99
    assert test["false_alarms"] < test["shape_test_false_alarms"]
    assert test["missed"] < test["shape_test_missed"]


def test_detector_knows_readable_codes_from_ciphertext(spark, sf_dir):
    verdicts = cell_queries.detector_scores(spark, sf_dir)
    cells = [
        audit.unpack_cells(t.df, t.keys, t.columns).select(F.lit(t.name).alias("table_name"), F.col(t.keys[0]).alias("row_key"), "column_name", "value")
        for t in pii_targets(spark, sf_dir)
    ]
    judged = cells[0].union(cells[1]).union(cells[2]).join(verdicts, ["table_name", "row_key", "column_name"])
    codes = judged.where("shaped and value like 'Ref20%'").agg(F.count("*"), F.count_if("is_ciphertext")).first()
    assert codes[0] > 0 and codes[1] < codes[0] / 10
    sealed = judged.where("shaped and value not like 'Ref20%'").agg(F.count("*"), F.count_if("is_ciphertext")).first()
    assert sealed[1] > 0.95 * sealed[0]


def test_protection_plan_has_no_shuffle_and_no_python(spark, sf_dir):
    df = cell_queries.encrypt_columns(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_audit_reads_only_target_columns(spark, sf_dir):
    df = audit.audit_encryption([audit.Target.of("crm_order", load(spark, sf_dir, "crm_order"), ["order_id"], ORDER_TARGETS)])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "delivery_address" not in plan


def test_protect_feed_as_a_running_service(spark, sf_dir, tmp_path):
    src = str(tmp_path / "src")
    feed = _split_feed(spark, sf_dir, src, 2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = feed_jobs.read_feed_stream(spark, f"{src}/part*", feed.schema)
    query = feed_jobs.protect_feed(stream, TARGETS, out, ck, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark_rows(spark.read.parquet(out)) == spark_rows(protect.encrypt_columns(feed, TARGETS))
