"""Laws of the operators and jobs: idempotence, round trips, failure and resume behaviour."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cellguard.functions.ciphers import aes_ecb, aes_gcm
from cellguard.operators import audit, control, feed, keys, protect, updates
from cellguard.operators.audit import Target
from cellguard.operators.feed import merge_feed
from cellguard.operators.key_checks import WrongKey, key_fits
from cellguard.operators.ranges import protect_in_key_ranges, read_progress, read_ranges_output, stage_by_key
from cellguard.plans.common import (
    COLUMN_WIDTHS,
    CUSTOMER_TARGETS,
    KEY_CONF,
    KEY_VARIABLE,
    ORDER_TARGETS,
    TEST_KEY,
    TEST_NEW_KEY,
    USER_TARGETS,
    load,
    session_key,
)
from cellguard.plans.jobs import protect_with_backup, rekey_table, restore_table, store_for
from cellguard.plans.migration import MigrationFailed, MigrationOptions, NoActiveTables, mark_complete, run_migration, run_one_table
from cellguard.plans.store import TableStore, TooWide
from cellguard.plans.updates import merge_feed_into, write_back_table
from cellguard.sources.versions import current_version_path, publish, read_current
from compare import spark_rows


def same(a, b) -> bool:
    return spark_rows(a) == spark_rows(b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encrypt_twice_equals_once(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    df = load(spark, sf_dir, "crm_order")
    once = protect.encrypt_columns(df, ORDER_TARGETS)
    assert same(protect.encrypt_columns(once, ORDER_TARGETS), once)
    assert same(protect.encrypt_columns(df, ORDER_TARGETS, enabled=False), df)


def test_parity_mode_wraps_again(spark, sf_dir):
    df = load(spark, sf_dir, "crm_order").select("order_id", "recipient_name")
    once = protect.encrypt_columns(df, ["recipient_name"], mock_exempt=False)
    twice = protect.encrypt_columns(once, ["recipient_name"], mock_exempt=False)
    joined = once.alias("a").join(twice.alias("b"), "order_id")
    bad = joined.where(
        F.col("a.recipient_name").startswith("[ENCRYPTED]")
        & (F.col("b.recipient_name") != F.concat(F.lit("[ENCRYPTED]"), F.col("a.recipient_name")))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_set_applied_equals_direct_protection(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    df = load(spark, sf_dir, "crm_customer")
    changes = protect.change_set(df, ["customer_id"], CUSTOMER_TARGETS)
    applied = updates.apply_changes(df, changes, ["customer_id"], CUSTOMER_TARGETS)
    assert same(applied, protect.encrypt_columns(df, CUSTOMER_TARGETS))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backup_then_restore_gives_plaintext_back(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    df = load(spark, sf_dir, "tb_user").select("user_id", *USER_TARGETS)
    aes = aes_ecb("0123456789abcdef")
    protected = protect.backup_columns(df, USER_TARGETS, aes, recognise_own=True)
    assert same(protect.backup_columns(protected, USER_TARGETS, aes, recognise_own=True), protected)
    mock = protect.backup_columns(df, USER_TARGETS)
    assert same(protect.backup_columns(mock, USER_TARGETS), mock)
    restored = protect.restore_from_backup(protected, USER_TARGETS, drop_backups=True)
    assert same(restored, df)
    again = protect.restore_from_backup(protect.restore_from_backup(protected, USER_TARGETS), USER_TARGETS)
    assert same(again, protect.restore_from_backup(protected, USER_TARGETS))


def test_bulk_equals_sparse_without_nulls(spark, sf_dir):
    table = load(spark, sf_dir, "crm_order")
    changes = feed.latest_change_per_key(load(spark, sf_dir, "order_feed"), ["recipient_name", "recipient_phone"])
    full = changes.dropna()
    cols = ["recipient_name", "recipient_phone"]
    assert same(updates.bulk_update(table, full, ["order_id"], cols), updates.apply_changes(table, full, ["order_id"], cols))


def test_sparse_and_dense_differ_on_nulls(spark):
    # Made-up rows for the test: one change writes NULL, one row has no change.
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    changes = spark.createDataFrame([(1, None), (3, "z")], "id long, v string")
    assert sorted(updates.apply_changes(table, changes, ["id"], ["v"]).collect()) == [(1, "a"), (2, "b")]
    assert sorted(updates.bulk_update(table, changes, ["id"], ["v"]).collect(), key=lambda r: r[0]) == [(1, None), (2, "b")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_is_idempotent(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    table = load(spark, sf_dir, "crm_order")
    f = load(spark, sf_dir, "order_feed")
    once = feed.merge_feed(table, f)
    assert same(feed.merge_feed(once, f), once)


def test_compact_handles_copies_and_late_rows(spark):
    # Made-up feed rows: a copy, a late row with an older change time, and a delete.
    rows = [
        (1, "2024-01-02 00:00:00", "2024-01-02 00:00:01", "U", "new"),
        (1, "2024-01-02 00:00:00", "2024-01-02 00:00:01", "U", "new"),
        (1, "2024-01-01 00:00:00", "2024-02-01 00:00:00", "U", "stale"),
        (2, "2024-01-01 00:00:00", "2024-01-01 00:00:01", "I", "x"),
        (2, "2024-01-03 00:00:00", "2024-01-03 00:00:01", "D", "x"),
    ]
    df = spark.createDataFrame(rows, "order_id long, updated_at string, ingested_at string, op string, v string")
    df = df.withColumns({c: F.to_timestamp_ntz(c) for c in ("updated_at", "ingested_at")})
    got = {r["order_id"]: (r["op"], r["v"]) for r in feed.compact_feed(df).collect()}
    assert got == {1: ("U", "new"), 2: ("D", "x")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_splits_the_input(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    df = load(spark, sf_dir, "order_item")
    kept, bad = keys.quarantine_bad_keys(df, ["order_id", "product_id"])
    assert same(kept.unionByName(bad.drop("reason")), df)
    assert keys.check_keys(kept, ["order_id", "product_id"], "kept").first()["ok"]


def test_key_ranges_ignore_a_copy_whose_staging_stopped(spark, sf_dir, tmp_path):
    df = load(spark, sf_dir, "crm_order")
    # Half of the table, left behind without the mark of a committed write.
    df.where("order_id % 2 = 0").withColumns({"_pid": F.lit(0), "_pos": F.col("order_id")}).write.partitionBy("_pid").parquet(f"{tmp_path}/_staged/stopped")
    (tmp_path / "_staged" / "stopped" / "_SUCCESS").unlink()
    protect_in_key_ranges(df, "order_id", ORDER_TARGETS, str(tmp_path), 1000)
    assert same(read_ranges_output(spark, str(tmp_path)), protect.encrypt_columns(df, ORDER_TARGETS))


@pytest.mark.parametrize("cipher", [aes_ecb(TEST_KEY), aes_gcm(TEST_KEY)], ids=["ecb", "gcm"])
def test_second_aes_run_changes_nothing(spark, sf_dir, cipher):
    store = store_for(spark, sf_dir, "aes-twice")
    config = store.require("migration_config")
    run_migration(store, MigrationOptions(cipher=cipher, backup=True, tables=["crm_customer"]))
    first = store.require("crm_customer")
    before = spark.createDataFrame(first.collect(), first.schema)
    store.write("migration_config", config)  # queue the finished table again
    again = run_migration(store, MigrationOptions(cipher=cipher, backup=True, tables=["crm_customer"])).first()
    after = store.require("crm_customer")
    assert again["rows_written"] == again["cells_encrypted"] == 0
    assert same(after, before)
    assert after.where(cipher.opens("phone_bak") | cipher.opens("email_bak")).count() == 0


def test_after_a_rotation_only_the_new_key_is_accepted(spark, sf_dir):
    old, new = aes_ecb(TEST_KEY), aes_ecb(TEST_NEW_KEY)
    store = store_for(spark, sf_dir, "rotation")
    config = store.require("migration_config")
    run_migration(store, MigrationOptions(cipher=old, tables=["crm_customer"]))
    rekey_table(store, "crm_customer", ["phone", "email"], old, new)
    store.write("migration_config", config)
    assert run_migration(store, MigrationOptions(cipher=old, tables=["crm_customer"])).first()["problem"] == "key_mismatch"
    assert run_migration(store, MigrationOptions(cipher=new, tables=["crm_customer"])).first()["rows_written"] == 0


def test_every_protecting_write_refuses_another_key(spark, sf_dir, tmp_path):
    right, wrong = aes_ecb(TEST_KEY), aes_ecb(TEST_NEW_KEY)
    store = store_for(spark, sf_dir, "keys")
    protect_with_backup(store, "crm_order", ORDER_TARGETS, right)
    restore_table(store, "crm_order", ORDER_TARGETS)
    df = store.require("crm_order")
    changes = df.select("order_id", *ORDER_TARGETS).limit(0)
    for write in (
        lambda: protect_with_backup(store, "crm_order", ORDER_TARGETS, wrong),
        lambda: merge_feed_into(store, "crm_order", "order_feed", ORDER_TARGETS, wrong),
        lambda: write_back_table(store, "crm_order", changes, ["order_id"], ORDER_TARGETS, wrong),
        lambda: rekey_table(store, "crm_order", ORDER_TARGETS, wrong, right),
        lambda: protect_in_key_ranges(df, "order_id", ORDER_TARGETS, str(tmp_path), 1000, cipher=wrong),
    ):
        with pytest.raises(WrongKey):
            write()
    protect_in_key_ranges(df, "order_id", ORDER_TARGETS, str(tmp_path), 1000, cipher=right)
    assert not key_fits(read_ranges_output(spark, str(tmp_path)), ORDER_TARGETS, wrong)


def test_key_ranges_refuse_cells_over_their_width(spark, sf_dir, tmp_path):
    df = load(spark, sf_dir, "crm_order")
    with pytest.raises(Exception, match="cell over declared width"):
        protect_in_key_ranges(df, "order_id", ORDER_TARGETS, str(tmp_path), 1000, widths={"recipient_phone": 12})
    assert read_progress(spark, str(tmp_path)).isEmpty()


def test_manual_run_of_a_failing_table_raises(spark, sf_dir):
    with pytest.raises(MigrationFailed):
        run_one_table(store_for(spark, sf_dir, "fails"), "order_item")


def test_reports_have_a_row_for_empty_tables_and_columns(spark):
    rows = spark.createDataFrame([(1, None)], "id int, phone string")
    for df in (rows, rows.limit(0)):
        targets = [Target.of("t", df, "id", ["phone"])]
        assert audit.approx_length_quantiles(targets).collect() == [("t", "phone", None, None, None, None)]
        assert audit.approx_distinct_plaintext(targets).collect() == [("t", "phone", 0.0)]
        assert audit.width_overflow_check(targets, {("t", "phone"): 5}).collect() == [("t", "phone", 5, 0, 0, None)]


def test_small_feed_leaves_the_order_table_unshuffled(spark, sf_dir):
    plan = merge_feed(load(spark, sf_dir, "crm_order"), load(spark, sf_dir, "order_feed").limit(5))
    plan.collect()
    assert "BroadcastHashJoin" in plan._jdf.queryExecution().executedPlan().toString()


def test_key_ranges_resume_without_redoing(spark, sf_dir, tmp_path):
    df = load(spark, sf_dir, "crm_order")
    whole = str(tmp_path / "whole")
    parts = str(tmp_path / "parts")
    full = protect_in_key_ranges(df, "order_id", ORDER_TARGETS, whole, 1000, ranges_per_commit=3)
    first = protect_in_key_ranges(df, "order_id", ORDER_TARGETS, parts, 1000, ranges_per_commit=3, stop_after_commits=2)
    assert first.count() == 6
    resumed = protect_in_key_ranges(df, "order_id", ORDER_TARGETS, parts, 1000, ranges_per_commit=3)
    assert same(resumed, full)
    assert same(read_ranges_output(spark, parts), protect.encrypt_columns(df, ORDER_TARGETS))
    assert resumed.groupBy("range_no").count().where("count > 1").count() == 0


def test_failed_write_keeps_previous_version(spark, tmp_path):
    root = str(tmp_path)
    # Made-up rows for the test.
    good = spark.createDataFrame([(1, "a")], "id long, v string")
    publish(good, root, "t")
    before = current_version_path(spark, root, "t")
    failing = good.withColumn("v", F.when(F.col("id") > 0, F.raise_error(F.lit("boom"))).cast("string"))
    with pytest.raises(Exception):
        publish(failing, root, "t")
    assert current_version_path(spark, root, "t") == before
    assert read_current(spark, root, "t").collect() == [(1, "a")]


def _store(spark, sf_dir, tmp_path, name):
    return TableStore(spark, sf_dir, str(tmp_path / name))


def test_migration_stops_at_first_failure_and_keeps_old_data(spark, sf_dir, tmp_path):
    store = _store(spark, sf_dir, tmp_path, "run")
    out = {r["table_name"]: r for r in run_migration(store).collect()}
    assert [t for t, r in sorted(out.items(), key=lambda kv: kv[1]["run_order"])] == [
        "crm_customer", "crm_order", "tb_user", "customer_legacy"
    ]
    assert out["customer_legacy"]["status"] == "FAILED"
    assert "order_item" not in out
    status = {r["target_table_name"]: r["status"] for r in store.require("migration_config").collect()}
    assert status["crm_customer"] == status["crm_order"] == status["tb_user"] == "COMPLETE"
    assert status["customer_legacy"] == "ACTIVE" and status["order_item"] == "ACTIVE"
    assert same(store.require("order_item"), load(spark, sf_dir, "order_item"))
    steps = store.ledger("step_runs").join(store.ledger("job_runs").select("run_id", "job_name"), "run_id")
    assert steps.where(F.col("job_name") == "migrationJob").select("run_id").distinct().count() >= 1


def test_rerun_writes_nothing_new(spark, sf_dir, tmp_path):
    store = _store(spark, sf_dir, tmp_path, "rerun")
    first = {r["table_name"]: r for r in run_migration(store).collect()}
    protected = spark_rows(store.require("crm_order"))
    cfg = store.require("migration_config")
    for t in ("crm_customer", "crm_order", "tb_user"):
        cfg = control.reactivate_complete_tables(cfg, t)
    store.write("migration_config", cfg)
    again = {r["table_name"]: r for r in run_migration(store, MigrationOptions(rerun=True)).collect()}
    assert first["crm_order"]["rows_written"] > 0
    for t in ("crm_customer", "crm_order", "tb_user"):
        assert again[t]["rows_written"] == 0 and again[t]["status"] == "COMPLETE"
    assert spark_rows(store.require("crm_order")) == protected
    reruns = store.ledger("job_runs").where(F.array_contains(F.col("parameters.key"), "rerun"))
    assert reruns.count() == 1


def test_dry_run_changes_nothing(spark, sf_dir, tmp_path):
    store = _store(spark, sf_dir, tmp_path, "dry")
    dry = spark_rows(run_migration(store, MigrationOptions(dry_run=True)))
    assert not os.path.exists(tmp_path / "dry")
    real = spark_rows(run_migration(_store(spark, sf_dir, tmp_path, "real")))
    # The last two columns (problem, status_updated) differ by design: a dry run updates no status.
    assert [r[:-2] for r in dry] == [r[:-2] for r in real]


def test_no_active_table_fails_the_run(spark, sf_dir, tmp_path):
    store = _store(spark, sf_dir, tmp_path, "none")
    cfg = store.require("migration_config").withColumn("status", F.lit("INACTIVE"))
    store.write("migration_config", cfg)
    with pytest.raises(NoActiveTables):
        run_migration(store)



def test_width_overflow_fails_the_table_before_writing(spark, sf_dir, tmp_path):
    store = _store(spark, sf_dir, tmp_path, "widths")
    out = {r["table_name"]: r for r in run_migration(store, MigrationOptions(widths=COLUMN_WIDTHS)).collect()}
    assert out["crm_customer"]["status"] == "FAILED" and out["crm_customer"]["problem"] == "width_overflow"
    assert len(out) == 1
    assert same(store.require("crm_customer"), load(spark, sf_dir, "crm_customer"))


def test_rerun_under_another_key_is_refused(spark, sf_dir, tmp_path):
    key_a, key_b = aes_ecb("0123456789abcdef"), aes_ecb("fedcba9876543210")
    store = _store(spark, sf_dir, tmp_path, "keys")
    first = run_migration(store, MigrationOptions(cipher=key_a, tables=["crm_customer"])).first()
    assert first["status"] == "COMPLETE"
    protected = spark_rows(store.require("crm_customer"))
    store.write("migration_config", control.reactivate_complete_tables(store.require("migration_config"), "crm_customer"))
    wrong = run_migration(store, MigrationOptions(cipher=key_b, tables=["crm_customer"])).first()
    assert (wrong["status"], wrong["problem"]) == ("FAILED", "key_mismatch")
    assert spark_rows(store.require("crm_customer")) == protected
    right = run_migration(store, MigrationOptions(cipher=key_a, tables=["crm_customer"], rerun=True)).first()
    assert right["status"] == "COMPLETE"


def test_range_batches_read_only_their_partitions(spark, sf_dir, tmp_path):
    staged_path = str(tmp_path / "staged")
    stage_by_key(load(spark, sf_dir, "crm_order"), "order_id", staged_path, partitions=8)
    batch = spark.read.parquet(staged_path).where(F.col("_pid").isin([2, 3]))
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "_pid" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_manual_run_of_inactive_table_changes_nothing(spark, sf_dir, tmp_path):
    store = _store(spark, sf_dir, tmp_path, "inactive")
    out = run_one_table(store, "order_feed")
    assert same(out, load(spark, sf_dir, "order_feed"))
    assert not os.path.exists(tmp_path / "inactive")


def test_every_write_keeps_declared_widths(spark, sf_dir, tmp_path):
    store = TableStore(spark, sf_dir, str(tmp_path / "narrow"), widths=COLUMN_WIDTHS)
    with pytest.raises(TooWide):
        protect_with_backup(store, "tb_user", USER_TARGETS)
    assert same(store.require("tb_user"), load(spark, sf_dir, "tb_user"))
    roomy = TableStore(spark, sf_dir, str(tmp_path / "roomy"), widths={("tb_user", "mobile_no"): 500})
    assert same(protect_with_backup(roomy, "tb_user", USER_TARGETS), protect.backup_columns(load(spark, sf_dir, "tb_user"), USER_TARGETS))


def test_finished_tables_without_control_row_are_reported(spark, sf_dir, tmp_path, caplog):
    store = _store(spark, sf_dir, tmp_path, "outcomes")
    before = {r["target_table_name"]: r["status"] for r in store.require("migration_config").collect()}
    # Made-up outcomes of a run.
    outcomes = spark.createDataFrame([("crm_order", True), ("tb_user", False), ("nowhere", True)], "table_name string, succeeded boolean")
    assert mark_complete(store, outcomes) == ["nowhere"]
    assert "nowhere" in caplog.text
    after = {r["target_table_name"]: r["status"] for r in store.require("migration_config").collect()}
    assert after == before | {"crm_order": "COMPLETE"}


def test_purging_backups_twice_equals_once(spark, sf_dir):
    df = load(spark, sf_dir, "tb_user")
    once = protect.purge_backups(df, USER_TARGETS)
    assert same(protect.purge_backups(once, USER_TARGETS), once)
    assert once.where("name_bak is null").count() > df.where("name_bak is null").count()


def test_encrypting_queries_need_a_key(spark, monkeypatch):
    monkeypatch.delenv(KEY_VARIABLE)
    session = spark.newSession()
    with pytest.raises(LookupError):
        session_key(session)
    session.conf.set(KEY_CONF, "fedcba9876543210")
    assert session_key(session) == TEST_NEW_KEY
