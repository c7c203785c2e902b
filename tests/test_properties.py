"""Property tests over small generated tables whose cells mix every odd state."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellguard.functions.ciphers import MockCipher, aes_ecb
from cellguard.operators import protect, updates
from compare import spark_rows

# Made-up cells for the tests: every state a half-finished run can leave behind.
ODD_CELLS = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "\t\n", "\r", "\xa0", "　", " \xa0 ", "[ENCRYPTED]", "[ENCRYPTED][ENCRYPTED]x",
                     "Ref2024Account0012345678", "w/H40uf187c3AsLNxXTyWw==", "A1" + "=" * 22, "홍길동", "010-1234-5678 "]),
    st.text(max_size=30),
)
ROWS = st.lists(st.tuples(ODD_CELLS, ODD_CELLS), min_size=1, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
COLS = ["a", "b"]


def table(spark, rows):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id long, a string, b string")


@SETTINGS
@given(ROWS)
def test_protection_is_idempotent_and_keeps_keys(spark, rows):
    df = table(spark, rows)
    once = protect.encrypt_columns(df, COLS)
    assert spark_rows(protect.encrypt_columns(once, COLS)) == spark_rows(once)
    assert sorted(r["id"] for r in once.collect()) == list(range(len(rows)))


@SETTINGS
@given(ROWS)
def test_change_set_then_sparse_update_equals_protection(spark, rows):
    df = table(spark, rows)
    for cipher in (MockCipher(), aes_ecb("0123456789abcdef")):
        changes = protect.change_set(df, ["id"], COLS, cipher)
        applied = updates.apply_changes(df, changes, ["id"], COLS)
        assert spark_rows(applied) == spark_rows(protect.encrypt_columns(df, COLS, cipher))


@SETTINGS
@given(ROWS)
def test_restore_undoes_backup(spark, rows):
    df = table(spark, rows)
    for cipher in (MockCipher(), aes_ecb("0123456789abcdef")):
        backed = protect.backup_columns(df, COLS, cipher)
        restored = protect.restore_from_backup(backed, COLS, drop_backups=True)
        assert spark_rows(restored) == spark_rows(df)


@SETTINGS
@given(ROWS)
def test_decrypt_undoes_protection_of_eligible_cells(spark, rows):
    df = table(spark, rows)
    for cipher in (MockCipher(), aes_ecb("0123456789abcdef")):
        protected = protect.encrypt_columns(df, COLS, cipher)
        mask = protect.eligible_mask(df, COLS)
        flags = df.select("id", *[mask[c].alias(f"e_{c}") for c in COLS])
        back = protect.decrypt_columns(protected, COLS, cipher).join(flags, "id")
        orig = {r["id"]: r for r in df.collect()}
        for r in back.collect():
            for c in COLS:
                if r[f"e_{c}"]:
                    assert r[c] == orig[r["id"]][c]
