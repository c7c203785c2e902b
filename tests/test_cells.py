"""Cell rules and ciphers: truth table, known answers, round trips."""

from __future__ import annotations

import base64

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellguard.functions.cells import cell_state, has_value, is_eligible, is_shaped, mock_layers
from cellguard.functions.ciphers import MockCipher, aes_ecb, aes_gcm

KEY = "0123456789abcdef"

# Input, has a value, looks like ciphertext, state.
TRUTH = [
    (None, False, False, "null"),
    ("", False, False, "blank"),
    ("   ", False, False, "blank"),
    ("\t\n", False, False, "blank"),
    ("\r", False, False, "blank"),
    ("\xa0", True, False, "plaintext"),
    ("　", True, False, "plaintext"),
    (" a ", True, False, "plaintext"),
    ("010-1234-5678", True, False, "plaintext"),
    ("홍길동", True, False, "plaintext"),
    ("[ENCRYPTED]010-1234-5678", True, False, "protected"),
    ("A1" + "a" * 21, True, False, "plaintext"),
    ("A1" + "a" * 22, True, True, "protected"),
    ("A1" + "a" * 23, True, False, "plaintext"),
    ("A1" + "a" * 22 + "=", True, True, "protected"),
    ("A1" + "=" * 22, True, True, "protected"),
    ("1" * 24, True, False, "plaintext"),
    ("a1" * 12, True, False, "plaintext"),
    ("A" * 24, True, False, "plaintext"),
    ("A1" + "a" * 25 + "\n", True, False, "plaintext"),
    ("Order2024Reference000001", True, True, "protected"),
]


def test_truth_table(spark):
    df = spark.createDataFrame([(v,) for v, *_ in TRUTH], "v string")
    got = df.select(
        "v", has_value("v").alias("h"), is_shaped("v").alias("s"), cell_state("v").alias("st"),
        is_eligible("v").alias("e"),
    ).collect()
    for row, (v, h, s, state) in zip(got, TRUTH):
        assert row["v"] == v
        assert (row["h"], row["s"], row["st"]) == (h, s, state), repr(v)
        assert row["e"] == (state == "plaintext"), repr(v)


def test_parity_mode_encrypts_mock_output(spark):
    df = spark.createDataFrame([("[ENCRYPTED]x",)], "v string")
    row = df.select(is_eligible("v").alias("a"), is_eligible("v", mock_exempt=False).alias("b")).first()
    assert (row["a"], row["b"]) == (False, True)


def test_mock_layers(spark):
    df = spark.createDataFrame(
        [("[ENCRYPTED][ENCRYPTED]x",), ("[ENCRYPTED] [ENCRYPTED]x",), ("x",), (None,)], "v string"
    )
    assert [r[0] for r in df.select(mock_layers("v")).collect()] == [2, 1, 0, None]


# Known answers: AES-128-ECB, PKCS#7, key '0123456789abcdef', standard Base64.
KNOWN = [
    ("010-1234-5678", "w/H40uf187c3AsLNxXTyWw=="),
    ("홍길동", "f1YAjyv+yedM0IBx2VPlDQ=="),
    ("Customer#000000001", "J42ghr0w4IexunkS8cRzfw8cemUAmbZWt+qoip/z03s="),
    ("010-0000-0034", "UFkgvsFt+ZXnDJ+sLHLfyw=="),
]


def test_aes_ecb_known_answers(spark):
    c = aes_ecb(KEY)
    df = spark.createDataFrame([(p,) for p, _ in KNOWN], "v string")
    got = [r[0] for r in df.select(c.encrypt(F.col("v"))).collect()]
    assert got == [k for _, k in KNOWN]


def test_long_values_have_no_line_breaks(spark):
    c = aes_ecb(KEY)
    values = ["x" * n for n in (47, 48, 60, 200)] + ["가" * 40]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", c.encrypt(F.col("v")).alias("ct"), aes_gcm(KEY).encrypt(F.col("v")).alias("g")).collect()
    for r in rows:
        n = len(r["v"].encode("utf-8"))
        assert "\n" not in r["ct"] and "\r" not in r["ct"]
        assert len(r["ct"]) == 4 * -(-16 * (n // 16 + 1) // 3)
        assert len(r["g"]) == 4 * -(-(n + 28) // 3)
        assert len(base64.b64decode(r["g"])) == n + 28


def test_decrypt_guards_blank_and_junk(spark):
    c = aes_ecb(KEY)
    df = spark.createDataFrame([("   ",), ("",), ("A1" + "=" * 22,), ("hello",), (None,), ("w/H40uf187c3AsLNxXTyWw==",)], "v string")
    got = [r[0] for r in df.select(c.reveal(F.col("v"))).collect()]
    assert got == ["   ", "", "A1" + "=" * 22, "hello", None, "010-1234-5678"]


def test_mock_decrypt_removes_one_layer(spark):
    m = MockCipher()
    df = spark.createDataFrame([("[ENCRYPTED][ENCRYPTED]x",), ("x",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(m.reveal(F.col("v"))).collect()] == ["[ENCRYPTED]x", "x", "", None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=80), min_size=1, max_size=40))
def test_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for cipher in (aes_ecb(KEY), aes_gcm(KEY), MockCipher()):
        back = df.select("v", cipher.decrypt(cipher.encrypt(F.col("v"))).alias("w")).collect()
        assert all(r["v"] == r["w"] for r in back)


def test_gcm_is_randomized(spark):
    df = spark.createDataFrame([("same",), ("same",)], "v string")
    cts = [r[0] for r in df.select(aes_gcm(KEY).encrypt(F.col("v"))).collect()]
    assert cts[0] != cts[1]


def test_wrong_key_does_not_open(spark):
    df = spark.createDataFrame([(p,) for p, _ in KNOWN], "v string")
    enc = df.select(aes_ecb(KEY).encrypt(F.col("v")).alias("ct"))
    opened = enc.select(aes_ecb("fedcba9876543210").opens(F.col("ct"))).collect()
    assert not any(r[0] for r in opened)


@pytest.mark.parametrize("bad", [b"short", b"x" * 17])
def test_key_length_checked(bad):
    with pytest.raises(ValueError):
        aes_ecb(bad)
