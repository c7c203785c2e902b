"""Queries DuckDB cannot state (AES), checked against a brute-force version built on OpenSSL."""

from __future__ import annotations

import base64
import os
import re
import shutil
import subprocess

import pytest
from pyspark.sql import functions as F

from cellguard.functions.ciphers import aes_gcm
from cellguard.plans import cells as cell_queries
from cellguard.plans.common import CUSTOMER_TARGETS, load

KEY_HEX = b"0123456789abcdef".hex()
PREFIX = "[ENCRYPTED]"
B64_RUN = re.compile(r"[A-Za-z0-9+/=]{24,}")

pytestmark = pytest.mark.skipif(shutil.which("openssl") is None, reason="needs the openssl command")


def openssl_encrypt(value: str) -> str:
    out = subprocess.run(
        ["openssl", "enc", "-aes-128-ecb", "-K", KEY_HEX, "-base64", "-A"],
        input=value.encode("utf-8"), capture_output=True, check=True,
    )
    return out.stdout.decode().strip()


def openssl_decrypts(value: str) -> bool:
    """Whole value Base64, decodes, decrypts with valid padding to valid UTF-8."""
    if not B64_RUN.fullmatch(value):
        return False
    try:
        raw = base64.b64decode(value, validate=True)
    except ValueError:
        return False
    if not raw or len(raw) % 16:
        return False
    out = subprocess.run(["openssl", "enc", "-d", "-aes-128-ecb", "-K", KEY_HEX], input=raw, capture_output=True)
    if out.returncode != 0:
        return False
    try:
        out.stdout.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def has_value(v) -> bool:
    return v is not None and any(ord(ch) > 0x20 for ch in v)


def shaped(v) -> bool:
    return (
        v is not None
        and B64_RUN.fullmatch(v) is not None
        and (len(v) % 4 == 0 or v.endswith("="))
        and re.search("[A-Z]", v) is not None
        and re.search("[0-9]", v) is not None
    )


def eligible(v) -> bool:
    return has_value(v) and not v.startswith(PREFIX) and not shaped(v)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_aes_encryption_matches_openssl(spark, small_dir):
    original = {r["customer_id"]: r for r in load(spark, small_dir, "crm_customer").collect()}
    got = {r["customer_id"]: r for r in cell_queries.encrypt_columns_aes(spark, small_dir).collect()}
    assert got.keys() == original.keys()
    for k, row in original.items():
        for c in row.asDict():
            v = row[c]
            want = openssl_encrypt(v) if c in CUSTOMER_TARGETS and eligible(v) else v
            assert got[k][c] == want, (k, c)


def test_gcm_round_trip_and_shape(spark, small_dir):
    original = load(spark, small_dir, "crm_customer")
    protected = cell_queries.encrypt_columns_gcm(spark, small_dir)
    gcm = aes_gcm(b"0123456789abcdef")
    joined = original.alias("o").join(protected.alias("p"), "customer_id").collect()
    assert len(joined) == original.count()
    back = protected.select("customer_id", *[gcm.decrypt(F.col(c)).alias(c) for c in CUSTOMER_TARGETS])
    plain = {r["customer_id"]: r for r in back.collect()}
    orig = {r["customer_id"]: r for r in original.collect()}
    prot = {r["customer_id"]: r for r in protected.collect()}
    for k, row in orig.items():
        for c in CUSTOMER_TARGETS:
            v = row[c]
            if eligible(v):
                n = len(v.encode("utf-8"))
                assert len(prot[k][c]) == 4 * -(-(n + 28) // 3)
                assert plain[k][c] == v
            else:
                assert prot[k][c] == v
        assert prot[k]["address"] == row["address"] and prot[k]["customer_name"] == row["customer_name"]


def test_detector_disagreement_matches_brute_force(spark, small_dir):
    want = set()
    for table, key, cols in (
        ("crm_customer", "customer_id", ("phone", "email")),
        ("crm_order", "order_id", ("recipient_phone", "recipient_name")),
        ("tb_user", "user_id", ("name", "mobile_no")),
    ):
        for r in load(spark, small_dir, table).collect():
            for c in cols:
                v = r[c]
                s, d = shaped(v), (v is not None and openssl_decrypts(v))
                if s != d:
                    want.add((table, r[key], c, s, d))
    got = {tuple(r) for r in cell_queries.detector_disagreement(spark, small_dir).collect()}
    assert got == want
