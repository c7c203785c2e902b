"""Ciphers as Column -> Column functions.

A cipher has three parts, all built from Spark's own functions so the work
runs in the JVM with no Python worker:

* ``encrypt(c)`` - the protected form of a cell;
* ``decrypt(c)`` - the plaintext, or NULL when this cipher cannot open the cell;
* ``opens(c)`` - whether ``decrypt`` succeeds.

``MockCipher`` only prepends ``[ENCRYPTED]``; it protects nothing and exists
for exact, readable tests and dry rehearsals.
``AesCipher`` uses ``aes_encrypt`` / ``try_aes_decrypt``: ECB with PKCS#7
padding is deterministic (equal plaintexts stay joinable), GCM is randomized
and authenticated.  Ciphertext is standard Base64 of the bytes, with the
line breaks Spark's ``base64`` inserts after 76 characters removed.

A caller with an external cipher library can subclass ``Cipher`` and wrap the
library in a scalar ``pandas_udf``; the library never needs it for AES.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellguard.functions.cells import BASE64_RUN, MOCK_PREFIX, as_column


class Cipher:
    """Interface of a column cipher."""

    @property
    def name(self) -> str:
        return "cipher"

    @property
    def deterministic(self) -> bool:
        """Whether equal plaintexts give equal ciphertexts."""
        return True

    def encrypt(self, c: Column | str) -> Column:
        raise NotImplementedError

    def decrypt(self, c: Column | str) -> Column:
        raise NotImplementedError

    def opens(self, c: Column | str) -> Column:
        return F.coalesce(self.decrypt(c).isNotNull(), F.lit(False))

    def reveal(self, c: Column | str) -> Column:
        """Decrypt where possible, else keep the cell as it is."""
        c = as_column(c)
        return F.coalesce(self.decrypt(c), c)


@dataclass(frozen=True)
class MockCipher(Cipher):
    """Prefix cipher: ``[ENCRYPTED]`` + value."""

    prefix: str = MOCK_PREFIX

    @property
    def name(self) -> str:
        return "mock"

    def encrypt(self, c: Column | str) -> Column:
        return F.concat(F.lit(self.prefix), as_column(c))

    def decrypt(self, c: Column | str) -> Column:
        c = as_column(c)
        return F.when(c.startswith(self.prefix), F.substring(c, len(self.prefix) + 1, 1 << 30))


@dataclass(frozen=True)
class AesCipher(Cipher):
    """AES-128/192/256 through Spark's ``aes_encrypt``.

    ``mode`` is ``ECB`` (PKCS#7 padding, deterministic) or ``GCM`` (random
    12-byte IV, 16-byte tag).  ``key`` is the raw key bytes.
    """

    key: bytes
    mode: str = "ECB"

    def __post_init__(self) -> None:
        if len(self.key) not in (16, 24, 32):
            raise ValueError("AES keys are 16, 24 or 32 bytes")
        if self.mode not in ("ECB", "GCM"):
            raise ValueError("mode must be ECB or GCM")

    @property
    def name(self) -> str:
        return f"aes_{self.mode.lower()}"

    @property
    def deterministic(self) -> bool:
        return self.mode == "ECB"

    @property
    def _padding(self) -> str:
        return "PKCS" if self.mode == "ECB" else "DEFAULT"

    def encrypt(self, c: Column | str) -> Column:
        raw = F.aes_encrypt(
            F.encode(as_column(c), "UTF-8"), F.lit(self.key), F.lit(self.mode), F.lit(self._padding)
        )
        return F.translate(F.base64(raw), "\r\n", "")

    def decrypt(self, c: Column | str) -> Column:
        # The cheap pattern test guards the trial decryption: without it a
        # blank cell decodes to zero bytes and would "decrypt" to ''.
        c = as_column(c)
        opened = F.try_aes_decrypt(
            F.try_to_binary(c, F.lit("base64")), F.lit(self.key), F.lit(self.mode), F.lit(self._padding)
        )
        return F.when(c.rlike(BASE64_RUN), F.try_validate_utf8(opened.cast("string")))


def aes_ecb(key: bytes | str) -> AesCipher:
    return AesCipher(key.encode("utf-8") if isinstance(key, str) else key, "ECB")


def aes_gcm(key: bytes | str) -> AesCipher:
    return AesCipher(key.encode("utf-8") if isinstance(key, str) else key, "GCM")


def cipher_named(name: str, key: bytes | str | None = None) -> Cipher:
    """Look a cipher up by name: ``mock``, ``aes`` / ``aes_ecb`` or ``aes_gcm``."""
    if name == "mock":
        return MockCipher()
    if key is None:
        raise ValueError(f"cipher {name!r} needs a key")
    if name in ("aes", "aes_ecb"):
        return aes_ecb(key)
    if name == "aes_gcm":
        return aes_gcm(key)
    raise ValueError(f"unknown cipher {name!r}")
