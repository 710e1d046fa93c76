"""Column encryption with Spark's built-in AES.

Ciphertext is written as URL-safe Base64 (``-`` and ``_``) with ``=``
padding and no line breaks.  GCM (authenticated, fresh random nonce per
value) is the default; ECB with PKCS#7 padding is kept for compatibility
with existing ciphertexts and is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MODES = ("GCM", "ECB")


def _check(key: bytes, mode: str) -> None:
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")


def _padding(mode: str) -> str:
    return "PKCS" if mode == "ECB" else "DEFAULT"


def _key(key: bytes) -> Column:
    """The key from a one-row table, so that it isn't part of the query plan,
    which ``explain`` and logs show."""
    return SparkSession.active().createDataFrame([(bytearray(key),)], "key binary").scalar()


def urlsafe_b64(c: Column) -> Column:
    return F.translate(F.regexp_replace(F.base64(c), r"[\r\n]", ""), "+/", "-_")


def from_urlsafe_b64(c: Column) -> Column:
    return F.try_to_binary(F.translate(c, "-_", "+/"), F.lit("base64"))


def encrypt(c: "str | Column", key: bytes, mode: str = "GCM") -> Column:
    """Encrypt the UTF-8 bytes of a text column; null stays null."""
    _check(key, mode)
    col = F.col(c) if isinstance(c, str) else c
    k = _key(key)
    enc = F.aes_encrypt(col.cast("binary"), k, F.lit(mode), F.lit(_padding(mode)))
    return F.when(col.isNotNull(), urlsafe_b64(enc))


def decrypt(c: "str | Column", key: bytes, mode: str = "GCM") -> Column:
    """Decrypt back to text; ciphertext that does not decrypt gives null."""
    _check(key, mode)
    col = F.col(c) if isinstance(c, str) else c
    k = _key(key)
    plain = F.try_aes_decrypt(from_urlsafe_b64(col), k, F.lit(mode), F.lit(_padding(mode)))
    return plain.cast("string")
