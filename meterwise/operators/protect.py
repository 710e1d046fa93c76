"""Encrypt and decrypt sensitive text columns of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import crypto


def encrypt_columns(df: DataFrame, columns, key: bytes, mode: str = "GCM", suffix: str = "_enc") -> DataFrame:
    """Replace each listed column ``c`` by ``c + suffix`` holding its ciphertext."""
    cols = list(columns)
    out = [crypto.encrypt(c, key, mode).alias(c + suffix) if c in cols else F.col(c) for c in df.columns]
    return df.select(*out)


def decrypt_columns(df: DataFrame, columns, key: bytes, mode: str = "GCM", suffix: str = "_enc") -> DataFrame:
    """Inverse of :func:`encrypt_columns`; undecryptable values become null."""
    enc = {c + suffix: c for c in columns}
    out = [crypto.decrypt(c, key, mode).alias(enc[c]) if c in enc else F.col(c) for c in df.columns]
    return df.select(*out)
