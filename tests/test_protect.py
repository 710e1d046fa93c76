"""Column encryption: known answer, round trips, keys, wrong keys."""

import base64

import pytest

from meterwise.functions import crypto
from meterwise.operators.protect import decrypt_columns, encrypt_columns

# A made-up key for the tests, not a real secret.
KEY24 = b"made-up key of 24 bytes!"


def test_ecb_known_answer(spark):
    """The first block of the AES-128 ECB example in NIST SP 800-38A, F.1.1."""
    key = bytes.fromhex("2b7e151628aed2a6abf7158809cf4f3c")
    df = spark.createDataFrame([(bytearray.fromhex("6bc1bee22e409f96e93d7e117393172a"),)], "s binary")
    enc = df.select(crypto.encrypt("s", key, "ECB").alias("e")).first().e
    assert base64.urlsafe_b64decode(enc)[:16].hex() == "3ad77bb40d7a3660a89ecaf32466ef97"


def test_key_is_not_in_the_plan(spark):
    df = spark.createDataFrame([("a",)], "s string").select(crypto.encrypt("s", KEY24, "GCM").alias("e"))
    df.collect()
    plan = df._jdf.queryExecution().toString()
    assert KEY24.hex() not in plan.lower() and KEY24.decode() not in plan


@pytest.mark.parametrize("key", [b"k" * 16, KEY24, b"k" * 32])
@pytest.mark.parametrize("mode", ["GCM", "ECB"])
def test_round_trip(spark, key, mode):
    values = [("a", "Zürich", None), ("b", "", "x" * 100), ("c", "  Spaced", "naïve café ✓")]
    df = spark.createDataFrame(values, "dataid string, city string, notes string")
    enc = encrypt_columns(df, ["city", "notes"], key, mode)
    assert enc.columns == ["dataid", "city_enc", "notes_enc"]
    assert all("\n" not in (r.notes_enc or "") for r in enc.collect())
    back = decrypt_columns(enc, ["city", "notes"], key, mode)
    assert sorted(back.collect()) == sorted(df.collect())
    wrong = decrypt_columns(enc, ["city", "notes"], b"w" * len(key), mode).collect()
    assert all(r.notes != "x" * 100 for r in wrong)


def test_gcm_is_randomized_and_ecb_is_not(spark):
    df = spark.createDataFrame([("same",), ("same",)], "s string")
    g = [r[0] for r in df.select(crypto.encrypt("s", KEY24, "GCM")).collect()]
    e = [r[0] for r in df.select(crypto.encrypt("s", KEY24, "ECB")).collect()]
    assert g[0] != g[1] and e[0] == e[1]


def test_bad_key_length():
    with pytest.raises(ValueError):
        crypto.encrypt("s", b"short", "GCM")
