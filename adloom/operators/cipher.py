"""Encrypt and decrypt text columns with AES-CBC.

An encrypted value is standard base64 of a fresh random 16-byte IV followed by the ciphertext of the
text's UTF-8 bytes with PKCS#7 padding. CBC provides confidentiality but not authentication.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLOCK_BYTES = 16
_KEY_BYTES = (16, 24, 32)
_BASE64_PATTERN = r"^[A-Za-z0-9+/]*+={0,2}\z"


def secret_key(spark: SparkSession, key: bytes | Column) -> Column:
    """Return the key as a column without exposing its value in query plans or logs.

    A literal would be printed with the plan, whereas a one-row table shows only its column name.
    """
    if isinstance(key, Column):
        return key
    if len(key) not in _KEY_BYTES:
        raise ValueError(f"an AES key has 16, 24 or 32 bytes, not {len(key)}")
    return spark.createDataFrame(pa.table({"key": [key]})).scalar()


def encrypt_text(text: Column, key: Column) -> Column:
    """Encrypt and base64-encode ``text``. Nulls are preserved, and equal texts produce different ciphertexts."""
    ciphertext = F.aes_encrypt(text.cast("binary"), key, F.lit("CBC"), F.lit("PKCS"))
    return F.replace(F.base64(ciphertext), F.lit("\r\n"))


def decrypt_text(encrypted: Column, key: Column) -> Column:
    """Decrypt a value, returning null if its base64, length, padding or UTF-8 is invalid."""
    size = encrypted_byte_length(encrypted)
    is_well_formed = (
        encrypted.rlike(_BASE64_PATTERN)
        & (F.length(encrypted) % 4 == 0)
        & (size > _BLOCK_BYTES)
        & (size % _BLOCK_BYTES == 0)
    )
    ciphertext = F.when(is_well_formed, F.try_to_binary(encrypted, F.lit("base64")))
    return F.try_validate_utf8(
        F.try_aes_decrypt(ciphertext, key, F.lit("CBC"), F.lit("PKCS")).cast("string")
    )


def encrypted_byte_length(encrypted: Column) -> Column:
    """Return the combined byte length of the IV and ciphertext in a base64-encoded value."""
    return F.shiftright(3 * F.length(F.btrim(encrypted, F.lit("="))), 2)


def encrypt_columns(
    df: DataFrame, columns: Sequence[str], key: bytes | Column
) -> DataFrame:
    """Replace each of the text ``columns`` with its encrypted form. The key may be a column of per-row keys."""
    key = secret_key(df.sparkSession, key)
    return df.withColumns({name: encrypt_text(F.col(name), key) for name in columns})


def decrypt_columns(
    df: DataFrame, columns: Sequence[str], key: bytes | Column
) -> DataFrame:
    """Decrypt the output of :func:`encrypt_columns`. Malformed values become null instead of failing the job."""
    key = secret_key(df.sparkSession, key)
    return df.withColumns({name: decrypt_text(F.col(name), key) for name in columns})
