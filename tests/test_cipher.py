"""Tests for column encryption. All secrets are dummy values, and the keys are publicly known."""

from __future__ import annotations

from base64 import b64decode

import pytest
from pyspark.sql import functions as F

from adloom.operators import cipher
from tests.builders import SAMPLE_KEY
from tests.support import create_df, collect_row_multiset

TEXTS = ["", "same", "same", " padded 🎬 ", "ends in nul\0", "x" * 16, "long " * 100]


def test_round_trip_with_unique_iv_and_standard_base64(spark):
    plaintext_df = create_df(spark, "text string", [(text,) for text in [*TEXTS, None]])
    encrypted_df = cipher.encrypt_columns(plaintext_df, ["text"], SAMPLE_KEY)
    *encrypted_rows, null_row = encrypted_df.withColumn(
        "size", cipher.encrypted_byte_length(F.col("text"))
    ).collect()

    assert tuple(null_row) == (None, None)
    assert len({row.text for row in encrypted_rows}) == len(TEXTS)
    for text, row in zip(TEXTS, encrypted_rows, strict=True):
        assert (
            len(b64decode(row.text, validate=True))
            == row.size
            == 32 + 16 * (len(text.encode()) // 16)
        )
    assert collect_row_multiset(
        cipher.decrypt_columns(encrypted_df, ["text"], SAMPLE_KEY)
    ) == collect_row_multiset(plaintext_df)


def test_rejects_invalid_key_length(spark):
    with pytest.raises(ValueError, match="not 5"):
        cipher.encrypt_columns(spark.range(1), ["id"], b"short")
