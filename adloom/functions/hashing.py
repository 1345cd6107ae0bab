"""Row hashes and dataset checksums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROW_HASH_CHARACTERS = 40
_EXACT_JSON = {
    "timeZone": "UTC",
    "ignoreNullFields": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_hash(columns: Sequence[str]) -> Column:
    """Return the hex SHA-256 of the values, truncated to 160 bits. Column order matters, and null differs from ``""``."""
    positional_struct = F.struct(
        *[F.col(name).alias(str(position)) for position, name in enumerate(columns)]
    )
    return F.substring(
        F.sha2(F.to_json(positional_struct, _EXACT_JSON), 256), 1, _ROW_HASH_CHARACTERS
    )


def content_hash(columns: Sequence[Column]) -> Column:
    """Compute an aggregate checksum that is independent of row order but sensitive to duplicate rows.

    Two independent 64-bit row hashes are summed, which allows partial aggregation before the shuffle.
    """
    # xxhash64 skips nulls, so each value is followed by an is-null flag.
    hash_inputs = [part for column in columns for part in (column, column.isNull())]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    return F.sha2(F.concat_ws(":", F.count("*"), *hash_sums), 256)
