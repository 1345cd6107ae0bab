"""CSV extracts that round-trip exactly and are published atomically.

An extract is a directory of CSV files, each with a header. Nulls and empty strings are both written
as empty fields.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from adloom.files import HadoopDirectory, TempDirectory

SUPERSEDED_DIR = "_superseded"

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
# RFC 4180 quoting. By default Spark escapes with backslashes and NULs, trims whitespace and auto-detects line endings.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so the file size determines the size of a read task.
_ROWS_PER_FILE = 500_000


def extract_name(prefix: str, as_of: datetime) -> str:
    """Build an extract name from ``prefix`` and a minute-precision timestamp."""
    return validate_extract_name(f"{prefix}_{as_of:%Y%m%d_%H%M}")


def create_csv_writer(
    df: DataFrame, settings: Mapping[str, str] | None = None
) -> DataFrameWriter:
    """Create a writer for the extract CSV dialect, with optional storage connector ``settings``."""
    options = {
        **_CSV_OPTIONS,
        "emptyValue": "",
        "maxRecordsPerFile": _ROWS_PER_FILE,
        **(settings or {}),
    }
    return df.write.format("csv").options(**options)


def read_extract(
    spark: SparkSession, path: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Read one or more extracts as string columns, failing if a header or record does not match the schema."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def write_csv_extract(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the extract ``name`` under ``root`` and return its path. Empty input still produces a header."""
    root_dir = HadoopDirectory(df.sparkSession, root)
    with TempDirectory(df.sparkSession, root_dir.uri) as temp_dir:
        create_csv_writer(df).save(temp_dir / validate_extract_name(name))
        promote_extract(root_dir, f"{temp_dir.name}/{name}", name)
    return root_dir / name


def validate_extract_name(name: str) -> str:
    """Return ``name`` if it is a safe directory name on any storage system; otherwise raise ``ValueError``."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot name an extract: use letters, digits, '.', '_' and '-'"
        )
    return name


def promote_extract(root_dir: HadoopDirectory, temp_path: str, name: str) -> None:
    """Move a completed extract from ``temp_path`` to ``name``, archiving any existing one under ``_superseded``."""
    if root_dir.exists(validate_extract_name(name)):
        root_dir.move(name, f"{SUPERSEDED_DIR}/{name}-{uuid4().hex}")
    root_dir.move(temp_path, name)
