"""Publish extracts to the staging area for loading into the warehouse."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.errors import VerificationError
from adloom.files import HadoopDirectory, TempDirectory
from adloom.functions.times import timestamp_literal
from adloom.operators.merge import replace_by_key
from adloom.operators.profiling import list_data_files
from adloom.operators.reshape import union_extracts
from adloom.sinks.csv_extract import (
    validate_extract_name,
    create_csv_writer,
    read_extract,
    promote_extract,
)
from adloom.sinks.table_store import TableStore
from adloom.workspace import materialize

TRANSFER_LOG = "transfer_log"

_EXTRACT_NAME_COLUMN = "extract_name"


def get_encryption_settings(prefix: str, kms_key: str | None = None) -> dict[str, str]:
    """Return the connector settings that enable server-side encryption.

    S3 encryption is requested per object. The other cloud stores always encrypt, and HDFS uses encryption zones.
    """
    if urlparse(prefix).scheme != "s3a":
        return {}
    # A cached FileSystem instance would ignore these settings.
    settings = {
        "fs.s3a.impl.disable.cache": "true",
        "fs.s3a.encryption.algorithm": "SSE-KMS" if kms_key else "AES256",
    }
    return {**settings, "fs.s3a.encryption.key": kms_key} if kms_key else settings


def publish_to_staging(
    df: DataFrame,
    prefix: str,
    name: str | Column,
    kms_key: str | None = None,
    **metrics: Column,
) -> DataFrame:
    """Publish ``df`` as CSV at ``<prefix>/<name>`` and return a manifest with one row per extract.

    If ``name`` is a column, one extract per distinct value is written in a single pass. Extracts are first
    written to a hidden temporary directory and read back. They are moved into place only if every row count
    matches the source; otherwise nothing is published and :class:`VerificationError` is raised.

    ``metrics`` are additional aggregates for the manifest, computed on the published string values.
    """
    spark = df.sparkSession
    settings = get_encryption_settings(prefix, kms_key)
    staging_dir = HadoopDirectory(spark, prefix, settings)
    source_df = df.withColumn(_EXTRACT_NAME_COLUMN, F.lit(name))
    with TempDirectory(spark, staging_dir.uri) as temp_dir:
        temp_path = f"{temp_dir.name}/drafts"
        if isinstance(name, str):
            create_csv_writer(df, settings).save(
                staging_dir
                / f"{temp_path}/{_EXTRACT_NAME_COLUMN}={validate_extract_name(name)}"
            )
        else:
            create_csv_writer(
                source_df.hint("rebalance", _EXTRACT_NAME_COLUMN), settings
            ).partitionBy(_EXTRACT_NAME_COLUMN).save(staging_dir / temp_path)

        manifest_df = materialize(
            _compute_extract_metrics(source_df, staging_dir / temp_path, metrics)
        )
        if mismatches := manifest_df.filter(
            F.col("rows_processed") != F.col("source_rows")
        ).take(3):
            messages = [
                f"{row[_EXTRACT_NAME_COLUMN]} has {row.rows_processed} of {row.source_rows} rows"
                for row in mismatches
            ]
            raise VerificationError(f"nothing was published: {'; '.join(messages)}")
        for partition in staging_dir.entries(temp_path):
            promote_extract(
                staging_dir,
                f"{temp_path}/{partition}",
                partition.removeprefix(f"{_EXTRACT_NAME_COLUMN}="),
            )

    return manifest_df.select(
        _EXTRACT_NAME_COLUMN,
        "rows_processed",
        *metrics,
        F.lit("S").alias("transfer_status"),
        F.concat(F.lit(f"{staging_dir.uri}/"), _EXTRACT_NAME_COLUMN).alias(
            "destination"
        ),
        "file_count",
        "size_bytes",
    )


def _compute_extract_metrics(
    source_df: DataFrame, temp_path: str, metrics: dict[str, Column]
) -> DataFrame:
    spark = source_df.sparkSession
    source_counts_df = source_df.groupBy(_EXTRACT_NAME_COLUMN).agg(
        F.count("*").alias("source_rows")
    )
    extract_stats_df = (
        read_extract(spark, temp_path, source_df.columns)
        .groupBy(_EXTRACT_NAME_COLUMN)
        .agg(
            F.count("*").alias("rows_processed"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    file_stats_df = (
        list_data_files(spark, temp_path)
        .groupBy(
            F.regexp_extract(
                "path", f"/{_EXTRACT_NAME_COLUMN}=([^/]+)/[^/]+$", 1
            ).alias(_EXTRACT_NAME_COLUMN)
        )
        .agg(F.count("*").alias("file_count"), F.sum("length").alias("size_bytes"))
    )
    combined_df = union_extracts(source_counts_df, extract_stats_df, file_stats_df)
    metrics_df = combined_df.groupBy(_EXTRACT_NAME_COLUMN).agg(
        *[
            F.max(name).alias(name)
            for name in combined_df.columns
            if name != _EXTRACT_NAME_COLUMN
        ]
    )
    return metrics_df.fillna(0, ["rows_processed", "source_rows"])


def log_transfers(store: TableStore, manifest_df: DataFrame, as_of: datetime) -> None:
    """Upsert a manifest into the store's ``transfer_log``, keyed by extract name.

    Loaders should read only the extracts listed in that log.
    """
    columns = [
        _EXTRACT_NAME_COLUMN,
        "destination",
        "file_count",
        "size_bytes",
        "rows_processed",
        "transfer_status",
    ]
    log_df = manifest_df.select(*columns, timestamp_literal(as_of).alias("load_dttm"))
    if TRANSFER_LOG in store:
        log_df = replace_by_key(
            store.read(TRANSFER_LOG), log_df, [_EXTRACT_NAME_COLUMN]
        )
    store.replace(TRANSFER_LOG, log_df)
