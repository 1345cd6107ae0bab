"""Rewrite a catalog table in a new layout without risking data loss."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import SparkSession

from adloom.errors import VerificationError
from adloom.operators.profiling import table_fingerprint
from adloom.sinks.layout import Layout

logger = logging.getLogger(__name__)


def rewrite_table(
    spark: SparkSession, table: str, layout: Layout, location: str
) -> None:
    """Copy an external table to the new directory ``location``, verify the copy and swap it in.

    The steps are: copy to ``<table>_temp``; compare row counts and content; rename the original to
    ``<table>_old`` and the copy to ``<table>``; recheck the row count; drop ``<table>_old``. Renames and drops
    only change the catalog, so the old files remain for their owner to remove. If interrupted at any
    step, a rerun first recovers the table names. Concurrent writes to the table are not allowed.
    The table keeps its partition columns unless the layout overrides them.
    """
    copy, retired = f"{table}_temp", f"{table}_old"
    for name in (table, copy, retired):
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} is not an external table: dropping it would delete its files"
            )
    _recover_interrupted_rewrite(spark, table, copy, retired)

    if layout.partition_by is None:
        columns = spark.catalog.listColumns(table)
        layout = replace(
            layout,
            partition_by=[column.name for column in columns if column.isPartition],
        )
    layout.writer(spark.table(table)).option("path", location).saveAsTable(copy)
    expected_count = _require_equal(spark, table, copy)

    _rename(spark, table, retired)
    _rename(spark, copy, table)
    if (actual_count := spark.table(table).count()) != expected_count:
        _rename(spark, table, copy)
        _rename(spark, retired, table)
        raise VerificationError(
            f"{table} had {actual_count} rows after the swap instead of {expected_count}; it was restored"
        )
    _drop(spark, retired)
    logger.info("rewrote %s with %d rows at %s", table, expected_count, location)


def _recover_interrupted_rewrite(
    spark: SparkSession, table: str, copy: str, retired: str
) -> None:
    if spark.catalog.tableExists(retired):
        if spark.catalog.tableExists(table):
            _require_equal(spark, retired, table)
            _drop(spark, retired)
        else:
            _rename(spark, retired, table)
    if spark.catalog.tableExists(table):
        _drop(spark, copy)


def _require_equal(spark: SparkSession, original: str, copy: str) -> int:
    expected = table_fingerprint(spark.table(original))
    actual = table_fingerprint(spark.table(copy))
    if actual != expected:
        raise VerificationError(
            f"{copy} ({actual.rows} rows) differs from {original} ({expected.rows} rows)"
        )
    return expected.rows


def _rename(spark: SparkSession, table: str, name: str) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(:table) RENAME TO IDENTIFIER(:name)",
        {"table": table, "name": name},
    )


def _drop(spark: SparkSession, table: str) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})
