"""Process registry jobs.

Deployment jobs operate on a copy in ``output_dir``, seeded from the warehouse tables on the first
run. Watermark jobs read the current registry on every run and persist only their watermarks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators import merge
from adloom.plans.registry import deployment, lineage, marks
from adloom.plans.registry.deployment import (
    PARAM_FIELDS,
    PARAM_TABLE,
    REGISTRY_TABLE,
    Deployment,
)
from adloom.sinks.table_store import TableStore, empty_table, open_store
from adloom.sources.tables import DEFAULT_AS_OF, read_table
from adloom.workspace import materialize


def metadata_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each table's processes and parameters as numbered rows for deployment to another environment."""
    return deployment.export_metadata(
        _read_registry(spark, data_dir), read_table(spark, data_dir, PARAM_TABLE)
    )


def metadata_deploy(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deploy the released process definitions to the registry and parameter tables, and report the changes."""
    store = _seed_table_store(spark, data_dir, output_dir, REGISTRY_TABLE, PARAM_TABLE)
    return deployment.deploy(store, _read_release_deployment(spark, data_dir))


def metadata_promote(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the processes of some or all tables and deploy them to another environment's registry.

    The target registry is in ``output_dir`` and is created empty if it does not exist. Processes are matched
    by name, so only the highest id per name is deployed. The others are returned with ``change`` set to
    ``conflict`` so they can be renamed or retired.
    """
    export = metadata_export(spark, data_dir)
    if tables is not None:
        export = export.filter(F.col("table_name").isin(list(tables)))
    export = materialize(export)
    target_store = open_store(spark, output_dir, "registry")
    with target_store.transaction():
        for table in (REGISTRY_TABLE, PARAM_TABLE):
            target_store.create(
                table, empty_table(spark, read_table(spark, data_dir, table).schema)
            )
        changes = deployment.deploy(target_store, Deployment.of_export(export))
    return changes.unionByName(
        deployment.find_name_conflicts(export), allowMissingColumns=True
    )


def insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an insert-only merge of the released processes into the registry, without assigning ids."""
    return merge.insert_missing(
        _read_registry(spark, data_dir),
        _read_release_deployment(spark, data_dir).processes,
        ["processname"],
    )


def update_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an update-only merge of the released processes into the registry."""
    definitions = _read_release_deployment(spark, data_dir).processes
    return merge.update_existing(
        _read_registry(spark, data_dir),
        definitions,
        ["processname"],
        deployment.SETTING_COLUMNS,
    )


def param_replace(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replace all parameters of each released process with its new set, and return the stored parameters."""
    store = _seed_table_store(spark, data_dir, output_dir, PARAM_TABLE)
    deployment.replace_params(store, _read_release_deployment(spark, data_dir))
    is_unchanged = F.col("release_id").isNull()
    return store.read(PARAM_TABLE).select(
        "processname",
        *PARAM_FIELDS,
        F.when(is_unchanged, "kept").otherwise("released").alias("origin"),
        F.when(is_unchanged, F.col("param_id")).alias("prior_param_id"),
    )


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract each process's file transfers since its last completion, with an overlap, and advance its watermark."""
    transfers = read_table(spark, data_dir, "file_transfers").select(
        "process_id",
        "load_id",
        "filename",
        "transfer_status",
        "rows_processed",
        "load_dttm",
    )
    store = open_store(spark, output_dir, "registry")
    return marks.write_incremental_extract(
        store, _read_registry(spark, data_dir), transfers, "load_dttm", as_of
    )


def completion_mark_advance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Advance each process's completion watermark from the execution log and flag stale processes."""
    store = open_store(spark, output_dir, "registry")
    return marks.advance_watermarks(
        store,
        _read_registry(spark, data_dir),
        read_table(spark, data_dir, "etl_executions"),
        as_of,
    )


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every table's direct and transitive upstream sources."""
    return lineage.build_table_lineage(_read_registry(spark, data_dir))


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables affected by currently failing processes, each with its nearest failed table."""
    return lineage.compute_failure_impact(
        _read_registry(spark, data_dir), read_table(spark, data_dir, "etl_executions")
    )


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY_TABLE)


def _read_release_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    return Deployment.of_releases(read_table(spark, data_dir, "process_releases"))


def _seed_table_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> TableStore:
    store = open_store(spark, output_dir, "registry")
    with store.transaction():
        for table in tables:
            store.create(table, read_table(spark, data_dir, table))
    return store
