"""Daily pipeline: select report pages, flatten them, write the CSV extract, stage it and load the fact table.

Output directory layout::

    extracts/<name>              the 39-column CSV extract
    staging/<name>_with_origin   the extract plus four provenance columns, unless another prefix is configured
    warehouse/                   the fact table, quarantine table and transfer log, shared by all runs
    runs/<name>.<fingerprint>/   one run's step log, selected pages, incomplete reports and flattened records

A run's fingerprint is a hash of its settings, its reports and the pages fetched so far. Only an
unfinished run with the same fingerprint is resumed, so different accounts, different dates or newly
fetched pages always start a new run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime
from hashlib import sha256
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.errors import VerificationError
from adloom.files import HadoopDirectory
from adloom.functions.numbers import sum_or_zero
from adloom.operators.keyed import filter_by_keys
from adloom.operators.profiling import table_fingerprint
from adloom.operators.records import flatten_insights
from adloom.operators.validation import get_valid_records, validate_fields
from adloom.plans.extracts.paging import ReportCompleteness, check_report_completeness
from adloom.plans.facts.table import (
    FACT_TABLE,
    add_audit_columns,
    quarantine_records,
    upsert_facts,
    add_version_columns,
)
from adloom.schemas import EXTRACT_COLUMNS
from adloom.sinks.csv_extract import write_csv_extract, extract_name, read_extract
from adloom.sinks.staging import log_transfers, publish_to_staging
from adloom.sinks.table_store import TableStore
from adloom.sources.paged_reports import select_completed_requests, prune_fetch_log
from adloom.sources.pages import decode_pages, explode_page_records
from adloom.sources.tables import DEFAULT_AS_OF
from adloom.steps import StepLog
from adloom.workspace import materialized, resolve_output_folder

logger = logging.getLogger(__name__)

# Record provenance columns, appended to the 39 extract columns when staging for the fact table.
PROVENANCE_COLUMN_TYPES = {
    "report_run_id": "long",
    "fetch_id": "long",
    "fetched_at": "timestamp_ntz",
    "position": "int",
}
STAGED_COLUMNS = (*EXTRACT_COLUMNS, *PROVENANCE_COLUMN_TYPES)
STAGED_SUFFIX = "_with_origin"

_FINISHED = "finished"


def flat_records(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Flatten the records in the selected ``pages``, keeping their provenance columns."""
    decoded_pages = decode_pages(filter_by_keys(fetches, pages, "fetch_id"))
    return flatten_insights(
        explode_page_records(
            decoded_pages, ["report_run_id", "fetch_id", "fetched_at"]
        ),
        list(PROVENANCE_COLUMN_TYPES),
    )


def build_staging_columns() -> list[Column]:
    """Return the output columns of :func:`flat_records`, cast to strings for staging."""
    return [F.col(name).cast("string") for name in STAGED_COLUMNS]


def read_staged_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read staged records and cast the provenance columns back to their original types."""
    provenance_casts = {
        name: F.col(name).cast(data_type)
        for name, data_type in PROVENANCE_COLUMN_TYPES.items()
    }
    return read_extract(spark, paths, STAGED_COLUMNS).withColumns(provenance_casts)


@dataclass(frozen=True)
class DailyRunConfig:
    """Daily run settings, matching the ``[options]`` section of the config file.

    Attributes:
        accounts: The ad accounts to extract. Defaults to all accounts.
        since, until: Only reports overlapping this date range are extracted, each in full.
        name_prefix, as_of: Combined to name a new run. Further runs in the same minute get a numeric suffix.
        output_dir: Root directory for all output. Defaults to a new directory in the shared workspace.
        staging_prefix: Location where extracts are published for loading.
        kms_key: KMS key for encrypting extracts staged on S3. Defaults to the store's own key.
    """

    accounts: Sequence[str] | None = None
    since: date | None = None
    until: date | None = None
    name_prefix: str = "ads_extract"
    as_of: datetime = DEFAULT_AS_OF
    output_dir: str | None = None
    staging_prefix: str | None = None
    kms_key: str | None = None
    source_system: str = "ads_api"
    is_test: bool = False


class DailyRun:
    """A named pipeline run over the report requests and their fetched pages."""

    def __init__(
        self,
        requests: DataFrame,
        fetches: DataFrame,
        config: DailyRunConfig = DailyRunConfig(),
    ):
        self._spark = requests.sparkSession
        self._config = config
        self._fetches = fetches
        self._requests = select_completed_requests(
            requests, config.accounts, config.since, config.until
        )
        if config.accounts or config.since or config.until:
            self._fetches = prune_fetch_log(fetches, self._requests)
        root = resolve_output_folder(self._spark, config.output_dir, "daily_run")
        self._staging = (config.staging_prefix or f"{root}/staging").rstrip("/")
        self._extracts = f"{root}/extracts"
        self.name, self._run_folder = self._find_or_name_run(
            HadoopDirectory(self._spark, f"{root}/runs")
        )
        self.staged_name = self.name + STAGED_SUFFIX
        self.warehouse = TableStore(self._spark, f"{root}/warehouse")
        self.tables = TableStore(self._spark, self._run_folder)
        self.steps = StepLog(self._spark, f"{self._run_folder}/steps")

    def write_extract(self) -> DataFrame:
        """Write and return the 39-column extract of all complete reports, recording the incomplete ones."""
        self._choose_pages()
        write_csv_extract(
            self._flat_records().select(*EXTRACT_COLUMNS), self._extracts, self.name
        )
        self.tables.set_mark(_FINISHED, True)
        return self.read_extract()

    def read_extract(self) -> DataFrame:
        """Read the 39-column extract written by this run."""
        return read_extract(
            self._spark, f"{self._extracts}/{self.name}", EXTRACT_COLUMNS
        )

    def load_facts(self) -> DataFrame:
        """Run the five pipeline steps, skipping any already completed, and return the fact table."""
        self.steps.run("pages", self._choose_pages)
        extracted_count = self.steps.run("flatten", self._flatten)
        self.steps.run("csv", lambda: self._write_csv(extracted_count))
        self.steps.run("stage", self._publish)
        self.steps.run("load", lambda: self._load(extracted_count))
        self.tables.set_mark(_FINISHED, True)
        return self.warehouse.read(FACT_TABLE)

    def _inputs(self) -> list[DataFrame]:
        """Return the input IDs used to fingerprint this run."""
        return [
            self._requests.select("report_run_id"),
            self._fetches.select("fetch_id"),
        ]

    def _whole_reports(self) -> ReportCompleteness:
        return check_report_completeness(self._requests, self._fetches)

    def _as_facts(self, audited_records: DataFrame) -> DataFrame:
        """Add version columns so deduplication keeps the most recently fetched record per key."""
        return add_version_columns(
            audited_records, "fetched_at", "fetch_id", "position"
        )

    def _find_or_name_run(self, runs_dir: HadoopDirectory) -> tuple[str, str]:
        settings = [
            getattr(self._config, field.name)
            for field in fields(DailyRunConfig)
            if field.name != "as_of"
        ]
        fingerprint = sha256(
            repr([settings, *map(table_fingerprint, self._inputs())]).encode()
        ).hexdigest()[:16]
        base_name = extract_name(self._config.name_prefix, self._config.as_of)
        existing_runs = {
            entry.rpartition(".")[0]: entry for entry in runs_dir.entries()
        }
        for name, entry in existing_runs.items():
            if entry.endswith(fingerprint):
                if name.startswith(base_name) or not TableStore(
                    self._spark, runs_dir / entry
                ).mark(_FINISHED):
                    return name, runs_dir / entry
        suffixed_names = (f"{base_name}_{suffix}" for suffix in count(2))
        name = next(
            name
            for name in chain([base_name], suffixed_names)
            if name not in existing_runs
        )
        return name, runs_dir / f"{name}.{fingerprint}"

    def _choose_pages(self) -> int:
        completeness = self._whole_reports()
        with self.tables.transaction():
            self.tables.replace("chosen_pages", completeness.pages)
            self.tables.replace("incomplete_reports", completeness.incomplete)
        if incomplete_count := self.tables.read("incomplete_reports").count():
            logger.warning(
                "%d incomplete reports are left out and listed under %s",
                incomplete_count,
                self._run_folder,
            )
        return self.tables.read("chosen_pages").agg(sum_or_zero("records")).first()[0]

    def _flat_records(self) -> DataFrame:
        return flat_records(self._fetches, self.tables.read("chosen_pages"))

    def _flatten(self) -> int:
        self.tables.replace("flat_records", self._flat_records())
        return self.tables.read("flat_records").count()

    def _write_csv(self, extracted_count: int) -> int:
        write_csv_extract(
            self.tables.read("flat_records").select(*EXTRACT_COLUMNS),
            self._extracts,
            self.name,
        )
        return extracted_count

    def _publish(self) -> int:
        records = self.tables.read("flat_records").select(*build_staging_columns())
        manifest = publish_to_staging(
            records, self._staging, self.staged_name, self._config.kms_key
        )
        log_transfers(self.warehouse, manifest, self._config.as_of)
        return manifest.first().rows_processed

    def _load(self, extracted_count: int) -> int:
        config = self._config
        staged_records = read_staged_records(
            self._spark, f"{self._staging}/{self.staged_name}"
        )
        with materialized(
            validate_fields(staged_records, keep=list(PROVENANCE_COLUMN_TYPES))
        ) as validated_records:
            valid_count, rejected_count = validated_records.agg(
                F.count_if(F.col("errors").isNull()), F.count("errors")
            ).first()
            if valid_count + rejected_count != extracted_count:
                raise VerificationError(
                    f"extracted {extracted_count} records, accepted {valid_count} and rejected {rejected_count}"
                )
            audited_records = add_audit_columns(
                get_valid_records(validated_records),
                load_id=F.col("report_run_id"),
                filename=self.staged_name,
                as_of=config.as_of,
                source_system=config.source_system,
                is_test=config.is_test,
            )
            with self.warehouse.transaction():
                upsert_facts(self.warehouse, self._as_facts(audited_records))
                quarantine_records(self.warehouse, validated_records)
        return valid_count
