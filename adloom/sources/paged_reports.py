"""A source that reads cursor-paginated reports in parallel.

Pagination starts with the empty cursor and follows the next cursor in each response. Responses
already in the fetch log are replayed with joins. If a cursor chain is incomplete or has not started,
the caller's fetcher resumes it on the executors and the new responses are appended to the log.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.times import timestamp_literal
from adloom.operators.graph import traverse_chains
from adloom.operators.keyed import join_lookup, filter_by_keys, top_n_per_key
from adloom.schemas import RECORD_FIELDS
from adloom.sources.pages import (
    decode_pages,
    extract_page_metadata,
    explode_page_records,
)
from adloom.sources.tables import DEFAULT_AS_OF
from adloom.workspace import materialize

COMPLETED = "Job Completed"
FIRST_CURSOR = ""
NO_RESPONSE_STATUS = 0
BREAKDOWNS = ("age", "gender")
# Pages fetched per report before responses are first persisted. The limit doubles with each batch.
FIRST_STINT_PAGES = 50

# Responses echo the caller's access token in their pagination links.
_ACCESS_TOKEN_PATTERN = r'(?<=access_token=)[^&"\\\s]+'

# Generated fetch IDs start here to avoid collisions with IDs from other writers to the log.
_MIN_GENERATED_ID = 1 << 62

_FETCH_ARROW_SCHEMA = pa.schema(
    {
        "report_run_id": pa.int64(),
        "page_number": pa.int32(),
        "after_cursor": pa.string(),
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "body": pa.string(),
    }
)
_FETCH_SPARK_SCHEMA = "report_run_id long, page_number int, after_cursor string, http_status int, fetched_at timestamp_ntz, body string"


@dataclass(frozen=True)
class ReportSpec:
    """The ``fields`` to request and the report's grain: ``level``, ``breakdowns`` and ``increment_days``."""

    level: str = "ad"
    breakdowns: Sequence[str] = BREAKDOWNS
    increment_days: int = 1
    fields: Sequence[str] = tuple(
        name for name in RECORD_FIELDS if name not in BREAKDOWNS
    )
    page_size: int = 500


@dataclass(frozen=True)
class PageRequest:
    """A fetcher request for the report page that follows the ``after`` cursor."""

    report_run_id: int
    account_id: str
    since_date: date
    until_date: date
    after: str
    shape: ReportSpec = ReportSpec()


PageFetcher = Callable[[PageRequest], tuple[int, str | None]]
"""Returns the HTTP status and response body. Runs on executors and holds its own access token."""


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum attempts per page and the initial backoff, which doubles after each failure."""

    attempts: int = 4
    pause_seconds: float = 1.0


@dataclass(frozen=True)
class PagedReports:
    """The result of paginating reports through all available responses.

    Attributes:
        outcomes: The requests with ``pages``, ``records``, ``last_cursor`` and ``outcome``, which is
            ``complete``, ``loop`` (a cursor cycle) or ``broken`` (the last cursor has no usable response).
        fetches: The fetch log, including newly fetched responses.
        taken: The ``report_run_id``, ``fetch_id``, ``records`` and zero-based ``step`` of each response on a cursor chain.
    """

    outcomes: DataFrame
    fetches: DataFrame
    taken: DataFrame

    def records(self) -> DataFrame:
        """Return the records from all responses in ``taken``, using the declared record schema."""
        pages_df = decode_pages(
            filter_by_keys(self.fetches, materialize(self.taken), "fetch_id")
        )
        return explode_page_records(pages_df, ["report_run_id", "fetch_id"])


def select_completed_requests(
    requests_df: DataFrame,
    accounts: Sequence[str] | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Apply :func:`filter_requests` and keep only the completed requests."""
    return filter_requests(requests_df, accounts, since, until).filter(
        F.col("async_status") == COMPLETED
    )


def filter_requests(
    requests_df: DataFrame,
    accounts: Sequence[str] | None,
    since: date | None,
    until: date | None,
) -> DataFrame:
    """Return requests for ``accounts`` whose date range overlaps ``since`` to ``until``. ``None`` disables a filter."""
    filtered_df = requests_df
    if accounts is not None:
        filtered_df = filtered_df.filter(F.col("account_id").isin(list(accounts)))
    if since is not None:
        filtered_df = filtered_df.filter(F.col("until_date") >= since)
    if until is not None:
        filtered_df = filtered_df.filter(F.col("since_date") <= until)
    return filtered_df


def prune_fetch_log(fetches_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Filter the log to the ``fetch_id`` range spanned by the reports in ``requests_df``.

    The bounds are computed from the ID columns alone. Pushing down the range filter lets the scan
    skip historical response bodies when only recent reports are needed.
    """
    bounds_df = fetches_df.groupBy("report_run_id").agg(
        F.min("fetch_id").alias("first"), F.max("fetch_id").alias("last")
    )
    min_id, max_id = (
        bounds_df.join(requests_df, "report_run_id", "left_semi")
        .agg(F.min("first"), F.max("last"))
        .first()
    )
    return fetches_df.filter(F.col("fetch_id").between(min_id, max_id))


def plan_requests(
    spark: SparkSession,
    accounts: Sequence[str],
    since: date,
    until: date,
    days: int = 7,
    as_of: datetime = DEFAULT_AS_OF,
    shape: ReportSpec = ReportSpec(),
) -> DataFrame:
    """Build one ready-to-fetch request per account and window of ``days``, so long ranges are read in parallel.

    IDs are hashed from the request parameters and the ``as_of`` date. A same-day rerun therefore reuses
    earlier fetches, while the next day's run refetches and picks up restated metrics.
    """
    window_starts = F.sequence(
        F.lit(since), F.lit(until), F.make_dt_interval(F.lit(days))
    )
    request_signature = F.lit(f"{as_of:%Y-%m-%d} {json.dumps(asdict(shape))}")
    return (
        spark.createDataFrame(
            pa.table({"account_id": pa.array(sorted(set(accounts)), pa.string())})
        )
        .withColumn("since_date", F.explode(window_starts))
        .withColumn(
            "until_date", F.least(F.date_add("since_date", days - 1), F.lit(until))
        )
        .select(
            F.xxhash64(
                "account_id", "since_date", "until_date", request_signature
            ).alias("report_run_id"),
            "*",
        )
        .withColumns(
            {"requested_at": timestamp_literal(as_of), "async_status": F.lit(COMPLETED)}
        )
    )


def read_insights(
    requests_df: DataFrame,
    fetch_log_df: DataFrame | None = None,
    fetcher: PageFetcher | None = None,
    retry: RetryPolicy = RetryPolicy(),
    shape: ReportSpec = ReportSpec(),
    keep: Callable[[DataFrame], None] = lambda _fetches_df: None,
) -> PagedReports:
    """Read the reports in ``requests_df`` from the fetch log, the fetcher, or both, replaying the log first.

    ``keep`` is called with each batch of new fetches. Append them to the log to resume after an interruption.
    """
    if fetch_log_df is None:
        empty_log = _FETCH_ARROW_SCHEMA.insert(
            0, pa.field("fetch_id", pa.int64())
        ).empty_table()
        fetch_log_df = requests_df.sparkSession.createDataFrame(
            empty_log, f"fetch_id long, {_FETCH_SPARK_SCHEMA}"
        )
    if fetcher is None:
        return replay_fetch_log(requests_df, fetch_log_df)

    last_id = fetch_log_df.agg(
        F.greatest(F.max("fetch_id"), F.lit(_MIN_GENERATED_ID))
    ).first()[0]
    reports = replay_fetch_log(requests_df, prune_fetch_log(fetch_log_df, requests_df))
    page_limit = FIRST_STINT_PAGES
    is_incomplete = F.col("outcome") == "broken"
    pending_df = materialize(reports.outcomes.filter(is_incomplete))
    while not pending_df.isEmpty():
        fetched_df = fetch_pages(pending_df, fetcher, retry, shape, page_limit)
        # Materialize immediately so that downstream actions do not repeat the API calls.
        keep(
            fetched_df := materialize(
                fetched_df.withColumn(
                    "fetch_id", F.monotonically_increasing_id() + (last_id + 1)
                )
            )
        )
        reports = replay_fetch_log(requests_df, reports.fetches.unionByName(fetched_df))
        expected_df = pending_df.select(
            "report_run_id", (F.col("pages") + page_limit).alias("pages")
        )
        pending_df = materialize(
            reports.outcomes.filter(is_incomplete).join(
                expected_df, expected_df.columns, "left_semi"
            )
        )
        last_id = fetched_df.agg(F.max("fetch_id")).first()[0]
        page_limit = 2 * page_limit
    return reports


def replay_fetch_log(requests_df: DataFrame, fetch_log_df: DataFrame) -> PagedReports:
    """Traverse each report's cursor chain in the log, using the usable fetch with the lowest ID per cursor."""
    metadata_df = extract_page_metadata(
        fetch_log_df.filter(F.col("http_status") == 200)
    )
    usable_df = join_lookup(
        metadata_df.filter("usable"), requests_df, ["report_run_id"], "left_semi"
    )
    responses_df = materialize(
        top_n_per_key(
            usable_df, ["report_run_id", "after_cursor"], [F.asc("fetch_id")], 1
        ).select(
            F.col("report_run_id").alias("chain"),
            F.col("after_cursor").alias("node"),
            F.when(~F.col("stops"), F.col("next_cursor")).alias("next"),
            "fetch_id",
            "records",
        )
    )
    start_nodes_df = requests_df.select(
        F.col("report_run_id").alias("chain"), F.lit(FIRST_CURSOR).alias("node")
    )
    visited_df = traverse_chains(responses_df, start_nodes_df).join(
        responses_df, ["chain", "node"], "left"
    )

    last_step = F.col("last")
    outcome = (
        F.when(last_step["fetch_id"].isNull(), "broken")
        .when(last_step["next"].isNull(), "complete")
        .otherwise("loop")
    )
    outcomes_df = (
        visited_df.groupBy(F.col("chain").alias("report_run_id"))
        .agg(
            F.count("fetch_id").alias("pages"),
            F.sum(F.zeroifnull("records")).alias("records"),
            F.max_by(F.struct("node", "next", "fetch_id"), "position").alias("last"),
        )
        .select(
            "report_run_id",
            outcome.alias("outcome"),
            "pages",
            "records",
            last_step["node"].alias("last_cursor"),
        )
    )
    steps_df = visited_df.select(
        F.col("chain").alias("report_run_id"),
        "fetch_id",
        "records",
        F.col("position").alias("step"),
    )
    return PagedReports(
        requests_df.join(outcomes_df, "report_run_id"), fetch_log_df, steps_df.dropna()
    )


def fetch_pages(
    reports_df: DataFrame,
    fetcher: PageFetcher,
    retry: RetryPolicy,
    shape: ReportSpec,
    pages: int,
) -> DataFrame:
    """Fetch up to ``pages`` pages from each report's ``last_cursor``, with one row per attempt, including failures.

    A report's pages must be fetched sequentially, so reports are the unit of parallelism.
    Each task yields pages as they arrive.
    """

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for report in batch.to_pylist():
                start_page = report.pop("pages") + 1
                for fetch in _paginate_report(
                    PageRequest(**report, shape=shape),
                    range(start_page, start_page + pages),
                    fetcher,
                    retry,
                ):
                    yield pa.RecordBatch.from_pylist([fetch], _FETCH_ARROW_SCHEMA)

    cursor = F.col("last_cursor").alias("after")
    return (
        reports_df.select(
            "report_run_id", "account_id", "since_date", "until_date", cursor, "pages"
        )
        .repartition(
            reports_df.sparkSession.sparkContext.defaultParallelism, "report_run_id"
        )
        .mapInArrow(fetch_partition, _FETCH_SPARK_SCHEMA)
        .withColumn("body", F.regexp_replace("body", _ACCESS_TOKEN_PATTERN, "removed"))
    )


def _paginate_report(
    request: PageRequest, page_numbers: range, fetcher: PageFetcher, retry: RetryPolicy
) -> Iterator[dict]:
    seen_cursors = set()
    for page_number in page_numbers:
        if request.after is None or request.after in seen_cursors:
            return
        seen_cursors.add(request.after)
        for attempt in range(retry.attempts):
            if attempt:
                time.sleep(retry.pause_seconds * 2 ** (attempt - 1))
            status, body = _try_fetch_page(fetcher, request)
            yield {
                "report_run_id": request.report_run_id,
                "page_number": page_number,
                "after_cursor": request.after,
                "http_status": status,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "body": body,
            }
            if (page := _parse_page_response(status, body)) is not None:
                break
        else:
            return
        request = replace(request, after=_get_next_cursor(page))


def _try_fetch_page(
    fetcher: PageFetcher, request: PageRequest
) -> tuple[int, str | None]:
    try:
        return fetcher(request)
    except Exception as error:
        # HTTP client error messages include the URL and would leak the access token. Keep only the exception type.
        return NO_RESPONSE_STATUS, type(error).__name__


def _parse_page_response(status: int, body: str | None) -> dict | None:
    try:
        page = json.loads(body) if status == 200 and body else None
    except ValueError:
        return None
    return (
        page if isinstance(page, dict) and isinstance(page.get("data"), list) else None
    )


def _get_next_cursor(page: dict) -> str | None:
    try:
        cursor = page["paging"]["cursors"]["after"]
    except (KeyError, TypeError):
        return None
    return None if cursor is None else str(cursor)
