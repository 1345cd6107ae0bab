"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adloom.operators.profiling import leaf_profile
from adloom.operators.records import flatten_insights
from adloom.plans.ads import jobs as ads
from adloom.plans.extracts import jobs as extracts
from adloom.plans.facts.jobs import fact_upsert
from adloom.plans.facts.loads import validate_lines
from adloom.plans.feeds import jobs as feeds
from adloom.plans.registry.marks import extract_incremental_rows
from adloom.plans.runs import jobs as runs
from adloom.session import session_settings
from adloom.sources.paged_reports import select_completed_requests, prune_fetch_log
from adloom.sources.pages import decode_pages, explode_page_records
from adloom.sources.tables import read_table
from adloom.streaming.jobs import stream_volume_alerts
from adloom.workspace import materialize
from tests.builders import make_ad_record, make_process
from tests.support import get_executed_plan, create_df


def get_full_plan(df) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        return get_executed_plan(df)


def test_flattening_avoids_shuffles_and_python_udfs(spark, sample_dir):
    assert not re.search(
        "Exchange|Python", get_full_plan(extracts.flatten_insights(spark, sample_dir))
    )


def test_profiles_scalars_and_short_arrays_in_one_scan_without_sort(spark):
    records = [
        make_ad_record("a", actions=[("like", "1")] * length) for length in range(5)
    ]
    plan = get_full_plan(
        leaf_profile(materialize(create_df(spark, "insight_records", records)))
    )
    assert "Sort [" not in plan
    assert plan.count("FileScan") == 1


def test_filters_do_not_duplicate_parsing(spark, sample_dir):
    pages = decode_pages(read_table(spark, sample_dir, "report_pages")).filter(
        "usable AND NOT stops"
    )
    plan = get_full_plan(
        flatten_insights(explode_page_records(pages, [])).filter("ad_id IS NOT NULL")
    )
    assert plan.count('{"pages":[') == 1
    assert not re.search("Exchange|Python", plan)

    lines = validate_lines(read_table(spark, sample_dir, "extract_lines")).filter(
        "errors IS NULL AND spend > 1"
    )
    assert get_full_plan(lines).count("regexp_extract_all(") == 1


def test_reports_prune_columns_and_push_down_date_filters(spark, sample_dir):
    assert "actions" not in get_full_plan(ads.account_spend_pacing(spark, sample_dir))
    assert "GreaterThanOrEqual(date_start,2023-11-01)" in get_full_plan(
        ads.insights_rollup(spark, sample_dir)
    )
    assert "GreaterThanOrEqual(load_dttm,2024-02-10" in get_full_plan(
        feeds.file_scorecard(spark, sample_dir)
    )
    assert "GreaterThan(startdttm,2023-12-02" in get_full_plan(
        runs.volume_alerts(spark, sample_dir)
    )
    assert "GreaterThanOrEqual(startdttm,2024-03-0" in get_full_plan(
        runs.run_report_today(spark, sample_dir)
    )


def test_incremental_reads_use_predicate_pushdown(spark, sample_dir):
    registry = create_df(
        spark,
        "etl_processes",
        [make_process(2, "feed", lastcompletiondttm=datetime(2024, 3, 9))],
    )
    transfers = read_table(spark, sample_dir, "file_transfers")
    incremental_df = extract_incremental_rows(
        transfers, registry, "load_dttm", datetime(2024, 3, 11)
    )
    assert "GreaterThanOrEqual(load_dttm,2024-03-07" in get_full_plan(incremental_df)

    registry = read_table(spark, sample_dir, "etl_processes")
    assert not registry.filter("lastcompletiondttm IS NULL").isEmpty()
    plan = get_full_plan(
        extract_incremental_rows(
            transfers, registry, "load_dttm", datetime(2024, 3, 11)
        )
    )
    id_filters, time_filters = re.findall(
        r"file_transfers\.parquet.*PushedFilters: (.*)", plan
    )
    assert "In(process_id" in id_filters
    assert "GreaterThanOrEqual(load_dttm,20" in time_filters

    fetches = read_table(spark, sample_dir, "report_pages")
    recent_requests = select_completed_requests(
        read_table(spark, sample_dir, "report_requests"), since=date(2024, 3, 1)
    )
    pruned_fetches = prune_fetch_log(fetches, recent_requests)
    assert "GreaterThanOrEqual(fetch_id," in get_full_plan(pruned_fetches)
    assert (
        pruned_fetches.join(recent_requests, "report_run_id").count()
        == fetches.join(recent_requests, "report_run_id").count()
    )
    assert pruned_fetches.count() < fetches.count()


def test_run_tagging_does_not_shuffle_execution_log(spark, sample_dir):
    assert not re.search(
        "hashpartitioning|rangepartitioning",
        get_full_plan(runs.run_report(spark, sample_dir)),
    )


def test_all_rolling_averages_share_one_sort(spark, sample_dir):
    assert get_full_plan(runs.volume_alerts(spark, sample_dir)).count("Sort [") == 1


def test_load_tracker_report_is_sorted_by_time_descending(spark, sample_dir):
    timestamps = [
        row.utc_time_processed
        for row in feeds.load_tracker_report(spark, sample_dir).collect()
    ]
    assert timestamps == sorted(timestamps, reverse=True)


def test_read_and_materialize_preserve_session_config(spark, sample_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    materialize(read_table(session, sample_dir, "etl_params"))
    assert session.conf.getAll == original_conf
