"""Test flattening, pivoting and conforming DataFrames to a target schema."""

from __future__ import annotations

from datetime import date

import pytest

from adloom.operators import reshape
from adloom.operators.profiling import leaf_profile
from adloom.operators.records import flatten_insights
from adloom.plans.extracts import jobs
from adloom.plans.extracts.stored_records import select_report
from adloom.schemas import EXTRACT_COLUMNS
from adloom.session import session_settings
from adloom.sinks.table_store import TableStore
from adloom.sources.tables import read_table
from tests.support import multiset, create_df, collect_row_multiset, write_tables

RECORD = {
    "date_start": "2024-01-05",
    "date_stop": "2024-02-05",
    "ad_id": "61310000000686017",
    "spend": "0.96",
    "clicks": "3",
    "unique_clicks": "2",
    "actions": [
        ("video_view", "42"),
        ("link_click", "9"),
        ("link_click", "1"),
        ("brand_new_type", "5"),
    ],
    "video_p100_watched_actions": [("any_type", "12"), ("video_view", "99")],
    "video_10_sec_watched_actions": [("video_view", "19")],
    "outbound_clicks": [],
}


@pytest.mark.parametrize(
    ("legacy", "differing"),
    [
        (False, {"unique_clicks": "2", "video_10_sec_watched_actions_0_value": "19"}),
        (True, {"clicks": "3"}),
    ],
)
def test_flattens_single_record(spark, legacy, differing):
    flat_record = (
        flatten_insights(create_df(spark, "insight_records", [RECORD]), legacy=legacy)
        .first()
        .asDict()
    )
    assert len(flat_record) == 39
    assert {
        name: value for name, value in flat_record.items() if value is not None
    } == {
        **{
            name: RECORD[name] for name in ("date_start", "date_stop", "ad_id", "spend")
        },
        "link_click": "1",
        "video_p100_watched_actions_0_value": "12",
        **differing,
    }


def test_composed_reshape_operators_match_flatten_insights(spark, sample_dir):
    records = read_table(spark, sample_dir, "insight_records")
    wide_df = reshape.drop_matching_columns(
        reshape.flatten_nested(reshape.pivot_actions(records)), regex="_action_type"
    )
    assert collect_row_multiset(
        reshape.conform_columns(wide_df, EXTRACT_COLUMNS)
    ) == collect_row_multiset(flatten_insights(records))


def test_flatten_nested_handles_arbitrary_depth(spark):
    schema = "`a.b` int, box struct<items: array<struct<tags: array<string>>>>, never array<int>"
    df = create_df(
        spark,
        schema,
        [
            (1, {"items": [{"tags": ["x", "y"]}, {"tags": ["z"]}, None]}, []),
            (2, None, None),
        ],
    )
    flat_df = reshape.flatten_nested(df)
    assert flat_df.columns == [
        "a.b",
        "box_items_0_tags_0",
        "box_items_0_tags_1",
        "box_items_1_tags_0",
    ]
    assert collect_row_multiset(flat_df) == multiset(
        (1, "x", "y", "z"), (2, None, None, None)
    )
    assert reshape.flatten_nested(df, "/", max_items=1).columns == [
        "a.b",
        "box/items/0/tags/0",
        "never/0",
    ]
    assert collect_row_multiset(leaf_profile(df)) == multiset(
        ("a.b", 2, "1", "2"),
        *[
            (name, 1, value, value)
            for name, value in zip(flat_df.columns[1:], "xyz", strict=True)
        ],
    )


def test_flatten_nested_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="same name"):
        reshape.flatten_nested(create_df(spark, "a_b int, a struct<b: int>", []))


def test_leaf_profile_handles_nulls_empty_strings_duplicates_and_empty_input(spark):
    schema = "text string, number int, items array<struct<kind: string, value: string>>, never array<int>"
    duplicate_row = ("", 10, [("é", None), None], [])
    df = create_df(
        spark,
        schema,
        [
            duplicate_row,
            duplicate_row,
            (None, 9, [("z", "")], None),
            (None, None, None, None),
        ],
    )
    assert collect_row_multiset(leaf_profile(df, "/")) == multiset(
        ("text", 2, "", ""),
        ("number", 3, "9", "10"),
        ("items/0/kind", 3, "z", "é"),
        ("items/0/value", 1, "", ""),
        ("items/1/kind", 0, None, None),
        ("items/1/value", 0, None, None),
    )
    assert collect_row_multiset(leaf_profile(create_df(spark, schema, []))) == multiset(
        ("text", 0, None, None), ("number", 0, None, None)
    )
    assert collect_row_multiset(leaf_profile(df.select("never"))) == multiset()


def test_long_arrays_are_fully_profiled_without_one_column_per_element(spark):
    long_array = list(range(500))
    df = create_df(
        spark,
        "a array<int>, b array<array<int>>",
        [(long_array, [[7], long_array[:40]]), ([*[-1] * 40, None], None)],
    )
    assert collect_row_multiset(leaf_profile(df)) == multiset(
        *[(f"a_{i}", 2, "-1", str(i)) for i in long_array[:40]],
        *[(f"a_{i}", 1, str(i), str(i)) for i in long_array[40:]],
        ("b_0_0", 1, "7", "7"),
        *[(f"b_1_{i}", 1, str(i), str(i)) for i in long_array[:40]],
    )
    skewed_df = create_df(spark, "a array<int>", [(long_array,), *[([1],)] * 499])
    assert [name for name, _ in reshape.split_leaves_and_overflow(skewed_df)[0]] == [
        "a_0",
        "a_1",
        "a_2",
        "a_3",
    ]


def test_pivot_disambiguates_colliding_action_type_names(spark):
    actions = [
        ("Like", "1"),
        ("like", "2"),
        ("record_id", "3"),
        ("pixel.buy", "4"),
        ("", "5"),
    ]
    records = create_df(
        spark, "insight_records", [{"record_id": 7, "actions": actions}]
    ).select("record_id", "actions")
    wide_df = reshape.pivot_actions(records)
    values_by_type = {
        field.metadata.get("action_type"): value
        for field, value in zip(wide_df.schema, wide_df.first(), strict=True)
    }
    assert values_by_type == {None: 7, **dict(actions)}
    assert len({name.lower() for name in wide_df.columns}) == 6

    with session_settings(spark, {"spark.sql.pivotMaxValues": "4"}), pytest.raises(
        ValueError, match="over 4"
    ):
        reshape.pivot_actions(records)


def test_action_type_min_share_is_inclusive(spark):
    rows = [
        {"actions": [("twice", "1"), ("twice", "2")]},
        *[{"actions": [("edge", None)]}] * 2,
        *[{}] * 197,
    ]
    assert reshape.find_action_types(
        create_df(spark, "insight_records", rows), min_share=0.01
    ) == ["edge"]


def test_conform_and_union(spark):
    old_df = create_df(spark, "b string, extra int", [("1", 0)])
    new_df = create_df(spark, "a string, b string", [("x", "2")] * 2)
    assert collect_row_multiset(
        reshape.conform_columns(old_df, ["a", "b", "c"], {"c": 8})
    ) == multiset((None, "1", 8))
    assert collect_row_multiset(reshape.union_extracts(old_df, new_df)) == multiset(
        ("1", 0, None), ("2", None, "x"), ("2", None, "x")
    )
    assert reshape.union_extracts(old_df, new_df, new_df, distinct=True).count() == 2


def test_select_report_restricts_accounts_dates_and_fields(spark):
    date_ranges = [
        ("a", "01", "02"),
        ("a", "02", "03"),
        ("a", "03", "03"),
        ("a", "03", "04"),
        ("b", "02", "02"),
    ]
    records = [
        {
            "account_id": account,
            "date_start": f"2024-01-{start}",
            "date_stop": f"2024-01-{stop}",
            "spend": start,
        }
        for account, start, stop in date_ranges
    ]
    records_df = create_df(spark, "insight_records", records)
    report = select_report(
        records_df, ["a"], date(2024, 1, 2), date(2024, 1, 3), ["spend"]
    )
    assert report.columns == ["date_start", "date_stop", "age", "gender", "spend"]
    assert collect_row_multiset(report, "spend") == multiset(("02",), ("03",))


def test_reshape_jobs_write_output_tables(spark, tmp_path):
    records = [{"record_id": 1, **RECORD}, {"record_id": 1, **RECORD}, {"record_id": 2}]
    data_dir = write_tables(tmp_path / "in", insight_records=records)
    output_dir = str(tmp_path / "out")
    for job in (jobs.flatten_nested, jobs.pivot_common_actions, jobs.actions_to_map):
        job(spark, data_dir, output_dir=output_dir)
    store = TableStore(spark, output_dir)

    flat_df = store.read("flat_records")
    assert collect_row_multiset(
        flat_df, "record_id", "video_p100_watched_actions_1_value"
    ) == multiset((1, "99"), (1, "99"), (2, None))
    assert not [
        name
        for name in flat_df.columns
        if name.startswith("actions_") or "_action_type" in name
    ]
    assert collect_row_multiset(store.read("common_actions")) == multiset(
        (1, "5", "1", "42"), (2, None, None, None)
    )
    mapped_rows = store.read("mapped_records").orderBy("record_id").collect()
    assert [row.outbound_clicks_record for row in mapped_rows] == [{}, None]
