"""Ad record schemas: the nested API record, the flat extract and the typed fact table."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

# Record fields, using the ads API's field names. The API returns every value as a string.
TEXT_FIELDS = (
    "date_start",
    "date_stop",
    "account_id",
    "account_name",
    "campaign_id",
    "campaign_name",
    "adset_id",
    "adset_name",
    "ad_id",
    "ad_name",
    "age",
    "gender",
    "impressions",
    "reach",
    "social_impressions",
    "social_reach",
    "clicks",
    "unique_clicks",
    "inline_link_clicks",
    "unique_inline_link_clicks",
    "inline_post_engagement",
    "call_to_action_clicks",
    "total_actions",
    "total_unique_actions",
    "spend",
    "frequency",
)
LIST_FIELDS = (
    "actions",
    "action_values",
    "unique_actions",
    "cost_per_action_type",
    "outbound_clicks",
    "unique_outbound_clicks",
    "video_avg_percent_watched_actions",
    "video_avg_time_watched_actions",
    "video_p25_watched_actions",
    "video_p50_watched_actions",
    "video_p75_watched_actions",
    "video_p95_watched_actions",
    "video_p100_watched_actions",
    "video_10_sec_watched_actions",
    "video_30_sec_watched_actions",
)
RECORD_FIELDS = TEXT_FIELDS + LIST_FIELDS

ACTION_LIST_TYPE = ArrayType(
    StructType().add("action_type", StringType()).add("value", StringType())
)
RECORD_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TEXT_FIELDS]
    + [StructField(name, ACTION_LIST_TYPE) for name in LIST_FIELDS]
)

# The natural key that defines a record's grain. Later reports restate a record under the same key.
RECORD_KEY = ("ad_id", "date_start", "date_stop", "age", "gender")

DATE_TYPE = DateType()
LABEL_TYPE = VarcharType(50)
COUNT_TYPE = LongType()
MONEY_TYPE = DecimalType(18, 2)

FIRST_VALUE_SUFFIX = "_0_value"


class FieldSource(Enum):
    """The part of a nested record that an extract field is read from."""

    PLAIN = "the record field of that name"
    ACTION = "the last entry of `actions` with that type"
    FIRST = "the first entry of that list"


@dataclass(frozen=True)
class ExtractField:
    """The mapping from a source record field to its extract column and fact table column."""

    source: str
    origin: FieldSource
    fact_name: str
    data_type: DataType
    required: bool = False

    @property
    def name(self) -> str:
        """The column's name in the extract."""
        return (
            self.source + FIRST_VALUE_SUFFIX
            if self.origin is FieldSource.FIRST
            else self.source
        )


# Extract columns in file order, each mapped to its target fact column.
EXTRACT_FIELDS = (
    ExtractField(
        "date_start", FieldSource.PLAIN, "report_start_dt", DATE_TYPE, required=True
    ),
    ExtractField(
        "date_stop", FieldSource.PLAIN, "report_end_dt", DATE_TYPE, required=True
    ),
    ExtractField("ad_id", FieldSource.PLAIN, "ad_id", LABEL_TYPE, required=True),
    ExtractField("ad_name", FieldSource.PLAIN, "ad_name", LABEL_TYPE),
    ExtractField("adset_id", FieldSource.PLAIN, "adset_id", LABEL_TYPE),
    ExtractField("adset_name", FieldSource.PLAIN, "adset_name", LABEL_TYPE),
    ExtractField("account_id", FieldSource.PLAIN, "account_id", LABEL_TYPE),
    ExtractField("account_name", FieldSource.PLAIN, "account_name", LABEL_TYPE),
    ExtractField("campaign_id", FieldSource.PLAIN, "campaign_id", LABEL_TYPE),
    ExtractField("campaign_name", FieldSource.PLAIN, "campaign_name", LABEL_TYPE),
    ExtractField("age", FieldSource.PLAIN, "target_age_range", LABEL_TYPE),
    ExtractField("gender", FieldSource.PLAIN, "target_gender", LABEL_TYPE),
    ExtractField(
        "video_avg_time_watched_actions",
        FieldSource.FIRST,
        "video_avg_time_watched",
        COUNT_TYPE,
    ),
    ExtractField("impressions", FieldSource.PLAIN, "impressions", COUNT_TYPE),
    ExtractField("spend", FieldSource.PLAIN, "spend", MONEY_TYPE),
    ExtractField(
        "page_engagement", FieldSource.ACTION, "page_engagement_count", COUNT_TYPE
    ),
    ExtractField("like", FieldSource.ACTION, "like_count", COUNT_TYPE),
    ExtractField(
        "post_engagement", FieldSource.ACTION, "post_engagement_count", COUNT_TYPE
    ),
    ExtractField("post", FieldSource.ACTION, "post_share_count", COUNT_TYPE),
    ExtractField("comment", FieldSource.ACTION, "comment_count", COUNT_TYPE),
    ExtractField(
        "post_reaction", FieldSource.ACTION, "post_reaction_count", COUNT_TYPE
    ),
    ExtractField(
        "video_avg_percent_watched_actions",
        FieldSource.FIRST,
        "video_avg_percent_watched",
        DecimalType(6, 2),
    ),
    ExtractField("outbound_clicks", FieldSource.FIRST, "outbound_clicks", COUNT_TYPE),
    ExtractField(
        "unique_outbound_clicks",
        FieldSource.FIRST,
        "unique_outbound_clicks",
        COUNT_TYPE,
    ),
    ExtractField("unique_clicks", FieldSource.PLAIN, "unique_clicks", COUNT_TYPE),
    ExtractField("link_click", FieldSource.ACTION, "link_clicks", COUNT_TYPE),
    ExtractField(
        "unique_inline_link_clicks", FieldSource.PLAIN, "unique_link_clicks", COUNT_TYPE
    ),
    ExtractField(
        "video_p25_watched_actions",
        FieldSource.FIRST,
        "video_p25_watched_count",
        COUNT_TYPE,
    ),
    ExtractField(
        "video_p50_watched_actions",
        FieldSource.FIRST,
        "video_p50_watched_count",
        COUNT_TYPE,
    ),
    ExtractField(
        "video_p75_watched_actions",
        FieldSource.FIRST,
        "video_p75_watched_count",
        COUNT_TYPE,
    ),
    ExtractField(
        "video_p95_watched_actions",
        FieldSource.FIRST,
        "video_p95_watched_count",
        COUNT_TYPE,
    ),
    ExtractField(
        "video_p100_watched_actions",
        FieldSource.FIRST,
        "video_p100_watched_count",
        COUNT_TYPE,
    ),
    ExtractField(
        "video_10_sec_watched_actions",
        FieldSource.FIRST,
        "video_10_sec_watched_count",
        COUNT_TYPE,
    ),
    ExtractField(
        "video_30_sec_watched_actions",
        FieldSource.FIRST,
        "video_30_sec_watched_count",
        COUNT_TYPE,
    ),
    ExtractField("frequency", FieldSource.PLAIN, "frequency", DecimalType(18, 7)),
    ExtractField("reach", FieldSource.PLAIN, "reach", COUNT_TYPE),
    ExtractField(
        "social_impressions", FieldSource.PLAIN, "social_impressions", COUNT_TYPE
    ),
    ExtractField("social_reach", FieldSource.PLAIN, "social_reach", COUNT_TYPE),
    ExtractField(
        "call_to_action_clicks", FieldSource.PLAIN, "call_to_action_clicks", COUNT_TYPE
    ),
)
EXTRACT_COLUMNS = tuple(field.name for field in EXTRACT_FIELDS)

FACT_COLUMNS = tuple(field.fact_name for field in EXTRACT_FIELDS)
FACT_KEY = (
    "ad_id",
    "report_start_dt",
    "report_end_dt",
    "target_age_range",
    "target_gender",
)
AUDIT_COLUMNS = (
    "data_breakdown",
    "source_system",
    "load_dttm",
    "extract_filename",
    "load_id",
    "rowhash",
    "is_testdata",
)
