"""Declared schemas of the raw logs and of the derived list types.

Raw files are read and checked against these schemas on entry (see
:func:`adlens.sources.tables.read_table`), so that a renamed or retyped column
fails the job early instead of producing silent NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BID_EVENTS = _struct(
    ("auction_id", StringType()),
    ("store_id", LongType()),
    ("bid_price", DecimalType(18, 4)),
    ("bid_status", StringType()),
    ("elimination_reason", StringType()),
    ("occurred_at", TimestampType()),
    ("partition_date", DateType()),
)

AD_FUNNEL = _struct(
    ("auction_id", StringType()),
    ("ad_request_id", StringType()),
    ("impression_id", StringType()),
    ("consumer_id", LongType()),
    ("store_id", LongType()),
    ("item_key", StringType()),
    ("quality_score", DoubleType()),
    ("expected_value", DoubleType()),
    ("true_bid", DoubleType()),
    ("pricing_metadata", StringType()),
    ("placement", StringType()),
    ("auction_at", TimestampType()),
)

CARD_VIEWS = _struct(
    ("impression_id", StringType()),
    ("consumer_id", LongType()),
    ("session_id", StringType()),
    ("store_id", LongType()),
    ("l1_category_id", StringType()),
    ("l2_category_id", StringType()),
    ("item_key", StringType()),
    ("card_position", IntegerType()),
    ("is_sponsored", BooleanType()),
    ("feature", StringType()),
    ("currency", StringType()),
    ("collection_type", StringType()),
    ("properties", StringType()),
    ("received_at", TimestampType()),
    ("event_at", TimestampType()),
    ("event_date", DateType()),
)

RANKER_LOGS = _struct(
    ("partition_date", DateType()),
    ("predictor", StringType()),
    ("model_id", StringType()),
    ("features", MapType(StringType(), StringType())),
    ("prediction", DoubleType()),
)

ARM_EXPOSURES = _struct(
    ("bucket_key", StringType()),
    ("arm", StringType()),
    ("first_exposure_at", TimestampType()),
)

STORE_TAGS = _struct(
    ("store_id", LongType()),
    ("store_kind", StringType()),
)

REQUEST_LISTS = _struct(
    ("ad_request_id", StringType()),
    ("day", DateType()),
    ("ranking_id", StringType()),
    ("session_id", StringType()),
    ("store_id", StringType()),
    ("l1_category_id", StringType()),
    ("l2_category_id", StringType()),
    ("ad_positions", StringType()),
    ("ad_quality_scores", StringType()),
    ("ad_expected_values", StringType()),
    ("ad_item_keys", StringType()),
    ("organic_positions", StringType()),
    ("organic_pctrs", StringType()),
    ("organic_item_keys", StringType()),
)

# Table name -> declared schema.
TABLES = {
    "bid_events": BID_EVENTS,
    "ad_funnel": AD_FUNNEL,
    "card_views": CARD_VIEWS,
    "ranker_logs": RANKER_LOGS,
    "arm_exposures": ARM_EXPOSURES,
    "store_tags": STORE_TAGS,
    "request_lists": REQUEST_LISTS,
}

# Columns each job needs; a file lacking one of them is rejected.
REQUIRED = {
    "bid_events": ("auction_id", "store_id", "bid_price", "bid_status", "occurred_at", "partition_date"),
    "ad_funnel": ("auction_id", "ad_request_id", "impression_id", "item_key", "quality_score",
                  "expected_value", "true_bid", "placement", "auction_at"),
    "card_views": ("impression_id", "store_id", "item_key", "card_position", "is_sponsored", "feature",
                   "currency", "received_at", "event_at"),
    "ranker_logs": ("partition_date", "predictor", "model_id", "features", "prediction"),
    "arm_exposures": ("bucket_key", "arm", "first_exposure_at"),
    "store_tags": ("store_id", "store_kind"),
    "request_lists": ("ad_request_id", "day", "ad_positions", "ad_quality_scores", "ad_expected_values",
                      "ad_item_keys", "organic_positions", "organic_pctrs", "organic_item_keys"),
}

# Element types of the typed page lists.
AD_ENTRY = _struct(
    ("item_key", StringType()),
    ("position", IntegerType()),
    ("engagement", DoubleType()),
    ("revenue", DoubleType()),
    ("true_bid", DoubleType()),
)
STORED_AD_ENTRY = _struct(
    ("item_key", StringType()),
    ("position", IntegerType()),
    ("engagement", DoubleType()),
    ("revenue", DoubleType()),
)
ORGANIC_ENTRY = _struct(
    ("item_key", StringType()),
    ("position", IntegerType()),
    ("engagement", DoubleType()),
)
SLATE_ENTRY = _struct(
    ("source", StringType()),
    ("item_key", StringType()),
    ("revenue", DoubleType()),
    ("engagement", DoubleType()),
    ("index", IntegerType()),
    ("position", IntegerType()),
)

AD_LIST = ArrayType(AD_ENTRY)
ORGANIC_LIST = ArrayType(ORGANIC_ENTRY)
SLATE = ArrayType(SLATE_ENTRY)
