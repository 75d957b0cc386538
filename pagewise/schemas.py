"""Declared record schemas and the fixed vocabularies of the tracking data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


# A brochure opened by a user: the 22 tracked fields, in their declared order.
CLICK_SCHEMA = _fields(
    ("brochure_click_id", LongType()),
    ("brochure_click_uuid", StringType()),
    ("brochure_id", LongType()),
    ("date_time", StringType()),
    ("event", StringType()),
    ("ip", StringType()),
    ("location_device_lat", DoubleType()),
    ("location_device_lng", DoubleType()),
    ("location_intended_lat", DoubleType()),
    ("location_intended_lng", DoubleType()),
    ("no_profile", BooleanType()),
    ("page", LongType()),
    ("page_type", StringType()),
    ("restricted_ip", BooleanType()),
    ("traffic_source_type", StringType()),
    ("traffic_source_value", StringType()),
    ("treatment", StringType()),
    ("user_agent", StringType()),
    ("user_ident", StringType()),
    ("user_zip", StringType()),
    ("visit_id", LongType()),
    ("visit_origin_type", StringType()),
)

# Page turns and exits share seven fields; enters add the reported screen size.
PAGE_TURN_SCHEMA = _fields(
    ("brochure_click_uuid", StringType()),
    ("date_time", StringType()),
    ("event", StringType()),
    ("ip_address", StringType()),
    ("page", LongType()),
    ("page_view_mode", StringType()),
    ("user_agent", StringType()),
)
PAGE_EXIT_SCHEMA = PAGE_TURN_SCHEMA
PAGE_ENTER_SCHEMA = _fields(
    ("brochure_click_uuid", StringType()),
    ("date_time", StringType()),
    ("event", StringType()),
    ("ip_address", StringType()),
    ("page", LongType()),
    ("page_view_mode", StringType()),
    ("screen_size", StringType()),
    ("user_agent", StringType()),
)

# The family of page events: the union of the three log records, tagged by log.
PAGE_EVENT_SCHEMA = _fields(
    ("brochure_click_uuid", StringType()),
    ("date_time", StringType()),
    ("event", StringType()),
    ("ip_address", StringType()),
    ("page", LongType()),
    ("page_view_mode", StringType()),
    ("screen_size", StringType()),
    ("user_agent", StringType()),
)

# The per-user reading summary.
SUMMARY_SCHEMA = _fields(
    ("user_ident", StringType()),
    ("total_views", LongType()),
    ("total_enters", LongType()),
    ("total_exits", LongType()),
    ("total_undefined", LongType()),
)
METRICS = ("total_views", "total_enters", "total_exits", "total_undefined")

# Event kinds as the trackers spell them, plus the sentinel for a click
# without any event in a log.
PAGE_TURN = "PAGE_TURN"
ENTER_VIEW = "ENTER_VIEW"
EXIT_VIEW = "EXIT_VIEW"
BROCHURE_CLICK = "brochure_click"
UNDEFINED = "UNDEFINED"

# View modes: two or one pages on screen, and the text the unmatched-click
# sentinel carries (a string, not a null).
DOUBLE_PAGE_MODE = "DOUBLE_PAGE_MODE"
SINGLE_PAGE_MODE = "SINGLE_PAGE_MODE"
NO_MODE = "None"

# The three event logs: table name, the event kind it holds, the summary
# metric it feeds and its record schema.
LOG_TABLES = ("page_turns", "page_enters", "page_exits")
LOG_KIND = {"page_turns": PAGE_TURN, "page_enters": ENTER_VIEW, "page_exits": EXIT_VIEW}
KIND_METRIC = {PAGE_TURN: "total_views", ENTER_VIEW: "total_enters", EXIT_VIEW: "total_exits"}
LOG_SCHEMA = {
    "page_turns": PAGE_TURN_SCHEMA,
    "page_enters": PAGE_ENTER_SCHEMA,
    "page_exits": PAGE_EXIT_SCHEMA,
}

# Catalogue change history: the fields a current-state view keeps.
CATALOGUE_COLUMNS = (
    "id",
    "version",
    "publisher_id",
    "title",
    "state",
    "page_count",
    "valid_from",
    "valid_until",
    "max_distance",
    "history_timestamp",
)
