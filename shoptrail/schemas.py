"""Schemas for the four feeds and the tables derived from them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

BATCH_HOUR = "file_key_date"

# Columns not listed here are strings.
COLUMN_TYPES = {
    "event_timestamp": "timestamp_ntz",
    "device_is_mobile": "int",
    "geo_latitude": "double",
    "geo_longitude": "double",
    "confirmation_time": "timestamp_ntz",
    BATCH_HOUR: "timestamp_ntz",
}

UNKNOWN_ADDRESS = "0.0.0.0"

# Defaults for missing values, as SQL literals. Other columns default to the empty string.
COLUMN_DEFAULTS = {
    "event_timestamp": "TIMESTAMP_NTZ '1970-01-01 00:00:00'",
    "device_is_mobile": "0",
    "ip_address": f"'{UNKNOWN_ADDRESS}'",
    "geo_latitude": "0D",
    "geo_longitude": "0D",
}


def schema_of(columns: Iterable[str]) -> str:
    """Return the DDL schema for the given feed, core or purchase columns."""
    return ", ".join(f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in columns)


@dataclass(frozen=True)
class Feed:
    """Definition of an hourly feed. The first column is its join key."""

    kind: str
    columns: tuple[str, ...]
    sort_key: str

    @property
    def name(self) -> str:
        return f"{self.kind}_events"

    @property
    def table_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def archive_name(self) -> str:
        return f"{self.name}.jsonl.zip"

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.columns[1:]

    @property
    def table_schema(self) -> str:
        return schema_of([*self.columns, BATCH_HOUR])


BROWSER = Feed(
    "browser",
    (
        "event_id",
        "event_timestamp",
        "event_type",
        "click_id",
        "browser_name",
        "browser_user_agent",
        "browser_language",
    ),
    sort_key="event_timestamp",
)
DEVICE = Feed(
    "device",
    (
        "click_id",
        "os",
        "os_name",
        "os_timezone",
        "device_type",
        "device_is_mobile",
        "user_custom_id",
        "user_domain_id",
    ),
    sort_key="click_id",
)
GEO = Feed(
    "geo",
    (
        "click_id",
        "geo_country",
        "geo_timezone",
        "geo_region_name",
        "ip_address",
        "geo_latitude",
        "geo_longitude",
    ),
    sort_key="click_id",
)
LOCATION = Feed(
    "location",
    (
        "event_id",
        "page_url",
        "page_url_path",
        "referer_url",
        "referer_medium",
        "utm_medium",
        "utm_source",
        "utm_content",
        "utm_campaign",
    ),
    sort_key="event_id",
)

# Order matters: an archive member is routed to the first feed whose name appears in its file name.
FEEDS = (BROWSER, DEVICE, GEO, LOCATION)
SIDE_FEEDS = (LOCATION, GEO, DEVICE)

CORE_COLUMNS = (
    *BROWSER.columns,
    *LOCATION.attributes,
    *GEO.attributes,
    *DEVICE.attributes,
    BATCH_HOUR,
)

# Attributes that a purchased item inherits from its product view event.
ITEM_ATTRIBUTES = (
    "device_type",
    "device_is_mobile",
    "browser_name",
    "utm_medium",
    "utm_source",
    "utm_content",
    "utm_campaign",
    "user_custom_id",
)
PURCHASE_COLUMNS = (
    "click_id",
    "confirmation_time",
    "page_url",
    "event_timestamp",
    *ITEM_ATTRIBUTES,
)
PURCHASE_KEY = ("click_id", "event_timestamp")
ORDER_KEY = ("click_id", "confirmation_time")

ARCHIVE_SCHEMA = "path string, modified_at timestamp_ntz, content binary"
FILTER_SCHEMA = (
    "filter_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
    "browsers array<string>, devices array<string>, sources array<string>"
)


class RawTables(NamedTuple):
    """Raw DataFrames for the four feeds, each with a batch hour column."""

    browser: DataFrame
    device: DataFrame
    geo: DataFrame
    location: DataFrame

    def of(self, feed: Feed) -> DataFrame:
        return getattr(self, feed.kind)

    def by_feed(self) -> Iterator[tuple[Feed, DataFrame]]:
        return zip(FEEDS, self)
