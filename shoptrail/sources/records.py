"""Parse raw JSON lines into validated, typed feed records."""

from __future__ import annotations

from math import inf
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.defaults import with_defaults
from shoptrail.schemas import BATCH_HOUR, COLUMN_TYPES, FEEDS, Feed
from shoptrail.sources.archives import line_text

BAD_JSON = "bad_json"
BAD_VALUE = "bad_value"

_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Required formats for fields that are not free text.
FIELD_FORMATS = {
    "event_timestamp": _DATE
    + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?",
    "device_is_mobile": r"true|false|0|1",
    "ip_address": rf"{_OCTET}(\.{_OCTET}){{3}}",
    "geo_latitude": _DECIMAL,
    "geo_longitude": _DECIMAL,
}

# Parsed as a variant, because a string cannot distinguish quoted from unquoted values.
_BARE_FIELD = "device_is_mobile"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Spark's parser converts unquoted decimals to doubles. To preserve their digits, they are first
# quoted and wrapped in a marker that occurs in no input line, then unwrapped after parsing.
_MARKER = uuid4().hex
_STRING_END = r'(?:[^"\\]++|\\(?s:.))*+"'
_BARE_DECIMAL = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
_UP_TO_DECIMAL = rf'\G((?:"{_STRING_END}|[^"\d-]++|-?\d++(?![.eE]))*+)({_BARE_DECIMAL})'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_END}(?=\s*+:))*+")({_STRING_END})'


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each raw line against its feed's fixed schema.

    Adds one struct of raw field values per feed, named after the feed's kind and null for other
    feeds' lines, plus ``reason`` and ``field`` columns describing any validation failure.
    """
    kinds = [feed.kind for feed in FEEDS]
    feed_cols = [
        _when_feed(feed, _parse_feed_line(feed)).alias(feed.kind) for feed in FEEDS
    ]
    # Use a generator expression so Spark does not reparse the line for each reference in a filter.
    parsed_df = lines_df.select("*", F.inline(F.array(F.struct(*feed_cols))))
    records_df = parsed_df.withColumns(
        {kind: _single_object(F.col(kind)) for kind in kinds}
    )

    is_object = F.expr(" OR ".join(f"{kind} IS NOT NULL" for kind in kinds))
    reason = (
        F.when(F.isnull("table_name") | F.isnull("line"), None)
        .when(~is_object, BAD_JSON)
        .when(F.isnotnull("field"), BAD_VALUE)
    )
    invalid_fields = [
        F.when(_violates_format(feed, name), name)
        for feed in FEEDS
        for name in feed.columns
        if name in FIELD_FORMATS
    ]
    return records_df.withColumn("field", F.coalesce(*invalid_fields)).withColumn(
        "reason", reason
    )


def to_typed_rows(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert parsed lines to rows of the feed's raw table. All lines must be valid."""
    feed_df = parsed_df.where(
        (F.col("table_name") == feed.table_name) & F.isnotnull(feed.kind)
    )
    typed_cols = [_typed_value(feed, name).alias(name) for name in feed.columns]
    return with_defaults(
        feed_df.select(*typed_cols, BATCH_HOUR), [*feed.columns, BATCH_HOUR]
    )


def count_field_types(lines_df: DataFrame) -> DataFrame:
    """Count lines by raw table, batch hour, top-level field and JSON type.

    This exposes schema drift (added, removed or retyped fields) before it affects a report.
    """
    # Prefix string values with "s" so that the first character of any value identifies its type.
    prefixed_text = F.regexp_replace(line_text(), _UP_TO_STRING_VALUE, "$1s$2")
    # Use a generator expression so Spark does not reparse the line for each reference.
    parsed = F.explode(
        F.array(_parse_with_checksum(prefixed_text, "map<string, string>"))
    )
    record = _single_object(F.col("parsed"))
    # There are few distinct record schemas, so aggregate by schema before exploding into fields.
    schema_counts_df = (
        lines_df.where(F.isnotnull("table_name"))
        .withColumn("parsed", parsed)
        .groupBy(
            "table_name",
            BATCH_HOUR,
            F.map_keys(record).alias("field"),
            F.transform(F.map_values(record), _json_type).alias("kind"),
        )
        .count()
    )
    fields = F.inline(F.array_distinct(F.arrays_zip("field", "kind")))
    known_field_checks = [
        _when_feed(feed, F.col("field").isin(*feed.columns)) for feed in FEEDS
    ]
    return (
        schema_counts_df.select("table_name", BATCH_HOUR, fields, "count")
        .groupBy("table_name", BATCH_HOUR, "field", "kind")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("known", F.coalesce(*known_field_checks))
    )


def _when_feed(feed: Feed, value: Column) -> Column:
    return F.when(F.col("table_name") == feed.table_name, value)


def _line_checksum() -> Column:
    return F.xxhash64("line").cast("string")


def _parse_feed_line(feed: Feed) -> Column:
    fields = (
        f"{name} {'variant' if name == _BARE_FIELD else 'string'}"
        for name in feed.columns
    )
    text = F.regexp_replace(line_text(), _UP_TO_DECIMAL, f'$1"{_MARKER}<$2>{_MARKER}"')
    return _parse_with_checksum(text, f"struct<{', '.join(fields)}, _seal string>")


def _parse_with_checksum(text: Column, item_type: str) -> Column:
    """Parse a line as the first element of a JSON array, followed by a checksum sentinel.

    ``from_json`` ignores trailing content after the first value. The sentinel holds a hash of the
    line, so it is the second element only if the line is exactly one JSON value.
    """
    parts = [
        F.lit('{"items":['),
        text,
        F.lit(',{"_seal":"'),
        _line_checksum(),
        F.lit('"}]}'),
    ]
    return F.from_json(
        F.concat(*parts),
        f"items array<{item_type}>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def _single_object(parsed: Column) -> Column:
    items = parsed["items"]
    is_valid = parsed["damage"].isNull() & (
        F.get(items, 1)["_seal"] == _line_checksum()
    )
    return F.when(is_valid, F.get(items, 0))


def _field_text(feed: Feed, name: str) -> Column:
    value = F.col(feed.kind)[name]
    if name == _BARE_FIELD:
        return F.nullif(F.to_json(value), F.lit("null"))
    unwrapped = F.regexp_replace(value, f'"?{_MARKER}<|>{_MARKER}"?', "")
    return F.when(value.contains(_MARKER), unwrapped).otherwise(value)


def _typed_value(feed: Feed, name: str) -> Column:
    text = _field_text(feed, name)
    if name == _BARE_FIELD:
        text = text.try_cast("boolean")
    return text.try_cast(COLUMN_TYPES[name]) if name in COLUMN_TYPES else text


def _violates_format(feed: Feed, name: str) -> Column:
    text = _field_text(feed, name)
    value = _typed_value(feed, name)
    is_castable = (
        F.abs(value) < inf if COLUMN_TYPES.get(name) == "double" else value.isNotNull()
    )
    is_valid = text.rlike(rf"\A({FIELD_FORMATS[name]})\z") & is_castable
    return text.isNotNull() & ~is_valid.eqNullSafe(True)


def _json_type(text: Column) -> Column:
    """Infer a value's JSON type from its first character."""
    types_by_prefix = F.expr(
        "map('s', 'string', 't', 'boolean', 'f', 'boolean', '{', 'object', '[', 'array')"
    )
    type_name = F.try_element_at(types_by_prefix, F.left(text, F.lit(1)))
    return F.when(text.isNull(), "null").otherwise(
        F.coalesce(type_name, F.lit("number"))
    )
