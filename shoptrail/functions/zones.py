"""Convert UTC to local time using the time zone names in the geo feed."""

from __future__ import annotations

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# IANA names missing from Java's zone ids, mapped to equivalent supported zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}

_iana_names = cache(available_timezones)


def local_hour(spark: SparkSession, time_col: str, zone_col: str) -> Column:
    """Return the local hour of a UTC timestamp, or null if the zone is not an exact IANA name.

    Without this check, Spark would fail on unknown names and accept offsets and abbreviations.
    """
    java = spark.sparkContext._jvm.java
    java_zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zones_sql = ", ".join(
        f"'{name}'" for name in sorted(_iana_names().intersection(java_zone_ids))
    )
    valid_zone = F.when(F.expr(f"{zone_col} IN ({zones_sql})"), F.col(zone_col))
    for alias, name in _ZONE_ALIASES.items():
        valid_zone = valid_zone.when(F.col(zone_col) == alias, name)
    return F.hour(F.convert_timezone(F.lit("UTC"), valid_zone, time_col))
