"""Named SQL views that always reflect the current contents of a warehouse.

A view created from a DataFrame pins its file listing at creation time. These views are defined in
SQL over the table directories instead, so Spark lists the files again for every query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.defaults import or_default
from shoptrail.functions.ids import packed, unpacked
from shoptrail.schemas import (
    BATCH_HOUR,
    BROWSER,
    CORE_COLUMNS,
    DEVICE,
    GEO,
    LOCATION,
    Feed,
)
from shoptrail.session import scoped_settings
from shoptrail.storage.files import Folder
from shoptrail.storage.table import get_listing_settings
from shoptrail.storage.warehouse import Warehouse

# A view captures the settings it was created with. This one reads batch hours without a time zone.
_VIEW_SETTINGS = {"spark.sql.timestampType": "TIMESTAMP_NTZ"}
# A session gets one salt bucket (slice) per 1/_SHARES of core that it accounts for. Fewer than
# _SHARES sessions are salted at any data volume, and bot sessions are salted as they appear.
_SHARES = 1000
# Session sizes only affect join partitioning, so hash collisions are harmless.
_SESSION_HASH_EXPR = "xxhash64(click_id)"
_ID_COLUMNS = ("event_id", "click_id", "user_domain_id")


def create_core_view(
    warehouse: Warehouse, name: str = "core_events", namespace: str | None = None
) -> None:
    """Create the core view over the raw tables, so late-arriving side rows appear immediately.

    The view is persisted in the catalog if ``namespace`` is given, and is temporary otherwise.
    """
    spark = warehouse.spark

    def raw_table_sql(feed: Feed) -> str:
        table = warehouse.raw(feed)
        if not Folder(spark, table.path).has_match(f"{BATCH_HOUR}=*"):
            # Spark needs at least one file to infer the schema.
            table.clear_partition(datetime(1970, 1, 1))
        return f"parquet.{quote_identifier(table.path)}"

    def side_table_sql(feed: Feed) -> str:
        columns = ", ".join(map(or_default, feed.columns))
        return f"(SELECT {columns} FROM {raw_table_sql(feed)} WHERE {feed.key} != '')"

    def session_variants_sql(feed: Feed) -> str:
        attributes = ", ".join(feed.attributes)
        distinct_sql = f"SELECT DISTINCT {_SESSION_HASH_EXPR} AS session, hash({attributes}) FROM {side_table_sql(feed)}"
        return f"SELECT session, '{feed.kind}' FROM ({distinct_sql})"

    def replicated_side_sql(feed: Feed) -> str:
        return f"""
            SELECT /*+ BROADCAST(large) */ different.*,
                explode(sequence(0, coalesce(slices, 1) - 1)) AS slice
            FROM (SELECT DISTINCT {_build_select_list(packed, feed.columns)} FROM {side_table_sql(feed)}) AS different
            LEFT JOIN large ON xxhash64({unpacked("click_id")}) = session
        """

    view_clause = (
        f"VIEW {quote_identifier(namespace, name)}"
        if namespace
        else f"TEMPORARY VIEW {quote_identifier(name)}"
    )
    # Events without an id match no page. To avoid skew they use a surrogate join key, which is
    # too short to collide with a packed id.
    ddl = f"""
        CREATE OR REPLACE {view_clause} AS
        WITH sizes AS (
            SELECT session, count_if(kind = 'browser') AS events,
                double(count_if(kind = 'browser')) * greatest(count_if(kind = 'geo'), 1)
                    * greatest(count_if(kind = 'device'), 1) AS size
            FROM (
                SELECT {_SESSION_HASH_EXPR} AS session, 'browser' AS kind FROM {raw_table_sql(BROWSER)}
                UNION ALL {session_variants_sql(GEO)}
                UNION ALL {session_variants_sql(DEVICE)}
            )
            GROUP BY session
        ), large AS (
            SELECT session, int(least(events, ceil(size / share))) AS slices
            FROM (SELECT *, (SELECT sum(size) / {_SHARES} FROM sizes) AS share FROM sizes)
            WHERE size > share
        ), events AS (
            SELECT /*+ BROADCAST(large) */ {_build_select_list(packed, BROWSER.columns)}, {BATCH_HOUR},
                pmod(hash(event_id, event_timestamp, {BATCH_HOUR}), coalesce(slices, 1)) AS slice,
                if(event_id != '', NULL, string(hash(click_id, event_timestamp))) AS stand_in
            FROM {raw_table_sql(BROWSER)} LEFT JOIN large ON {_SESSION_HASH_EXPR} = session
        ), pages AS (
            SELECT {packed("event_id")} AS page_id, * EXCEPT (event_id) FROM {side_table_sql(LOCATION)}
        ), joined AS (
            SELECT {_build_select_list(unpacked, CORE_COLUMNS)}
            FROM events
            LEFT JOIN pages ON coalesce(binary(stand_in), event_id) = page_id
            LEFT JOIN ({replicated_side_sql(GEO)}) USING (click_id, slice)
            LEFT JOIN ({replicated_side_sql(DEVICE)}) USING (click_id, slice)
        )
        SELECT {", ".join(map(or_default, CORE_COLUMNS))} FROM joined
    """
    with scoped_settings(spark, _VIEW_SETTINGS | get_listing_settings(spark)):
        spark.sql(ddl)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Return the current contents of the view."""
    with scoped_settings(spark, get_listing_settings(spark)):
        return spark.table(quote_identifier(name))


def quote_identifier(*parts: str) -> str:
    """Backtick-quote each part and join them into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _build_select_list(convert_id: Callable[[str], str], columns: Iterable[str]) -> str:
    """Build a SQL select list, applying ``convert_id`` to the id columns."""
    return ", ".join(
        f"{convert_id(name)} AS {name}" if name in _ID_COLUMNS else name
        for name in columns
    )
