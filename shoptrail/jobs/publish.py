"""Register warehouse tables as persistent catalog objects that any Spark session can query."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs.views import create_core_view, quote_identifier
from shoptrail.operators.frames import union_all
from shoptrail.schemas import BATCH_HOUR, FEEDS
from shoptrail.session import scoped_settings
from shoptrail.storage.files import Folder
from shoptrail.storage.table import BY_BATCH_HOUR, Table, get_listing_settings
from shoptrail.storage.warehouse import Warehouse

# Tables created with this setting use partition discovery, so loads need not register partitions.
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


class _CatalogEntry(NamedTuple):
    name: str
    layer: str
    # None for the live view.
    table: Table | None
    time: str = BATCH_HOUR


def publish(warehouse: Warehouse, namespace: str) -> None:
    """Register the raw tables, core, its live view and the marts, replacing existing entries.

    No data is copied or removed. A session that has already read a table needs ``REFRESH TABLE``
    to see later loads, while the view is always current.
    """
    spark = warehouse.spark
    create_sql = f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {_sql_string_literal(warehouse.root)}"
    spark.sql(create_sql)
    for name, _, table, _ in _list_catalog_entries(warehouse):
        if table is None:
            create_core_view(warehouse, name, namespace)
        else:
            _register_table(table, quote_identifier(namespace, name))


def describe_published(
    spark: SparkSession, warehouse: Warehouse, namespace: str
) -> DataFrame:
    """Return each catalog object's layer, kind, row count and time range, as seen by ``spark``."""

    def describe_entry(entry: _CatalogEntry) -> DataFrame:
        qualified_name = quote_identifier(namespace, entry.name)
        kind = (
            "view"
            if spark.catalog.getTable(qualified_name).tableType == "VIEW"
            else "table"
        )
        return spark.table(qualified_name).agg(
            F.lit(entry.name).alias("object_name"),
            F.lit(entry.layer).alias("layer"),
            F.lit(kind).alias("kind"),
            F.count("*").alias("row_count"),
            F.min(entry.time).alias("first_time"),
            F.max(entry.time).alias("last_time"),
        )

    with scoped_settings(spark, get_listing_settings(spark)):
        return union_all(map(describe_entry, _list_catalog_entries(warehouse)))


def _list_catalog_entries(warehouse: Warehouse) -> list[_CatalogEntry]:
    return [
        *(_CatalogEntry(feed.table_name, "raw", warehouse.raw(feed)) for feed in FEEDS),
        _CatalogEntry("core_events", "core", warehouse.core),
        _CatalogEntry("core_live_view", "core", None),
        _CatalogEntry("purchases_mart", "dm", warehouse.purchases, "confirmation_time"),
        _CatalogEntry(
            "purchases_by_product", "dm", warehouse.first_purchases, "confirmation_time"
        ),
        _CatalogEntry("events_per_hour", "dm", warehouse.events_per_hour, "hr"),
        _CatalogEntry("raw_monitoring", "dm", warehouse.raw_monitoring),
    ]


def _register_table(table: Table, name: str) -> None:
    spark = table.spark
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} was not published from a warehouse, so it is left as it is"
        )
    if table.partitioning == BY_BATCH_HOUR:
        layout_clause = f"PARTITIONED BY ({BATCH_HOUR})"
    else:
        # Daily partitions are a storage detail and should not be exposed as a column.
        layout_clause = "OPTIONS (recursiveFileLookup true)"
    Folder(spark, table.path).create()
    schema_ddl = table.scan([]).select(*table.columns).schema.toDDL()
    create_sql = f"CREATE TABLE {name} ({schema_ddl}) USING parquet {layout_clause} LOCATION {_sql_string_literal(table.path)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    with scoped_settings(
        spark, _PARTITION_DISCOVERY_SETTINGS | get_listing_settings(spark)
    ):
        spark.sql(create_sql)


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
