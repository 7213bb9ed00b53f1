"""Helpers for building test inputs and comparing results. All users, addresses and IDs are synthetic."""

import io
import json
import math
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.plans import sql
from shoptrail.schemas import BATCH_HOUR, FEEDS, RawTables

# This day includes the hour skipped by the Central European daylight saving time transition.
START = datetime(2025, 3, 30)

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SHORT_PATHS = {
    "a": "/product_a",
    "b": "/product_b",
    "c": "/product_c",
    "C": "/cart",
    "Y": "/payment",
    "F": "/confirmation",
    "h": "/home",
}


def at(hours=0, minutes=0, seconds=0):
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def create_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_raw_tables(spark, feeds):
    """Build raw tables from lists of rows keyed by feed kind."""
    return RawTables(
        *(create_df(spark, feeds.get(f.kind, []), f.table_schema) for f in FEEDS)
    )


def add_file(data_dir, table, rows, schema):
    """Add one Parquet file to an input table."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, schema), table_dir / f"{uuid4().hex}.parquet"
    )


def add_feeds(data_dir, feeds):
    for feed in FEEDS:
        if feed.kind in feeds:
            add_file(data_dir, feed.table_name, feeds[feed.kind], feed.table_schema)


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def read_feeds(data_dir):
    return {feed.kind: read_rows(data_dir, feed.table_name) for feed in FEEDS}


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def run_sql_definition(data_dir, query_name):
    """Run a query's SQL definition in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(source)).create_view(path.stem)
        return conn.sql(sql.build_statement(query_name)).to_arrow_table()


def collect_rows(result):
    """Collect a DataFrame or Arrow table into a list of dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance."""
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _sorted_tuples(rows):
    rows = rows if isinstance(rows, list | set) else collect_rows(rows)
    tuples = [tuple(row.values()) if isinstance(row, dict) else row for row in rows]

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(tuples, key=sort_key)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def make_zip(members):
    """Return ZIP bytes from a mapping of member names to raw bytes or lists of records."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            if not isinstance(content, bytes):
                content = "".join(
                    json.dumps(record, default=str) + "\n" for record in content
                )
            archive.writestr(name, content)
    return buffer.getvalue()


def hour_folder(hour, root="edge"):
    return f"{root}/{hour:year=%Y/month=%m/day=%d/hour=%H}"


def make_folder_files(hour, root="edge", **lines_by_kind):
    """Build landed-file rows for an hourly folder's four archives from lines keyed by feed kind."""
    return [
        {
            "path": f"{hour_folder(hour, root)}/{feed.archive_name}",
            "modified_at": hour + timedelta(minutes=61 + i),
            "content": make_zip(
                {f"{feed.name}.jsonl": lines_by_kind.get(feed.kind, [])}
            ),
        }
        for i, feed in enumerate(FEEDS)
    ]


def write_landing_files(landing_dir, files):
    """Write landed-file rows to disk under the landing directory."""
    for file in files:
        path = Path(landing_dir, file["path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])


def make_session_feeds(**sessions):
    """Build feeds from each session's pages, one minute apart. ``_`` is an event without a page."""
    feeds = {"browser": [], "location": []}
    for click_id, pages in sessions.items():
        for step, page in enumerate(pages.split()):
            event = {"event_id": f"{click_id}-{step}", BATCH_HOUR: START}
            feeds["browser"].append(
                {**event, "click_id": click_id, "event_timestamp": at(minutes=step)}
            )
            if page != "_":
                path = SHORT_PATHS.get(page, page)
                feeds["location"].append(
                    {**event, "page_url": path, "page_url_path": path}
                )
    return feeds


def make_messy_feeds(seed, sessions=40, robot_moves=120, hours=6):
    """Generate random feeds with ties, duplicates, late and early rows, nulls and conflicting lookup rows."""
    rng = random.Random(seed)
    page_sequences = [
        "a C",
        "b C",
        "c C Y",
        "a C Y F",
        "b C Y F",
        "C Y",
        "Y F",
        "F",
        "h",
        "_",
        "a",
        "/",
    ]
    page_sequences += [
        "/Product_Ä C",
        "a /Cart",
        "/Confirmation",
        "/products C",
        "/product C",
        "/PAYMENT F",
    ]
    feeds = {feed.kind: [] for feed in FEEDS}

    def append_with_noise(kind, hour, row):
        for _ in range(rng.choices([1, 2, 4], [20, 2, 1])[0]):
            batch_hour = hour if rng.random() < 0.85 else rng.randrange(hours)
            retained_fields = {
                name: value for name, value in row.items() if rng.random() > 0.015
            }
            feeds[kind].append({**retained_fields, BATCH_HOUR: at(batch_hour)})

    for click_id in ["robot", "", *(f"s{i}" for i in range(sessions))]:
        num_sequences = robot_moves if click_id == "robot" else rng.randint(1, 6)
        pages = " ".join(rng.choices(page_sequences, k=num_sequences)).split()
        start_minute = 0 if click_id == "robot" else rng.randrange(hours * 60)
        event_minutes = sorted(rng.randrange(start_minute, hours * 60) for _ in pages)
        for step, (page, minute) in enumerate(zip(pages, event_minutes)):
            event = {"event_id": f"{click_id}-{step:04}"}
            browser = {"click_id": click_id, "event_timestamp": at(minutes=minute)}
            append_with_noise(
                "browser",
                minute // 60,
                {**event, **browser, "browser_name": rng.choice("XY")},
            )
            conflicting_pages = [rng.choice("aCF")] if rng.random() < 0.04 else []
            for reported_page in [page, *conflicting_pages] if page != "_" else []:
                path = SHORT_PATHS.get(reported_page, reported_page)
                location = {
                    "page_url": f"https://shop.example{path}",
                    "page_url_path": path,
                }
                source = rng.choice(["mail", "ads", "Ads", ""])
                append_with_noise(
                    "location",
                    minute // 60,
                    {**event, **location, "utm_source": source},
                )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            user = rng.choice(["", *(f"u{i}@example.com" for i in range(8))])
            device = {
                "user_custom_id": user,
                "device_type": rng.choice(["Mobile", "Tablet"]),
            }
            append_with_noise(
                "device", start_minute // 60, {"click_id": click_id, **device}
            )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            timezone = rng.choice(
                ["Europe/Paris", "Asia/Kathmandu", "Mars/Base", "+02:00"]
            )
            geo = {"geo_country": "NA", "geo_region_name": rng.choice("PQR")}
            geo["ip_address"] = {"P": "192.0.2.1", "Q": "0.0.0.0"}.get(
                geo["geo_region_name"]
            )
            append_with_noise(
                "geo",
                start_minute // 60,
                {"click_id": click_id, "geo_timezone": timezone, **geo},
            )
    return feeds
