"""Naive reference implementations of the main jobs on lists of dicts, to verify Spark results."""

import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from itertools import product

from shoptrail.schemas import BATCH_HOUR, BROWSER, FEEDS, PURCHASE_COLUMNS, SIDE_FEEDS

DEFAULTS = {
    "event_timestamp": datetime(1970, 1, 1),
    "device_is_mobile": 0,
    "ip_address": "0.0.0.0",
    "geo_latitude": 0.0,
    "geo_longitude": 0.0,
}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row.get(key)].append(row)
    return groups


def fill_defaults(row, columns):
    return {
        name: DEFAULTS.get(name, "") if row.get(name) is None else row[name]
        for name in columns
    }


def core(feeds, as_loaded=False):
    by_key = {feed: group_by(feeds.get(feed.kind, []), feed.key) for feed in SIDE_FEEDS}

    def find_matches(event, feed):
        candidates = by_key[feed][event[feed.key]] if event.get(feed.key) else []
        matches = [
            fill_defaults(row, feed.attributes)
            for row in candidates
            if not as_loaded or row[BATCH_HOUR] <= event[BATCH_HOUR]
        ]
        if feed.key == "click_id":
            matches = list({tuple(row.values()): row for row in matches}.values())
        return matches or [fill_defaults({}, feed.attributes)]

    return [
        {
            **fill_defaults(event, BROWSER.columns),
            **page,
            **geo,
            **device,
            BATCH_HOUR: event[BATCH_HOUR],
        }
        for event in feeds["browser"]
        for page, geo, device in product(
            *(find_matches(event, feed) for feed in SIDE_FEEDS)
        )
    ]


def purchases(core_rows):
    """Return the set of purchase tuples."""
    return {
        item
        for rows in group_by(core_rows, "click_id").values()
        for item in _find_purchases(rows)
    }


def _find_purchases(session):
    def get_page_type(path):
        lower_path = path.encode().lower().decode()
        return "product" if re.match("(?s)/product.", lower_path) else lower_path[1:]

    def is_funnel_step(path, next_path):
        lower_path = path.encode().lower().decode()
        if re.match("(?s)/product.", lower_path):
            return next_path == "/cart"
        transitions = [("/cart", "/payment"), ("/payment", "/confirmation")]
        return lower_path == "/confirmation" or (lower_path, next_path) in transitions

    session = sorted(session, key=lambda row: (row["event_timestamp"], *row.values()))
    paths = [row["page_url_path"] for row in session]
    if "/confirmation" not in paths:
        return
    steps = [
        {**row, "is": get_page_type(path), "to": get_page_type(next_path)}
        for row, path, next_path in zip(session, paths, [*paths[1:], ""])
        if is_funnel_step(path, next_path)
    ]
    for step, next_step in zip(steps, [*steps[1:], {"to": ""}]):
        step["then"] = next_step["to"]
    valid_steps = [
        s for s in steps if s["is"] != "cart" or s["then"] not in ("cart", "payment")
    ]
    confirmations = [
        step["event_timestamp"] for step in valid_steps if step["is"] == "confirmation"
    ]
    for step, step_after_next in zip(valid_steps, valid_steps[2:]):
        later_confirmations = [
            time for time in confirmations if time > step["event_timestamp"]
        ]
        if (
            step["is"] == "product"
            and step["then"]
            and step_after_next["to"]
            and later_confirmations
        ):
            item = {**step, "confirmation_time": min(later_confirmations)}
            yield tuple(item[name] for name in PURCHASE_COLUMNS)


def first_purchases(purchase_rows):
    groups = group_by(purchase_rows, lambda item: (item[0], item[2], *item[4:]))
    return {
        (key[0], min(item[1] for item in group), *key[1:])
        for key, group in groups.items()
    }


def upsert(mart, updates):
    keys = {(item[0], item[3]) for item in updates}
    return {item for item in mart if (item[0], item[3]) not in keys} | updates


def hourly_purchases(core_rows):
    mart = set()
    for hour in sorted({row[BATCH_HOUR] for row in core_rows}):
        mart = upsert(
            mart, purchases([row for row in core_rows if row[BATCH_HOUR] <= hour])
        )
    return mart


def catch_up(history, new_feeds):
    """Return core and the purchases mart after loading ``new_feeds`` hourly on top of ``history``."""
    stored = {feed.kind: list(history.get(feed.kind, [])) for feed in FEEDS}
    core_rows = core(stored)
    mart = purchases(core_rows)
    for hour in sorted(
        {row[BATCH_HOUR] for rows in new_feeds.values() for row in rows}
    ):
        batch = {
            kind: group_by(rows, BATCH_HOUR)[hour] for kind, rows in new_feeds.items()
        }
        for kind, rows in batch.items():
            stored[kind] += rows
        core_rows += core({**stored, "browser": batch["browser"]})
        mart = upsert(mart, purchases(core_rows))
    return core_rows, mart


def parse_batch_hour(path):
    match = re.search(
        r"year=(\d{4})/month=(\d\d)/day=(\d\d)/hour=(\d\d)/[\w.]+\Z", path
    )
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def is_archive(file):
    has_archive_name = any(
        file["path"].endswith(f"/{feed.archive_name}") for feed in FEEDS
    )
    return has_archive_name and parse_batch_hour(file["path"]) is not None


def read_archive_members(file):
    """Return (name, feed, lines) for each archive member, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        contents = {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None
    return [
        (
            name,
            next((feed for feed in FEEDS if feed.name in name), None),
            [line.removesuffix(b"\n") for line in io.BytesIO(content)],
        )
        for name, content in contents.items()
    ]


def parse_line(line, feed):
    """Parse a JSON line into a typed row, or return (reason, field) if it is invalid."""
    try:
        record = json.loads(line.decode())
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "bad_json", None
    row = {}
    for name in feed.columns:
        try:
            row[name] = (
                None if record.get(name) is None else _cast_value(name, record[name])
            )
        except (ValueError, TypeError, AttributeError):
            return "bad_value", name
    return fill_defaults(row, feed.columns)


def _cast_value(name, value):
    if name == "event_timestamp":
        return datetime.strptime(
            value, "%Y-%m-%d %H:%M:%S" + (".%f" if "." in value else "")
        )
    if name == "device_is_mobile":
        return [0, 1].index(value)
    if name in ("geo_latitude", "geo_longitude"):
        return float(value)
    if name == "ip_address" and len(bytes(map(int, value.split(".")))) != 4:
        raise ValueError(value)
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def ingest(files):
    """Return the per-folder report and the loaded rows by feed kind."""
    report = []
    loaded = {feed.kind: [] for feed in FEEDS}
    for folder, folder_files in group_by(
        files, lambda file: file["path"].rpartition("/")[0]
    ).items():
        hour = next(
            filter(None, (parse_batch_hour(file["path"]) for file in folder_files)),
            None,
        )
        status, rows = _validate_folder(
            [read_archive_members(file) for file in folder_files if is_archive(file)],
            hour,
        )
        for kind, parsed_rows in rows.items():
            loaded[kind] += [{**row, BATCH_HOUR: hour} for row in parsed_rows]
        report.append(
            (folder, hour, status, *(len(rows.get(feed.kind, [])) for feed in FEEDS))
        )
    return report, loaded


def _validate_folder(archives, hour):
    if hour is None:
        return "bad_path", {}
    if len(archives) < len(FEEDS):
        return "missing_archive", {}
    if None in archives:
        return "bad_zip", {}
    rows = defaultdict(list)
    for _, feed, lines in (member for archive in archives for member in archive):
        if feed is None:
            return "unknown_member", {}
        rows[feed.kind] += [parse_line(line, feed) for line in lines]
    if any(
        isinstance(row, tuple) for parsed_rows in rows.values() for row in parsed_rows
    ):
        return "bad_line", {}
    return "loaded", rows
