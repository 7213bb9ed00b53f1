"""Tests for ingesting landing folders into the raw tables. All corrupt data is synthetic."""

from collections import Counter

import pytest

from shoptrail.jobs import ingest
from shoptrail.plans import intake
from shoptrail.plans.catalog import QUERIES
from shoptrail.schemas import ARCHIVE_SCHEMA, BATCH_HOUR, BROWSER, FEEDS
from shoptrail.sources.archives import read_landed_files
from shoptrail.storage.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    list_data_files,
    make_folder_files,
    create_df,
    hour_folder,
    write_landing_files,
    read_rows,
    make_zip,
)


@pytest.fixture(scope="module")
def expected_load(data_dir):
    return brute_force.ingest(read_rows(data_dir, "feed_archives"))


def test_folder_is_fully_loaded_or_rejected_with_first_error(spark, warehouse):
    def make_folder(status, *contents):
        files = make_folder_files(at(2), status, browser=[{"event_id": status}])
        for file, content in zip(files[1:], contents):
            file["content"] = content
        return files

    bad_line = make_zip({"geo_events": b"\n"})
    unknown_member = make_zip({"notes": b""})
    bad_zip = b"PK"
    files = [
        *make_folder("loaded", make_zip({"geo_events": [{}, {}]})),
        {"path": f"{hour_folder(at(2), 'loaded')}/upload.ok", "content": b""},
        *make_folder("bad_line", bad_line),
        *make_folder("unknown_member", bad_line, unknown_member),
        *make_folder("bad_zip", bad_line, unknown_member, bad_zip),
        *make_folder("missing_archive", bad_zip)[:3],
        {"path": "loose.zip", "content": b""},
    ]
    ingest.load(
        ingest.inspect_delivery(create_df(spark, files, ARCHIVE_SCHEMA)), warehouse
    )

    errors = ["bad_line", "unknown_member", "bad_zip", "missing_archive"]
    rejected = [
        ("", None, "bad_path"),
        *((hour_folder(at(2), e), at(2), e) for e in errors),
    ]
    loaded_report = (hour_folder(at(2), "loaded"), at(2), "loaded", 1, 0, 2, 0)
    rejected_reports = [(*row, 0, 0, 0, 0) for row in rejected]
    assert_rows_equal(
        warehouse.folder_reports.read(), [loaded_report, *rejected_reports]
    )
    assert_rows_equal(ingest.rejected_folders(warehouse), rejected)
    assert_rows_equal(warehouse.raw(BROWSER).read().select("event_id"), [("loaded",)])


def test_strict_load_raises_on_any_invalid_folder(spark):
    files = make_folder_files(at(0)) + make_folder_files(at(1))
    ingest.inspect_delivery(create_df(spark, files, ARCHIVE_SCHEMA)).require_sound()
    with pytest.raises(ingest.InvalidDeliveryError, match="hour=01.*missing_archive"):
        ingest.inspect_delivery(
            create_df(spark, files[:-1], ARCHIVE_SCHEMA)
        ).require_sound()


def test_load_raises_on_row_count_mismatch(spark, warehouse, monkeypatch):
    delivery = ingest.inspect_delivery(
        create_df(spark, make_folder_files(at(), geo=[{}]), ARCHIVE_SCHEMA)
    )
    monkeypatch.setattr(Warehouse, "append_raw", lambda *_: None)
    with pytest.raises(ingest.RowCountMismatchError, match="raw_geo_events"):
        ingest.load(delivery, warehouse)


def test_quarantine_keeps_original_bytes_until_file_is_fixed(spark, warehouse):
    def run_quarantine(geo_content):
        files = create_df(
            spark, make_folder_files(at(), geo=geo_content), ARCHIVE_SCHEMA
        )
        ingest.quarantine_bad_lines(files, warehouse)
        return warehouse.quarantine.read().select("line_no", "field", "line")

    line_with_two_errors = b'{"geo_latitude": "north", "ip_address": ""}'
    quarantined = run_quarantine(b"{}\n\xff\xfe\r\n" + line_with_two_errors)
    assert_rows_equal(
        quarantined, [(2, None, b"\xff\xfe\r"), (3, "ip_address", line_with_two_errors)]
    )
    assert run_quarantine(b"{}").isEmpty()


def test_reload_overwrites_only_requested_hours(spark, warehouse, tmp_path):
    for hour in (1, 2):
        write_landing_files(
            tmp_path / "landing",
            make_folder_files(at(hour), browser=[{"event_id": "new"}]),
        )
    files = read_landed_files(spark, str(tmp_path / "landing"))
    table = warehouse.raw(BROWSER)
    existing_rows = [{"event_id": "old", BATCH_HOUR: at(hour)} for hour in (1, 2, 2, 3)]
    table.append(create_df(spark, existing_rows, BROWSER.table_schema))
    files_before = list_data_files(table)

    for _ in range(2):
        ingest.reload_hours(files, warehouse, [at(2), at(3)], [BROWSER])
        assert_rows_equal(
            table.read().select("event_id", BATCH_HOUR),
            [("old", at(1)), ("new", at(2))],
        )
    assert len(files_before & list_data_files(table)) == 1


def test_ingest_report_matches_brute_force(spark, data_dir, expected_load):
    assert_rows_equal(intake.archive_ingest(spark, data_dir), expected_load[0])


@pytest.mark.parametrize("kind", [feed.kind for feed in FEEDS])
def test_parsed_feed_rows_match_brute_force(spark, data_dir, expected_load, kind):
    assert_rows_equal(
        QUERIES[f"load_{kind}_feed"](spark, data_dir), expected_load[1][kind]
    )


def test_reconciliation_counts_lines_from_rejected_folders(
    spark, data_dir, expected_load
):
    line_counts = Counter()
    for file in filter(brute_force.is_archive, read_rows(data_dir, "feed_archives")):
        for _, feed, content in brute_force.read_archive_members(file) or []:
            if feed:
                line_counts[feed, brute_force.parse_batch_hour(file["path"])] += len(
                    content
                )
    row_counts = Counter(
        (feed, row[BATCH_HOUR]) for feed in FEEDS for row in expected_load[1][feed.kind]
    )
    expected = [
        (
            feed.table_name,
            hour,
            count,
            row_counts[feed, hour],
            row_counts[feed, hour] >= count,
        )
        for (feed, hour), count in line_counts.items()
    ]
    assert_rows_equal(intake.load_reconciliation(spark, data_dir), expected)
