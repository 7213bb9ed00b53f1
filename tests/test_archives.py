"""Tests for parsing landed archive paths, members and lines. All corrupt content is synthetic."""

import json
from collections import Counter
from datetime import datetime

import pytest

from shoptrail.plans import intake
from shoptrail.schemas import ARCHIVE_SCHEMA, BATCH_HOUR, BROWSER, DEVICE, GEO, LOCATION
from shoptrail.session import scoped_settings
from shoptrail.sources import archives, records, unzip
from shoptrail.sources.landing import LandingFolder
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    make_folder_files,
    create_df,
    hour_folder,
    write_landing_files,
    read_rows,
    collect_rows,
    make_zip,
)

JSON_KINDS = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def create_archive_df(spark, members):
    path = f"{hour_folder(at(2))}/geo_events.jsonl.zip"
    return create_df(spark, [(path, at(3), make_zip(members))], ARCHIVE_SCHEMA)


def parse_feed_lines(spark, feed, lines):
    files = create_archive_df(spark, {feed.name: b"\n".join(lines) + b"\n"})
    return records.parse_lines(archives.read_raw_lines(files))


@pytest.fixture(scope="module")
def all_members(data_dir):
    """Return (path, member, batch hour, feed, lines) for each archive member in the test data."""
    return [
        (file["path"], name, brute_force.parse_batch_hour(file["path"]), feed, lines)
        for file in filter(brute_force.is_archive, read_rows(data_dir, "feed_archives"))
        for name, feed, lines in brute_force.read_archive_members(file) or []
    ]


def test_parse_paths_handles_valid_and_invalid_paths(spark):
    valid = [
        (
            "year=2024/month=02/day=29/hour=23/a_1.b",
            "",
            datetime(2024, 2, 29, 23),
            "a_1.b",
        ),
        ("s3://x/\n/year=2025/month=03/day=30/hour=02/f", "s3://x/\n/", at(2), "f"),
        ("myyear=2025/month=03/day=30/hour=00/f", "my", at(0), "f"),
    ]
    invalid = [
        "",
        "plain.zip",
        "year=2025/month=3/day=30/hour=02/f",
        "year=2025/month=02/day=29/hour=02/f",
        "year=2025/month=03/day=30/hour=24/f",
        "Year=2025/month=03/day=30/hour=02/f",
        "year=2025/month=03/day=30/hour=02/",
        "year=2025/month=03/day=30/hour=02/a-b",
        "year=2025/month=03/day=30/hour=02/f\n",
        "year=2025/month=03/day=30/hour=02/sub/f",
    ]
    expected = [(*row, True) for row in valid] + [
        (p, None, None, None, False) for p in invalid
    ]
    parsed_df = archives.parse_paths(
        create_df(spark, [row[:1] for row in expected], "path string")
    )
    assert_rows_equal(
        parsed_df.select("path", "root", BATCH_HOUR, "file_name", "valid"), expected
    )


def test_missing_archives_use_hour_range_across_all_roots(spark):
    files = (
        make_folder_files(at(1), "a")
        + make_folder_files(at(3), "a")[1:]
        + make_folder_files(at(2), "b")
    )
    missing = collect_rows(
        archives.find_missing_archives(create_df(spark, files, ARCHIVE_SCHEMA))
    )
    counts = Counter((row["root"], row[BATCH_HOUR].hour) for row in missing)
    assert counts == {("a/", 2): 4, ("a/", 3): 1, ("b/", 1): 4, ("b/", 3): 4}


def test_manifest_routes_by_member_name_and_counts_lines(spark):
    members = {
        "location_events_as_geo_events": b"1\n\n3",
        "sub/device_events.jsonl": b"",
        "Browser_events": b"\n",
    }
    manifest = archives.build_manifest(create_archive_df(spark, members))
    assert_rows_equal(
        manifest.select("table_name", "line_count"),
        [("raw_geo_events", 3), ("raw_device_events", 0), (None, 1)],
    )


def test_read_text_lines_strips_only_one_trailing_carriage_return(spark):
    lines = archives.read_text_lines(
        create_archive_df(spark, {"m": b" a \r\r\n\n\xff\nb\rc"})
    )
    assert_rows_equal(
        lines.select("line_no", "line"), [(1, " a \r"), (2, ""), (3, None), (4, "b\rc")]
    )


def test_large_member_is_chunked_with_continuous_line_numbers(spark):
    line_count = 3 * unzip.CHUNK_BYTES // 100
    member = b"".join(b"%099d\n" % line_no for line_no in range(1, line_count + 1))
    assert len(list(unzip.iter_archive_chunks(make_zip({"m": member})))) == 3
    lines = archives.read_text_lines(create_archive_df(spark, {"m": member}))
    assert lines.where("line_no = bigint(line)").count() == line_count


def test_corrupt_archive_is_read_intact_or_reported_unreadable():
    valid_zip = make_zip({"first": b"a\nb\n" * 50, "second": b"c\n" * 50})
    unreadable = [(None, 0, [])]
    for offset in range(len(valid_zip)):
        assert list(unzip.iter_archive_chunks(valid_zip[:offset])) == unreadable
        corrupt_zip = (
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ 0xFF])
            + valid_zip[offset + 1 :]
        )
        for member, _, lines in unzip.iter_archive_chunks(corrupt_zip):
            assert (
                lines
                == {None: [], "first": [b"a", b"b"] * 50, "second": [b"c"] * 50}[member]
            )


def test_files_outside_hour_range_are_not_opened(spark, tmp_path):
    for hour in range(3):
        write_landing_files(
            tmp_path, make_folder_files(at(hour), browser=[{"event_id": f"e{hour}"}])
        )
    files = archives.read_landed_files(spark, str(tmp_path))
    for hour in (0, 2):
        for archive in (tmp_path / hour_folder(at(hour))).iterdir():
            # Truncate the file after listing so that any attempt to read it fails the query.
            archive.write_bytes(b"")
    lines = archives.read_text_lines(archives.filter_by_hour_range(files, at(1), at(2)))
    assert_rows_equal(lines.select(BATCH_HOUR, "line"), [(at(1), '{"event_id": "e1"}')])


def test_line_must_be_exactly_one_json_object(spark):
    valid = [b"{}", b' \t{"a": [1, {"b": null}]} \r', b'{"page_url": 1, "page_url": 2}']
    malformed = [
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"[{}]",
        b"{} x",
        b"{}{}",
        b"{},{}",
        b"{}]}",
    ]
    malformed += [
        b'{"a": ',
        b"{'a': 1}",
        b'{"a": NaN}',
        b'{"a": 1,}',
        b'{"a": "\xff"}',
        b'{"a": 01}',
    ]
    malformed += [b'{"a": "\\x"}', b'{"a": "\t"}', b'{},{"_seal": "1"}']
    result = parse_feed_lines(spark, LOCATION, valid + malformed).select(
        "line", "reason", "field"
    )
    expected = [(line, None, None) for line in valid]
    assert_rows_equal(
        result, expected + [(line, "bad_json", None) for line in malformed]
    )


@pytest.mark.parametrize(
    ("feed", "field", "sound", "unsound"),
    [
        (
            BROWSER,
            "event_timestamp",
            {"2025-03-30 02:00:00": at(2), "2025-03-30 02:00:00.25": at(2, 0, 0.25)},
            [
                "",
                "2025-02-30 00:00:00",
                "2025-03-30T02:00:00",
                "2025-03-30 02:00:00.1234567",
                5,
            ],
        ),
        (DEVICE, "device_is_mobile", {True: 1, 0: 0}, ["", "true", "1", 2, [1]]),
        (
            GEO,
            "ip_address",
            {"192.0.2.255": "192.0.2.255"},
            ["", "192.0.2", "192.0.2.256", "192.0.2.1\n", "2001:db8::1"],
        ),
        (
            GEO,
            "geo_longitude",
            {"-4.50": -4.5, 7: 7.0, 0.00001: 0.00001},
            ["", "4,5", "NaN", "1d", " 1", True, "1e999", "-1e999", 10**400],
        ),
    ],
)
def test_typed_fields_are_validated_and_cast(spark, feed, field, sound, unsound):
    values = [None, *sound, *unsound]
    lines = parse_feed_lines(
        spark, feed, [json.dumps({field: value}).encode() for value in values]
    )
    expected_errors = [(None, None)] * (1 + len(sound)) + [("bad_value", field)] * len(
        unsound
    )
    assert_rows_equal(
        lines.select("line_no", "reason", "field"),
        [(line_no, *error) for line_no, error in enumerate(expected_errors, 1)],
    )
    typed_df = records.to_typed_rows(lines.where("reason IS NULL"), feed).select(field)
    assert_rows_equal(
        typed_df, [(value,) for value in [brute_force.DEFAULTS[field], *sound.values()]]
    )


def test_text_fields_accept_any_value_and_unknown_fields_are_ignored(spark):
    line = (
        rb'{"event_id": "\u00e9 ", "page_url": {"a": [1, true]}, "utm_content": 7,'
        rb' "utm_medium": null,'
        rb' "UTM_SOURCE": "x", "extra": {"utm_source": "y"}, "ip_address": "", "file_key_date": 1}'
    )
    typed_df = records.to_typed_rows(
        parse_feed_lines(spark, LOCATION, [line]), LOCATION
    )
    assert_rows_equal(
        typed_df, [("é ", '{"a":[1,true]}', "", "", "", "", "", "7", "", at(2))]
    )


def test_decimals_in_text_fields_are_preserved_verbatim(spark):
    literals = [
        "20250403.5",
        "0.0001",
        "12345678901234567890.5",
        "-1.50",
        "1e999",
        "-7",
    ]
    expected_by_json = {token: token for token in literals} | {
        '[0.0001, {"a": 2.50}, "3.5"]': '[0.0001,{"a":2.50},"3.5"]',
        r'"x\\\": 1.5,"': r"x\": 1.5,",
    }
    lines = [
        b'{"event_id": "\\\\", "n": -1, "utm_content": %b }' % value.encode()
        for value in expected_by_json
    ]
    typed_df = records.to_typed_rows(parse_feed_lines(spark, LOCATION, lines), LOCATION)
    assert_rows_equal(
        typed_df.select("utm_content"), [(text,) for text in expected_by_json.values()]
    )

    malformed = [
        b'{"a": %b}' % token
        for token in (b"01.5", b"1.", b".5", b"1.5.5", b"+1.5", b"--1.5")
    ]
    reasons = parse_feed_lines(
        spark, LOCATION, [*malformed, b"{1.5: 1}", b"{1.5}"]
    ).select("reason")
    assert_rows_equal(reasons, [("bad_json",)] * 8)


def test_count_field_types_accepts_duplicate_nested_keys_regardless_of_session_config(
    spark,
):
    files = create_archive_df(
        spark, {"browser_events": rb'{"event_id":"\":","extra":{"k":1,"k":2}}'}
    )
    with scoped_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        field_types = records.count_field_types(archives.read_raw_lines(files)).select(
            "field", "kind"
        )
        assert_rows_equal(field_types, [("event_id", "string"), ("extra", "object")])


def test_landing_folder_lists_only_requested_hours(spark, tmp_path):
    for root in ("edge", "far/[edge]*"):
        write_landing_files(
            tmp_path,
            [file for hour in range(3) for file in make_folder_files(at(hour), root)],
        )
    source = LandingFolder(spark, str(tmp_path))
    assert (
        len(source.read([at(1), at(9)]).inputFiles())
        == source.read([at(1)]).count()
        == 8
    )
    assert source.read([at(9)]).isEmpty()


def test_count_field_types_counts_each_line_once_and_skips_malformed_lines(spark):
    lines = [
        b'{"a": 1, "a": 2.5, "a": "1"}',
        b'{"a": [{"b": 1}], "click_id": null}',
        b'{"a": 1} x',
    ]
    files = create_archive_df(
        spark, {"geo_events": b"\n".join(lines), "device_events": b"", "x": b"{}"}
    )
    assert_rows_equal(
        records.count_field_types(archives.read_raw_lines(files)).drop(
            "table_name", BATCH_HOUR
        ),
        [("a", kind, 1, False) for kind in ("number", "string", "array")]
        + [("click_id", "null", 1, True)],
    )


def test_archive_manifest_matches_reference(spark, data_dir, all_members):
    expected = [
        (path, name, hour, feed and feed.table_name, len(lines))
        for path, name, hour, feed, lines in all_members
    ]
    assert_rows_equal(intake.archive_manifest(spark, data_dir), expected)


def test_archive_range_scan_matches_reference(spark, data_dir, all_members):
    def decode_line(line):
        try:
            return line.removesuffix(b"\r").decode()
        except UnicodeDecodeError:
            return None

    expected = [
        (path, name, line_no, hour, feed and feed.table_name, decode_line(line))
        for path, name, hour, feed, lines in all_members
        if intake.SCAN_START <= hour < intake.SCAN_END
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows_equal(intake.archive_range_scan(spark, data_dir), expected)


def test_bad_feed_lines_matches_reference(spark, data_dir, all_members):
    expected = [
        (path, name, line_no, feed.table_name, *parse_result)
        for path, name, _, feed, lines in all_members
        for line_no, line in enumerate(lines, 1)
        if feed
        and isinstance(parse_result := brute_force.parse_line(line, feed), tuple)
    ]
    assert expected
    assert_rows_equal(intake.bad_feed_lines(spark, data_dir), expected)


def test_feed_field_drift_matches_reference(spark, data_dir, all_members):
    counts = Counter(
        (feed, hour, field, JSON_KINDS.get(type(value), "number"))
        for _, _, hour, feed, lines in all_members
        for line in lines
        if feed and brute_force.parse_line(line, feed) != ("bad_json", None)
        for field, value in json.loads(line).items()
    )
    expected = [
        (feed.table_name, hour, field, kind, count, field in feed.columns)
        for (feed, hour, field, kind), count in counts.items()
    ]
    assert_rows_equal(intake.feed_field_drift(spark, data_dir), expected)
