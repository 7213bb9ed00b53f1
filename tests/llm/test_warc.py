"""Tests for WARC packages written by our writer and by Python's zipfile. All pages are synthetic."""

import gzip
import io
import json
import zipfile
from pathlib import Path

import pytest

from shoptrail.llm import queries, warc_reader, zip_ranges
from shoptrail.llm.warc_writer import write_packages
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import add_file, assert_rows_equal, create_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
ZIP_COMMENT = b"PK\x05\x06" + bytes(30)
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "same"),
    (9, "http://b.example/é x\r\nWARC-Type: fake", "same"),
    (4, None, "same"),
    (2, "", None),
    (3, "http://[broken", ""),
    (5, "http://c.example/", "\r\n\r\nWARC/1.1\r\nPK\x05\x06 😀"),
    (6, "http://d.example/", "<p>long</p>" * 300_000),
]


def make_warc_record(record_id):
    payload = b"note %d" % record_id
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:note:%d\r\n"
        % record_id
    )
    return header + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(payload), payload)


def write_third_party_package(
    path, index_name="index.cdx", index_method=0, archive_method=0, count=60
):
    archives = {"plain.warc": b"", "packed.warc.gz": b""}
    index = "!meta 0 {}\n"
    for i in range(count):
        name = list(archives)[i % 2]
        record = gzip.compress(make_warc_record(i)) if i % 2 else make_warc_record(i)
        location = {
            "filename": name,
            "offset": str(len(archives[name])),
            "length": len(record),
        }
        index += f"note 2025 {json.dumps({'url': f'urn:note:{i}', **location})}\n"
        archives[name] += record
    index = index.encode()
    if index_name.endswith(".gz"):
        index = gzip.compress(index[:1000]) + gzip.compress(index[1000:])
    with zipfile.ZipFile(path, "w") as package:
        package.comment = ZIP_COMMENT
        for name, content in archives.items():
            package.writestr(f"archive/{name}", content, archive_method)
        package.writestr(f"indexes/{index_name}", index, index_method)
    return str(path)


def test_archived_pages_matches_sql_definition(spark, data_dir):
    expected = run_sql(queries.ARCHIVED_PAGES_SQL, data_dir)
    result = queries.archived_pages(spark, data_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)


def test_archived_pages_handles_revisits_and_edge_cases(spark, tmp_path):
    add_file(
        tmp_path,
        "pages",
        [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[0], EDGE_CASE_PAGES[1], (None, "x", "same")],
        PAGES_SCHEMA,
    )
    expected = run_sql(queries.ARCHIVED_PAGES_SQL, tmp_path)
    assert_rows_equal(queries.archived_pages(spark, str(tmp_path)), expected)


def test_packages_are_valid_zip_files_and_round_trip_payloads(spark, tmp_path):
    pages = with_conflicting_columns(
        create_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
    ).coalesce(1)
    manifest = write_packages(
        pages, str(tmp_path / "a b"), revisit_bytes=5, package_bytes=600
    )
    assert manifest.count() > 1
    for row in collect_rows(manifest):
        with zipfile.ZipFile(row["package"]) as package:
            assert package.testzip() is None
            archive = gzip.decompress(package.read("archive/data.warc.gz"))
            assert archive.count(b"WARC/1.1\r\nWARC-Type: response") == row["n_records"]

    records = warc_reader.read_packages(warc_reader.find_packages(spark, str(tmp_path)))
    expected = [
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    ]
    assert_rows_equal(records.select("page_id", "payload"), expected)


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100])
def test_iter_members_reads_standard_and_zip64_directories(
    tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    path = write_third_party_package(tmp_path / "notes.zip")
    assert (b"PK\x06\x06" in Path(path).read_bytes()) == (zip64_from == 100)
    # zipfile would mistake the comment for an end-of-central-directory record, so zero it in a copy.
    sanitized = io.BytesIO(
        Path(path).read_bytes().replace(ZIP_COMMENT, bytes(len(ZIP_COMMENT)))
    )
    with zip_ranges.open_random_access(path) as file, zipfile.ZipFile(
        sanitized
    ) as package:
        actual = {
            m.name: file.read_at(m.size, m.offset)
            for m in zip_ranges.iter_members(file)
        }
        assert actual == {name: package.read(name) for name in package.namelist()}


def test_iter_members_rejects_truncated_file(tmp_path):
    content = Path(write_third_party_package(tmp_path / "notes.zip")).read_bytes()
    for truncated in (b"", content[:10], content[:-60], content[100:]):
        (tmp_path / "cut.zip").write_bytes(truncated)
        with zip_ranges.open_random_access(
            str(tmp_path / "cut.zip")
        ) as file, pytest.raises(ValueError):
            list(zip_ranges.iter_members(file))


def test_plain_gzipped_and_deflated_indexes_yield_each_record_once(spark, tmp_path):
    paths = [
        write_third_party_package(tmp_path / "plain.zip"),
        write_third_party_package(tmp_path / "gzipped.zip", "index.cdx.gz"),
        write_third_party_package(
            tmp_path / "deflated.zip", index_method=zipfile.ZIP_DEFLATED
        ),
        write_third_party_package(tmp_path / "empty.zip", count=0),
    ]
    packages = create_df(
        spark, [(path,) for path in [*paths, paths[0], None]], "package string"
    )
    locations = warc_reader.locate_records(
        warc_reader.list_members(packages), range_bytes=37
    )
    assert locations.count() == 180
    expected = [(f"urn:note:{i}", "resource", b"note %d" % i) for i in range(60)]
    records = warc_reader.read_records(locations, range_bytes=500)
    assert_rows_equal(records.select("url", "record_type", "payload"), expected * 3)


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"index_name": "other.txt"}, "no CDXJ index"),
        ({"archive_method": 8}, "outside its archives"),
    ],
)
def test_read_packages_fails_when_records_cannot_be_located(
    spark, tmp_path, fault, message
):
    packages = create_df(
        spark,
        [(write_third_party_package(tmp_path / "notes.zip", **fault),)],
        "package string",
    )
    with pytest.raises(Exception, match=message):
        warc_reader.read_packages(packages).collect()


def test_archived_pages_handles_empty_input(spark, tmp_path):
    add_file(tmp_path, "pages", [], PAGES_SCHEMA)
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
