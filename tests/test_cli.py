"""End-to-end CLI tests, from landed files to the dashboard."""

import pytest

from shoptrail.cli import main
from shoptrail.plans.catalog import QUERIES
from tests.support import (
    assert_rows_equal,
    at,
    run_sql_definition,
    make_folder_files,
    write_landing_files,
    make_session_feeds,
)


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_writes_result_to_parquet(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["query", "raw_monitoring", "--data", data_dir, "--out", output_path])
    assert_rows_equal(
        spark.read.parquet(output_path), run_sql_definition(data_dir, "raw_monitoring")
    )


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args):
        main([*args, "--warehouse", warehouse.root])
        return capsys.readouterr().out

    return run_command


def test_hourly_run_updates_all_marts_and_reports_missing_hour(
    spark, run, warehouse, tmp_path, capsys
):
    landing_args = ["--landing", str(tmp_path / "landing")]
    write_landing_files(
        landing_args[1],
        make_folder_files(at(), **make_session_feeds(buyer="a C Y F"))
        + make_folder_files(at(2)),
    )
    main(["missing", *landing_args])
    assert capsys.readouterr().out.count("2025-03-30 01:00:00") == 4
    with pytest.raises(SystemExit, match="nothing was loaded.*01:00:00"):
        run(
            "load",
            *landing_args,
            "--strict",
            "--start",
            "2025-03-30",
            "--end",
            "2025-03-30T02:00"
        )
    with pytest.raises(SystemExit, match="hour=01: missing_folder"):
        run("catch-up", *landing_args, "--strict")
    assert "missing_folder" in run("rejected")

    assert_rows_equal(warehouse.first_purchases.read().select("click_id"), [("buyer",)])
    assert_rows_equal(
        warehouse.raw_monitoring.read().drop("table_name"), [(at(), 4)] * 2
    )
    assert "|2025-03-30 00:00:00|4  |" in run("dashboard", "--device", "no such device")
    run("publish", "--namespace", "from_the_command_line")
    assert spark.newSession().table("from_the_command_line.core_live_view").count() == 4
    with pytest.raises(SystemExit, match="1 of 1 runs failed"):
        run(
            "schedule",
            *landing_args,
            "--start",
            "2025-03-30T01:00",
            "--end",
            "2025-03-30T02:00"
        )


def test_rejected_hour_is_reported_and_reloads_after_correction(
    run, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    feeds = make_session_feeds(buyer="a C Y F")
    # A deliberately invalid IP address causes the whole folder to be rejected.
    write_landing_files(
        landing_dir, make_folder_files(at(), **feeds, geo=[{"ip_address": "nowhere"}])
    )
    run("catch-up", "--landing", landing_dir)
    assert "bad_line" in run("rejected")
    assert "ip_address" in run("quarantine", "--landing", landing_dir)

    write_landing_files(landing_dir, make_folder_files(at(), **feeds))
    run("reload", "--landing", landing_dir, "--hour", "2025-03-30T01:00+01:00")
    assert "bad_line" not in run("rejected")
    assert "insert" in run("repair")
    assert "/product_a" in run("dashboard", "--start", "2025-03-30", "--source", "")

    run("rebuild")
    assert_rows_equal(warehouse.events_per_hour.read(), [(at(), 4)])
    assert_rows_equal(warehouse.first_purchases.read().select("click_id"), [("buyer",)])
