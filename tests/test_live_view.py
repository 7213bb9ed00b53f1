"""Tests for the live view's shuffle size and ID preservation. All data is synthetic."""

import random

from shoptrail.jobs.views import create_core_view
from shoptrail.schemas import BATCH_HOUR
from shoptrail.session import scoped_settings
from tests import brute_force
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_rows_equal,
    at,
    create_raw_tables,
)
from tests.test_scale import event_log, count_shuffled_bytes

TEXT_BYTES = 4000


def test_device_rows_of_unskewed_sessions_are_not_replicated_per_hour(
    spark, tmp_path, warehouse
):
    rng = random.Random(0)
    click_ids = [f"s{i}" for i in range(1200)]
    browser_rows = [
        {"event_id": f"{click_id}-{hour}", "click_id": click_id, BATCH_HOUR: at(hour)}
        for click_id in click_ids
        for hour in range(4)
    ]
    device_rows = [
        {
            "click_id": click_id,
            "os": rng.randbytes(TEXT_BYTES // 2).hex(),
            BATCH_HOUR: at(),
        }
        for click_id in click_ids
    ]
    warehouse.append_raw(
        create_raw_tables(spark, {"browser": browser_rows, "device": device_rows})
    )
    create_core_view(warehouse, "visits_view")
    with scoped_settings(spark, FORCE_SHUFFLE_SETTINGS), event_log(
        spark, tmp_path / "events"
    ):
        spark.table("visits_view").write.format("noop").mode("append").save()
    assert (
        count_shuffled_bytes(tmp_path / "events") / (len(click_ids) * TEXT_BYTES) < 2.5
    )


def test_uuid_like_ids_remain_distinct_and_unchanged(spark, warehouse):
    uuid = "61626364-6566-6768-696a-6b6c6d6e6f70"
    decoded_uuid = bytes.fromhex(uuid.replace("-", "")).decode()
    ids = [
        uuid,
        uuid.upper(),
        f"{uuid}\n",
        f" {uuid}",
        uuid.replace("-", ""),
        decoded_uuid,
    ]
    ids += ["20202020-2020-2020-2020-202020202020", "é" * 18, " ", "", None]
    rows = [
        {name: id_value for name in ("event_id", "click_id", "user_domain_id")}
        | {name: str(i) for name in ("page_url", "geo_country", "os")}
        | {BATCH_HOUR: at()}
        for i, id_value in enumerate(ids)
    ]
    feeds = dict.fromkeys(("browser", "location", "geo", "device"), rows)
    warehouse.append_raw(create_raw_tables(spark, feeds))
    create_core_view(warehouse, "ids_view")
    assert_rows_equal(spark.table("ids_view"), brute_force.core(feeds))
