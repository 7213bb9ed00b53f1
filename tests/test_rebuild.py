"""Tests for the shuffle volume of a full build. All sessions, locations and users are synthetic."""

import random

from shoptrail.jobs import rebuild
from shoptrail.operators.skew import HOT_KEY_SETTING
from shoptrail.schemas import BATCH_HOUR
from shoptrail.session import scoped_settings
from tests import brute_force
from tests.support import FORCE_SHUFFLE_SETTINGS, assert_rows_equal, create_raw_tables
from tests.test_scale import event_log, count_shuffled_bytes, make_traffic_feeds

TEXT_BYTES = 20_000


def test_geo_rows_are_not_reshuffled_to_compute_purchases(spark, tmp_path, warehouse):
    rng = random.Random(0)
    feeds = make_traffic_feeds(range(8), "", visitors=10)
    feeds["geo"] = feeds["device"] = [
        {
            "click_id": click_id,
            "geo_region_name": rng.randbytes(TEXT_BYTES // 2).hex(),
            "user_custom_id": user,
            "user_domain_id": cookie,
            BATCH_HOUR: hour,
        }
        for click_id, hour in {
            row["click_id"]: row[BATCH_HOUR] for row in feeds["browser"]
        }.items()
        for user, cookie in (("ann@example.com", "2"), ("bob@example.com", "1"))
    ]
    settings = FORCE_SHUFFLE_SETTINGS | {HOT_KEY_SETTING: "190"}
    with scoped_settings(spark, settings), event_log(spark, tmp_path / "events"):
        rebuild.bootstrap(warehouse, create_raw_tables(spark, feeds))
    assert_rows_equal(
        warehouse.purchases.read(), brute_force.purchases(brute_force.core(feeds))
    )
    # Allow two shuffles of the geo rows: one for deduplication and one for the join.
    assert (
        count_shuffled_bytes(tmp_path / "events") / (len(feeds["geo"]) * TEXT_BYTES)
        < 2.5
    )
