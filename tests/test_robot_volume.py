"""Tests for the shuffle volume of robot scoring with a hot session. All data is synthetic."""

import random

from shoptrail.analytics.clean import clean_events
from shoptrail.models.robots import score_robot_sessions
from shoptrail.operators.skew import HOT_KEY_SETTING
from shoptrail.plans.models import robot_session_scores
from shoptrail.schemas import BATCH_HOUR
from shoptrail.session import scoped_settings
from shoptrail.sources.tables import read_raw
from tests.support import FORCE_SHUFFLE_SETTINGS, add_feeds, assert_rows_equal, at
from tests.test_scale import event_log, count_shuffled_bytes, make_traffic_feeds

TEXT_BYTES = 4000


def test_ip_address_join_does_not_shuffle_events(spark, tmp_path):
    rng = random.Random(0)
    feeds = make_traffic_feeds(range(4))
    pages = [row for row in feeds["location"] if row["click_id"] != "robot"]
    for row in pages:
        row["page_url_path"] = rng.randbytes(TEXT_BYTES // 2).hex()
    session_ips = [
        ("robot", "192.0.2.1"),
        ("robot", "192.0.2.2"),
        ("s0-0", "192.0.2.2"),
    ]
    feeds["geo"] = [
        {"click_id": click_id, "ip_address": ip_address, BATCH_HOUR: at()}
        for click_id, ip_address in [*session_ips, ("s0-1", None), (None, "192.0.2.3")]
    ]
    add_feeds(tmp_path, feeds)
    settings = FORCE_SHUFFLE_SETTINGS | {HOT_KEY_SETTING: "100"}
    with scoped_settings(spark, settings), event_log(spark, tmp_path / "events"):
        scores = robot_session_scores(spark, str(tmp_path)).toArrow()
    events_with_ip_df = clean_events(
        read_raw(spark, str(tmp_path)), ["page_url_path", "ip_address"]
    )
    assert_rows_equal(scores, score_robot_sessions(events_with_ip_df))
    assert count_shuffled_bytes(tmp_path / "events") / (len(pages) * TEXT_BYTES) < 2.5
