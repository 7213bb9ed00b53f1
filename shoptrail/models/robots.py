"""Score sessions for bot-like behavior, so that bots can be excluded from sales metrics.

The feeds contain too few bots to train a model. Instead, features are mapped to signals from 0 to
1 and combined as independent evidence (noisy-OR). All signals are kept in the output, so that
every classification can be explained.
"""

from __future__ import annotations

from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.clean import sequence_by_session
from shoptrail.analytics.navigation import MAX_DWELL_SECONDS
from shoptrail.functions import pages
from shoptrail.functions.time import seconds_between
from shoptrail.operators.skew import HotKeys, find_hot_keys, join_one_per_key, semi_join
from shoptrail.schemas import UNKNOWN_ADDRESS
from shoptrail.storage.scratch import materialize

EVENT_INPUTS = ("page_url_path",)
ROBOT_THRESHOLD = 0.5

# Maximum score each signal can produce alone. Shared gateways and repeat buyers are common, so the
# address and route signals only serve as supporting evidence.
SIGNAL_WEIGHTS = {"pace": 0.9, "length": 0.95, "route": 0.45, "address": 0.2}


def build_session_features(
    events: DataFrame,
    hot_keys: HotKeys | None = None,
    session_ips: DataFrame | None = None,
) -> DataFrame:
    """Compute the per-session features used for bot scoring.

    Events need an ip_address unless ``session_ips`` is given, which avoids an event-level join.
    """
    gap_seconds = seconds_between("event_timestamp", "next.event_timestamp").cast(
        "double"
    )
    dwell = F.when(gap_seconds <= MAX_DWELL_SECONDS, gap_seconds)
    passthrough_cols = ["ip_address"] if session_ips is None else []
    sessions = (
        sequence_by_session(
            events, ["event_timestamp", *EVENT_INPUTS, *passthrough_cols], hot_keys
        )
        .lead("next", F.struct("event_timestamp", "page_url_path"))
        .rows()
        .groupBy("click_id", *passthrough_cols)
        .agg(
            F.count("*").alias("events"),
            F.expr("bit_count(bit_or(shiftleft(1, hour(event_timestamp))))").alias(
                "hours_of_day"
            ),
            F.avg(dwell).alias("mean_pause_seconds"),
            F.try_divide(F.stddev_samp(dwell), F.avg(dwell)).alias("pause_variation"),
            F.count_if(F.expr("next.page_url_path = page_url_path")).alias("reloads"),
            F.count_if(pages.is_page(pages.CONFIRMATION)).alias("confirmations"),
        )
    )
    if session_ips is not None:
        sessions = sessions.join(session_ips, "click_id", "left").select(
            "click_id",
            F.coalesce("ip_address", F.lit(UNKNOWN_ADDRESS)).alias("ip_address"),
            *sessions.columns[1:],
        )
    sessions = materialize(sessions)
    sessions_per_ip = (
        sessions.where(~F.col("ip_address").isin("", UNKNOWN_ADDRESS))
        .groupBy("ip_address")
        .agg(F.count("*").alias("address_sessions"))
    )
    hot_ips = find_hot_keys(sessions, "ip_address")
    return join_one_per_key(sessions, [sessions_per_ip], hot_ips).fillna(
        {"address_sessions": 1}
    )


def score_robot_sessions(
    events: DataFrame,
    hot_keys: HotKeys | None = None,
    session_ips: DataFrame | None = None,
) -> DataFrame:
    """Return each session's features, four signals, score from 0 to 1, and is_robot flag."""
    event_count = F.col("events")
    # Downweight short sessions, which say little about timing or navigation patterns.
    confidence = _log_scale_signal(event_count, human=4, machine=20)
    signals = {
        "pace": confidence
        * F.greatest(
            _log_scale_signal(F.col("mean_pause_seconds"), human=8, machine=1),
            _log_scale_signal(F.col("pause_variation"), human=0.4, machine=0.1),
        ),
        "length": F.greatest(
            _log_scale_signal(event_count, human=100, machine=2000),
            _log_scale_signal(F.col("hours_of_day"), human=10, machine=22),
        ),
        "route": confidence
        * F.greatest(
            _log_scale_signal(F.col("reloads") / event_count, human=0.3, machine=0.8),
            _log_scale_signal(F.col("confirmations"), human=5, machine=50),
        ),
        "address": _log_scale_signal(F.col("address_sessions"), human=20, machine=1000),
    }
    human_probs = [
        1 - weight * F.col(f"{name}_signal") for name, weight in SIGNAL_WEIGHTS.items()
    ]
    return (
        build_session_features(events, hot_keys, session_ips)
        .withColumns({f"{name}_signal": signal for name, signal in signals.items()})
        .withColumn("score", 1 - prod(human_probs))
        .withColumn("is_robot", F.col("score") >= ROBOT_THRESHOLD)
    )


def exclude_robot_purchases(
    purchases: DataFrame, scores: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Filter out purchases from sessions classified as bots."""
    if hot_keys is None:
        hot_keys = find_hot_keys(purchases, "click_id")
    return semi_join(purchases, scores.where("is_robot"), hot_keys, anti=True)


def _log_scale_signal(value: Column, human: float, machine: float) -> Column:
    """Log-scale and clamp a value from 0 at ``human`` to 1 at ``machine``. Null maps to 0."""
    scaled = (F.ln(value + 1e-9) - log(human)) / (log(machine) - log(human))
    return F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
