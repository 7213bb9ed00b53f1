"""Session-level analytics: summaries, the conversion funnel and routes to a confirmation.

All functions take clean events.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.clean import EVENT_ORDER, sequence_by_session
from shoptrail.functions import pages
from shoptrail.operators.frames import scalar_aggregate
from shoptrail.operators.sequences import POSITION
from shoptrail.operators.skew import HotKeys
from shoptrail.storage.scratch import materialize

# Attribution, device and user columns, taken from the session's first event.
ORIGIN_COLUMNS = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "device_type",
    "user_custom_id",
)
SUMMARY_INPUTS = ("page_url_path", *ORIGIN_COLUMNS)

FUNNEL_STAGES = ("product", "cart", "payment", "confirmation")
TOP_ROUTES = 20


def session_starts(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per session, with started_at and the given columns of its first event."""
    first_events = events.groupBy("click_id").agg(
        F.min(_session_order_struct(*columns)).alias("first")
    )
    return first_events.selectExpr(
        "click_id",
        "first.event_timestamp AS started_at",
        *(f"first.{name}" for name in columns),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's time range, event count, landing/exit pages, origin and conversion."""
    return (
        events.groupBy("click_id")
        .agg(
            F.min(_session_order_struct(*SUMMARY_INPUTS)).alias("first"),
            F.max(_session_order_struct("page_url_path")).alias("last"),
            F.count("*").alias("events"),
            F.bool_or(pages.is_conversion_page()).alias("converted"),
        )
        .selectExpr(
            "click_id",
            "first.event_timestamp AS started_at",
            "last.event_timestamp AS ended_at",
            "events",
            "first.page_url_path AS landing_path",
            "last.page_url_path AS exit_path",
            *(f"first.{name}" for name in ORIGIN_COLUMNS),
            "converted",
        )
    )


def conversion_funnel(
    events: DataFrame,
    by: Sequence[str] = ("utm_source", "device_type"),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Count sessions that reach each funnel stage in order, grouped by first-event attributes."""
    ordered = sequence_by_session(events, [*EVENT_ORDER, "stage", *by], hot)
    # Greedily match each stage's first occurrence after the previous stage. This never rules out
    # a match for a later stage.
    is_eligible = F.lit(True)
    for stage in FUNNEL_STAGES:
        stage_position = F.when(
            is_eligible & (F.col("stage") == stage), F.col(POSITION)
        )
        ordered = ordered.total(stage, F.min, stage_position)
        is_eligible = F.col(POSITION) > F.col(stage)
    return (
        ordered.rows()
        .groupBy("click_id", *FUNNEL_STAGES)
        .agg(F.min(_session_order_struct(*by)).alias("first"))
        .groupBy(*(F.col("first")[name].alias(name) for name in by))
        .agg(
            F.count("*").alias("sessions"),
            *(F.count(stage).alias(f"reached_{stage}") for stage in FUNNEL_STAGES),
        )
    )


def top_routes(
    events: DataFrame, count: int = TOP_ROUTES, hot: HotKeys | None = None
) -> DataFrame:
    """Return the most common stage sequences up to the first confirmation.

    Consecutive duplicate stages are collapsed.
    """
    # Encode each stage as one letter for counting. The encoding preserves the names' sort order.
    names = sorted(pages.STAGES)
    stages = F.lit(names)
    codes = F.lit(list(ascii_lowercase[: len(names)]))
    stage_to_code = F.map_from_arrays(stages, codes)
    code_to_stage = F.map_from_arrays(codes, stages)

    routes = materialize(
        sequence_by_session(events, ["stage"], hot)
        .total("goal", F.min, F.when(F.col("stage") == "confirmation", F.col(POSITION)))
        .where(F.col(POSITION) <= F.col("goal"))
        .lead("next_stage", "stage", default="")
        .where(F.col("stage") != F.col("next_stage"))
        .concat("letters", stage_to_code[F.col("stage")])
        .groupBy("letters")
        .agg(F.count("*").alias("sessions"))
    )
    decoded_stages = F.transform(
        F.split("letters", ""), lambda code: code_to_stage[code]
    )
    return (
        routes.orderBy(F.desc("sessions"), "letters")
        .limit(count)
        .select(
            F.array_join(decoded_stages, ">").alias("route"),
            "sessions",
            (F.col("sessions") / scalar_aggregate(routes, F.sum("sessions"))).alias(
                "share"
            ),
        )
    )


def _session_order_struct(*columns: str) -> Column:
    """Build a struct that sorts by ``EVENT_ORDER`` and includes the given columns."""
    return F.struct(*EVENT_ORDER, *columns)
