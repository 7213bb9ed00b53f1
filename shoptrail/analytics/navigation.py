"""Page navigation and engagement metrics. All functions take clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.clean import sequence_by_session
from shoptrail.functions import pages
from shoptrail.functions.time import seconds_between
from shoptrail.operators.frames import scalar_aggregate
from shoptrail.operators.markov import solve_markov_system
from shoptrail.operators.sequences import POSITION, Sequences
from shoptrail.operators.skew import HotKeys
from shoptrail.storage.scratch import materialize

# Longer gaps between events are treated as inactivity rather than time on page.
MAX_DWELL_SECONDS = 1800
DAMPING = 0.85


def page_flow(events: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Count transitions per pair of paths, with their share of the source path's transitions."""
    return _with_transition_shares(
        _count_transitions(sequence_by_session(events, ["page_url_path"], hot)).dropna()
    )


def page_dwell_times(events: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return each event's dwell time in seconds (null if unknown) and its entry and exit flags."""
    gap_seconds = seconds_between("event_timestamp", "left_at")
    return (
        sequence_by_session(events, ["event_timestamp", "page_url_path", "stage"], hot)
        .total("start", F.min, POSITION)
        .lead("left_at", "event_timestamp")
        .rows()
        .select(
            "click_id",
            "page_url_path",
            "stage",
            F.when(gap_seconds <= MAX_DWELL_SECONDS, gap_seconds).alias("dwell"),
            (F.col(POSITION) == F.col("start")).alias("is_entry"),
            F.isnull("left_at").alias("is_exit"),
        )
    )


def page_engagement(events: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Aggregate views, entries, exits, bounces and mean dwell time per path."""
    return (
        page_dwell_times(events, hot)
        .groupBy("page_url_path")
        .agg(
            F.count("*").alias("page_views"),
            F.count_if("is_entry").alias("entries"),
            F.count_if("is_exit").alias("exits"),
            F.count_if(F.col("is_entry") & F.col("is_exit")).alias("bounces"),
            F.try_divide(F.sum("dwell").cast("double"), F.count("dwell")).alias(
                "mean_dwell_seconds"
            ),
        )
    )


def page_rank(
    events: DataFrame, damping: float = DAMPING, hot: HotKeys | None = None
) -> DataFrame:
    """Compute the PageRank of each path, using observed transitions as weighted edges."""
    transitions = _count_transitions(
        sequence_by_session(events, ["page_url_path"], hot)
    )
    in_edges = _with_transition_shares(transitions.dropna()).selectExpr(
        "to_path AS state", "from_path AS other", f"{damping}D * share AS weight"
    )
    # Teleportation is uniform across pages, including from dangling nodes, so any constant works
    # as long as the scores are normalized to sum to 1 afterwards.
    teleport = transitions.selectExpr(
        "from_path AS state", "'' AS system", "1D AS value"
    ).distinct()
    raw_scores = solve_markov_system(in_edges, teleport)
    score = F.col("value") / scalar_aggregate(raw_scores, F.sum("value"))
    return raw_scores.select(
        F.col("state").alias("page_url_path"), score.alias("score")
    )


def conversion_probability(events: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Compute the probability that a random walk from each path reaches a confirmation before exit.

    Transition probabilities are estimated from each session's events up to its first confirmation.
    """
    transitions = _count_transitions(
        sequence_by_session(events, ["page_url_path"], hot)
        .total(
            "goal", F.min, F.when(pages.is_page(pages.CONFIRMATION), F.col(POSITION))
        )
        .where(F.isnull("goal") | (F.col(POSITION) <= F.col("goal")))
    )
    views = transitions.groupBy(F.col("from_path").alias("state")).agg(
        F.sum("moves").alias("page_views")
    )
    out_edges = _with_transition_shares(transitions).dropna()
    is_goal = pages.is_page(pages.CONFIRMATION, "state")
    probabilities = solve_markov_system(
        out_edges.selectExpr(
            "from_path AS state", "to_path AS other", "share AS weight"
        ),
        views.where(is_goal).selectExpr("state", "'' AS system", "1D AS value"),
    )
    probability = F.when(is_goal, 1.0).otherwise(
        F.least(F.zeroifnull("value"), F.lit(1.0))
    )
    return views.join(probabilities, "state", "left").select(
        F.col("state").alias("page_url_path"), "page_views", probability.alias("chance")
    )


def _count_transitions(sessions: Sequences) -> DataFrame:
    """Count transitions per (from_path, to_path). A null to_path marks the end of the session."""
    return materialize(
        sessions.lead("to_path", "page_url_path")
        .rows()
        .groupBy(F.col("page_url_path").alias("from_path"), "to_path")
        .agg(F.count("*").alias("moves"))
    )


def _with_transition_shares(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("from_path").agg(F.sum("moves").alias("total"))
    return counts.join(totals, "from_path").selectExpr(
        *counts.columns, "moves / total AS share"
    )
