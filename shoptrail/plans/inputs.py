"""Shared query inputs, built from the raw tables in a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import funnel, sessions
from shoptrail.analytics.clean import clean_events
from shoptrail.analytics.core import (
    HotIds,
    compact_core,
    prefilter_converted_sessions,
    core_events,
    find_hot_keys,
)
from shoptrail.operators.frames import union_all
from shoptrail.operators.skew import HotKeys
from shoptrail.sources.tables import read_raw


class ShopInputs:
    """Raw tables and derived datasets for a data directory. Hot keys are sampled lazily and cached."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.raw = read_raw(spark, data_dir)

    @cached_property
    def hot_ids(self) -> HotIds:
        return find_hot_keys(self.raw)

    @property
    def hot(self) -> HotKeys:
        """Hot session keys in the raw tables."""
        return self.hot_ids.sessions

    @cached_property
    def core_ids(self) -> HotIds:
        return find_hot_keys(self.raw, fan_out=True)

    @property
    def core_hot(self) -> HotKeys:
        """Hot session keys in core, accounting for fan-out from the side-feed joins."""
        return self.core_ids.sessions

    def core(self, *, as_loaded: bool = False) -> DataFrame:
        return core_events(self.raw, self.core_ids, as_loaded=as_loaded)

    def core_by_hour(self, *, as_loaded: bool = False) -> DataFrame:
        """Return core events partitioned by batch hour, ready to write."""
        return core_events(self.raw, as_loaded=as_loaded, by_hour=True)

    def compact_core(self) -> DataFrame:
        return compact_core(self.raw, self.hot_ids)

    def purchases(self) -> DataFrame:
        return union_all(
            funnel.purchases(compact_core(raw, hot_ids), hot_ids.sessions)
            for raw, hot_ids in prefilter_converted_sessions(self.raw, self.hot_ids)
        )

    def events(self, *columns: str) -> DataFrame:
        """Return cleaned events with the given core columns."""
        return clean_events(self.raw, columns, self.hot)

    def session_starts(self, *columns: str) -> DataFrame:
        return sessions.session_starts(self.events(*columns), columns)

    def session_summary(self) -> DataFrame:
        return sessions.session_summary(self.events(*sessions.SUMMARY_INPUTS))
