"""Alerts for payment page views that are not followed by a confirmation before the timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import pages
from shoptrail.functions.time import minutes
from shoptrail.operators.frames import union_all
from shoptrail.operators.lookup import bloom_filter_rows
from shoptrail.operators.sequences import Sequences
from shoptrail.schemas import schema_of
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table import Table, daily_partitioning
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming.runner import drain

CHECKOUT_MINUTES = 30

_PAYMENT = ["event_id", "click_id", "event_timestamp"]


def track_checkout_timeouts(
    browser: DataFrame,
    location: DataFrame,
    warehouse: Warehouse,
    progress: str,
    allowed_minutes: int = CHECKOUT_MINUTES,
) -> Table:
    """Maintain a table of unconfirmed payments and their deadlines.

    ``browser`` is a stream and ``location`` a static table. Only event time is used: an alert is
    inserted immediately and deleted when the payment's confirmation arrives, however late.
    """
    partitioning = daily_partitioning("event_timestamp")
    alerts = warehouse.table(
        "marts/checkout_alerts",
        f"{schema_of(_PAYMENT)}, deadline timestamp_ntz",
        partitioning,
    )
    confirmations = warehouse.table(
        "state/confirmations", schema_of(_PAYMENT[1:]), partitioning
    )
    checkout_pages = location.where(
        F.col("page_url_path").isin(pages.PAYMENT, pages.CONFIRMATION)
    ).select("event_id", "page_url_path")

    def process_batch(batch: DataFrame, load_id: str) -> None:
        if alerts.has_applied(load_id):
            return
        batch_pages = bloom_filter_rows(
            checkout_pages, batch.select("event_id")
        ).distinct()
        steps = materialize(batch.distinct().join(batch_pages, "event_id"))
        confirmations.append(steps.where(pages.is_conversion_page()), load_id)

        # A payment and its confirmation are at most the timeout apart, so scan only those dates.
        event_time = F.col("event_timestamp")
        timeout = minutes(allowed_minutes)
        date_range = F.sequence(
            (event_time - timeout).cast("date"), (event_time + timeout).cast("date")
        )
        scan_dates = partitioning.values_in(
            steps.select(F.explode(date_range).alias("event_timestamp"))
        )
        sessions = steps.select("click_id")
        existing = materialize(
            bloom_filter_rows(alerts.scan(scan_dates), sessions).select(*_PAYMENT)
        )
        payments = union_all(
            [existing, steps.where(~pages.is_conversion_page()).select(*_PAYMENT)]
        ).distinct()
        session_confirmations = bloom_filter_rows(
            confirmations.scan(scan_dates), sessions
        )
        unconfirmed = materialize(
            find_unconfirmed_payments(payments, session_confirmations, allowed_minutes)
        )
        alerts.replace(
            existing.join(unconfirmed, _PAYMENT, "left_anti"),
            unconfirmed.join(existing, _PAYMENT, "left_anti"),
            load_id,
        )

    valid_events = browser.where(
        "event_id != '' AND click_id != '' AND event_timestamp IS NOT NULL"
    )
    drain(valid_events.select(*_PAYMENT), progress, process_batch)
    return alerts


def find_unconfirmed_payments(
    payments: DataFrame, confirmations: DataFrame, allowed_minutes: int
) -> DataFrame:
    """Return payments with no later confirmation in the same session by their deadline."""
    events = union_all([payments, confirmations.select("click_id", "event_timestamp")])
    return (
        Sequences.of(events, ["click_id"], ["event_timestamp"])
        .next_time("confirmed_at", "event_timestamp", F.isnull("event_id"))
        .rows()
        .withColumn("deadline", F.col("event_timestamp") + minutes(allowed_minutes))
        .where(
            "event_id IS NOT NULL AND (confirmed_at IS NULL OR confirmed_at > deadline)"
        )
        .select(*_PAYMENT, "deadline")
    )
