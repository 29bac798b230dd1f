"""Sessionize events by key and inactivity gap. The ``spell`` column identifies the session.

Sorting a key's events in one window would put a busy route or station into a single task.
Instead, time is bucketed into slots of ``gap + 1`` minutes. Events in the same slot always share
a session, so a partial aggregate reduces them to one row, and only those rows are sorted.
The number of slots per key is bounded by the time range (17,000 a year for a gap of 30),
regardless of the event count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.clock import time_bucket_index
from layover.storage.scratch import store


def time_slot(gap: int) -> Column:
    """Bucket an event's ``minute`` into a ``slot`` of ``gap + 1`` minutes."""
    return time_bucket_index(F.col("minute"), gap + 1).alias("slot")


def aggregate_slot_spans(
    events: DataFrame, keys: Sequence[str], gap: int, *measures: Column
) -> DataFrame:
    """Return the ``first`` and ``last`` minute and the measures for each key and ``slot``."""
    return events.groupBy(*keys, time_slot(gap)).agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), *measures
    )


def sessionize_spans(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``spell``, the session's start minute, to each span from ``first`` to ``last``.

    Spans may overlap or contain each other, as happens with stored sessions and newly arrived slots.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(F.col("first") - max_previous_end > gap, F.lit(True))
    return spans.withColumn(
        "spell", F.when(is_session_start, F.col("first"))
    ).withColumn("spell", F.max("spell").over(window))


def find_multi_event_sessions(
    events: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Return each ``slot`` of every multi-event session, with the session ID as ``spell``.

    A session's ID is its first slot. An event whose slot is not returned is a single-event session.
    """
    next_start = F.lead("first").over(Window.partitionBy(*keys).orderBy("first"))
    spans = aggregate_slot_spans(events, keys, gap, F.count("*").alias("events"))
    return (
        sessionize_spans(
            spans.withColumn("goes_on", next_start - F.col("last") <= gap), keys, gap
        )
        .filter("events > 1 OR spell < first OR goes_on")
        .select(
            *keys, "slot", time_bucket_index(F.col("spell"), gap + 1).alias("spell")
        )
    )


def sessionize_events(events: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add a ``spell`` column identifying each event's session within its key.

    A session's ID is its first slot, so only slots that continue a session need a lookup.
    Keys must not be null.
    """
    continuation_slots = (
        sessionize_spans(aggregate_slot_spans(events, keys, gap), keys, gap)
        .filter("spell < first")
        .select(
            *keys, "slot", time_bucket_index(F.col("spell"), gap + 1).alias("spell")
        )
    )
    return (
        events.select("*", time_slot(gap))
        .join(store(continuation_slots, "continuing-slots"), [*keys, "slot"], "left")
        .withColumn("spell", F.coalesce("spell", "slot"))
        .drop("slot")
    )
