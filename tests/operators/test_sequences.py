"""Compare sessionization, running totals and quantiles with pure Python implementations."""

import math
import random
import statistics
from itertools import product

import pytest
from pyspark.sql import functions as F

from layover.operators.quantiles import histogram, medians, percentiles
from layover.operators.running import with_running_totals
from layover.operators.spells import (
    sessionize_spans,
    find_multi_event_sessions,
    time_slot,
    sessionize_events,
)
from tests.support.brute_force import group_by_label, find_connected_components
from tests.support.results import collect_sorted_rows

_rng = random.Random(5)
EVENTS = [
    (event_id, _rng.choice("aabc"), _rng.randrange(-400, 400))
    for event_id in range(200)
]
EVENTS.append((200, "alone", 0))


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, "number long, key string, minute long")


def compute_expected_sessions(gap):
    return find_connected_components(
        (event_id, other_id)
        for (event_id, key, minute), (other_id, other_key, other_minute) in product(
            EVENTS, EVENTS
        )
        if key == other_key and abs(minute - other_minute) <= gap
    )


@pytest.mark.parametrize("gap", [0, 10, 30])
def test_events_within_gap_share_a_session(events, gap):
    rows = collect_sorted_rows(
        sessionize_events(events, ["key"], gap), "number", "key", "spell"
    )
    assert len(rows) == len(EVENTS)
    assert group_by_label(
        (row[0], row[1:]) for row in rows
    ) == compute_expected_sessions(gap)


@pytest.mark.parametrize("gap", [0, 10])
def test_multi_event_sessions_exclude_only_singletons(events, gap):
    slots_df = find_multi_event_sessions(events, ["key"], gap)
    matched_df = events.select("*", time_slot(gap)).join(slots_df, ["key", "slot"])
    actual = group_by_label(
        (row[0], row[1:])
        for row in collect_sorted_rows(matched_df, "number", "key", "spell")
    )
    assert actual == {
        session for session in compute_expected_sessions(gap) if len(session) > 1
    }


def test_long_span_extends_session_beyond_nested_spans(spark):
    spans = [("a", 0, 100), ("a", 5, 6), ("a", 110, 110), ("a", 121, 121)]
    sessions_df = sessionize_spans(
        spark.createDataFrame(spans, ["key", "first", "last"]), ["key"], 10
    )
    assert collect_sorted_rows(sessions_df, "first", "spell") == [
        (0, 0),
        (5, 0),
        (110, 0),
        (121, 121),
    ]


def test_running_totals_cross_blocks_and_include_ties(events):
    minute = F.col("minute")
    totals_df = with_running_totals(
        events, ["key"], minute, F.floor(minute / 70), {"sum": "number"}
    )
    assert collect_sorted_rows(totals_df, "number", "sum") == [
        (
            event_id,
            sum(
                event[0]
                for event in EVENTS
                if event[1] == key and event[2] <= current_minute
            ),
        )
        for event_id, key, current_minute in EVENTS
    ]


def test_histogram_quantiles_are_exact(events):
    histogram_df = histogram(events, ["key"], "minute")
    percents = [1, 50, 90, 100]
    values_by_key = {
        key: sorted(event[2] for event in EVENTS if event[1] == key)
        for _, key, _ in EVENTS
    }
    assert dict(collect_sorted_rows(medians(histogram_df, ["key"], "minute"))) == {
        key: statistics.median(group) for key, group in values_by_key.items()
    }
    assert collect_sorted_rows(
        percentiles(histogram_df, ["key"], "minute", percents)
    ) == [
        (
            key,
            len(group),
            *(group[math.ceil(len(group) * percent / 100) - 1] for percent in percents),
        )
        for key, group in sorted(values_by_key.items())
    ]
