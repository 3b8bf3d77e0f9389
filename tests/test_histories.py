"""Test histories and sessions against a Python reference for users whose events span many segments."""

import random
from datetime import timedelta

import pytest

from clickloom import runtime
from clickloom.operators import histories
from clickloom.operators.histories import SessionConfig, Timeline
from tests.support.odd_tables import START
from tests.support.results import collect_rows

TIMELINE = Timeline("who", "time", "id", counted="clicked")
SESSION_CONFIGS = [
    SessionConfig(10, 1, 1),
    SessionConfig(10, 2, 3),
    SessionConfig(25, 4, 30),
]


@pytest.fixture(scope="module")
def log():
    """Generate time-ordered events with long sessions, periods without clicks, and many short sessions."""
    rng = random.Random(3)
    elapsed_seconds = 0
    events = []
    for event_id in range(500):
        elapsed_seconds += rng.choice(
            [0, 1, 10] if event_id // 70 % 2 else [0, 1, 10, 11, 30]
        )
        clicked = not 300 < event_id < 380 and rng.random() < 0.7
        user_id = rng.choice([1, 2, 2, 2, 2, 3])
        events.append(
            (
                event_id,
                user_id,
                START + timedelta(seconds=elapsed_seconds),
                clicked,
                event_id + 1,
            )
        )
    return events


@pytest.fixture(scope="module")
def events(configured, log):
    spark = configured(
        {"spark.sql.shuffle.partitions": 29, "spark.clickloom.taskBytes": 1}
    )
    return runtime.create_small_dataframe(
        spark, log, "id int, who int, time timestamp, clicked boolean, item bigint"
    )


def expected_sessions(clicks, config):
    """Sessionize clicks and return the sessions latest first, truncated to the configured count and length."""
    sessions, previous_time = [], None
    for _, _, event_time, _, item in clicks:
        if (
            previous_time is None
            or (event_time - previous_time).total_seconds() > config.gap_seconds
        ):
            sessions.append([])
        sessions[-1].append(item)
        previous_time = event_time
    return [session[-config.length :] for session in sessions[::-1][: config.count]]


def clicks_before(log, end_index, user_id):
    return [event for event in log[:end_index] if event[1] == user_id and event[3]]


def padded(items, length):
    return items + [0] * (length - len(items))


@pytest.mark.parametrize("length", [1, 50])
def test_history(events, log, length):
    rows = collect_rows(histories.with_history(events, TIMELINE, ["item"], length))
    assert len(rows) == len(log)
    for row in rows:
        items = [event[4] for event in clicks_before(log, row["id"], row["who"])][
            -length:
        ]
        assert (row["hist_item"], row["seq_length"]) == (
            padded(items, length),
            len(items),
        )


@pytest.mark.parametrize("shape", SESSION_CONFIGS)
def test_sessions_before_each_event(events, log, shape):
    rows = collect_rows(histories.with_sessions(events, TIMELINE, ["item"], shape))
    assert len(rows) == len(log)
    for row in rows:
        expected = expected_sessions(clicks_before(log, row["id"], row["who"]), shape)
        assert row["sess_length"] == len(expected)
        for rank in range(shape.count):
            assert row[f"sess_{rank}_item"] == padded(
                expected[rank] if rank < len(expected) else [], shape.length
            )


@pytest.mark.parametrize("shape", SESSION_CONFIGS)
def test_latest_sessions(events, log, shape):
    rows = (
        histories.get_latest_sessions(events, TIMELINE, shape)
        .select("who", "session_rank", "slot", "item")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (user_id, rank, slot, item)
        for user_id in (1, 2, 3)
        for rank, session in enumerate(
            expected_sessions(clicks_before(log, len(log), user_id), shape)
        )
        for slot, item in enumerate(session)
    ]
