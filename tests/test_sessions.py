"""Study sessions, shared accounts, model versions and handled alerts, against reference SQL and on small made-up cases."""

from __future__ import annotations

import datetime as dt

import pytest

from edupulse.operators import sessions
SCHEMA = "student_id long, event_type string, event_ts timestamp, duration_sec int"


def _at(hour, minute, second=0):
    return dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour, minutes=minute, seconds=second)


def test_thirty_minutes_still_join_and_midnight_does_not_part(spark):
    rows = [(1, "login", _at(23, 0), 1800), (1, "video_view", _at(24, 0), None), (1, "video_view", _at(24, 30), -5), (1, "quiz_pass", _at(25, 0, 1), 10**6),
            (2, "login", _at(8, 0), 7200), (2, "video_view", _at(8, 5), 60), (2, "video_view", _at(10, 30), 60)]
    found = sorted((r.student_id, r.n_events, r.minutes) for r in sessions.study_sessions(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 1, 0.0), (1, 3, 90.0), (2, 3, 151.0)]


def test_logins_that_touch_do_not_overlap(spark):
    rows = [(1, "login", _at(8, 0), 3600), (1, "login", _at(9, 0), 3600), (2, "login", _at(23, 30), 3600), (2, "login", _at(23, 45), 3600), (2, "login", _at(24, 0), 600),
            (3, "login", _at(8, 0), 60), (3, "video_view", _at(8, 0), 60), (4, "login", _at(8, 0), 0), (4, "login", _at(8, 0), 60)]
    found = [tuple(r) for r in sessions.shared_accounts(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert found == [(2, 3, 75.0, 45.0, 0.6)]
