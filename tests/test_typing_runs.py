"""Finished searches, compared with a plain loop over made-up sessions."""

import datetime as dt
import random

from cardwright.operators.typing_runs import finished_searches

START = dt.datetime(2026, 12, 1, 9)
LOG = "session_id bigint, ts timestamp, search_param string"


def _expected(rows):
    out, runs = [], []
    for session, ts, term in sorted(set(rows), key=lambda r: (r[0], r[1], r[2] is not None, r[2] or "")):
        before = runs[-1][-1] if runs else (None, None, None)
        if before[0] == session and before[2] and term and len(term) > len(before[2]) and term.startswith(before[2]):
            runs[-1].append((session, ts, term))
        else:
            runs.append([(session, ts, term)])
    for run in runs:
        if run[-1][2]:
            out.append((run[-1][0], run[-1][1], run[-1][2], run[0][1], len(run)))
    return sorted(out)


def _found(spark, rows):
    return sorted(map(tuple, finished_searches(spark.createDataFrame(rows, LOG)).collect()))


def test_runs_end_where_the_next_term_does_not_extend(spark):
    rows = [(1, START + dt.timedelta(seconds=i), t) for i, t in enumerate(["", "d", "dr", "dra", "b", "bo"])]
    assert [(r[2], r[4]) for r in _found(spark, rows)] == [("dra", 3), ("bo", 2)]


def test_runs_go_on_across_hours(spark):
    rows = [(1, START + dt.timedelta(minutes=50 * i), "drake"[: i + 1]) for i in range(5)]
    assert [(r[2], r[4]) for r in _found(spark, rows)] == [("drake", 5)]


def test_random_sessions_equal_a_plain_loop(spark):
    chance = random.Random(7)
    terms = [None, "", "a", "aa", "aaa", "ab", "abc", "A", "a ", "æ", "æa"]
    rows = [(chance.choice([1, 1, 1, 2, 3]), START + dt.timedelta(minutes=chance.randrange(600)), chance.choice(terms))
            for _ in range(1500)]
    assert _found(spark, rows + rows[:50]) == _expected(rows)


def test_no_requests(spark):
    assert _found(spark, []) == []
