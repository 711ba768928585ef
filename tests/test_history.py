"""Questions about previous versions equal a plain-Python answer, with ties, NULLs, deletes and cut hot keys."""

import random

import pytest

from tidemark.operators import history, ordered
from tidemark.spec import ChangeSpec

SPEC = ChangeSpec(keys="k", sequence="s")
PAYLOAD = ["a", "b"]


def _log(seed):
    """Distinct rows (k, s, op, a, b), made up for the test; sequences are often shared."""
    rnd = random.Random(seed)
    rows = {(rnd.choice(["hot", "hot", "x", "y"]), rnd.choice(["", *(f"{i:03d}" for i in range(90))]),
             rnd.choice(["U", "U", "U", "U", "I", "D", "u", "", None]), rnd.choice(["p", None]), rnd.choice([1, 1, None])) for _ in range(400)}
    return sorted(rows, key=repr)


def _with_previous(rows):
    """Each update with the rows at its key's greatest smaller sequence."""
    for r in rows:
        if r[2] == "U":
            before = max((q[1] for q in rows if q[0] == r[0] and q[1] < r[1]), default=None)
            yield r, [q for q in rows if q[0] == r[0] and q[1] == before]


@pytest.fixture(params=[1, 100])
def log(spark, monkeypatch, request):
    monkeypatch.setattr(ordered, "ROWS_PER_CUT", request.param)
    rows = _log(request.param)
    return rows, spark.createDataFrame(rows, "k string, s string, op string, a string, b int")


def test_noop_updates(log):
    rows, df = log
    expected = {r[:2] for r, before in _with_previous(rows) if any(q[2] not in (None, "D") and q[3:] == r[3:] for q in before)}
    got = [tuple(r) for r in history.noop_updates(df, SPEC, PAYLOAD).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_column_changes(log):
    rows, df = log
    pairs = [(r, before[0]) for r, before in _with_previous(rows) if len(before) == 1 and before[0][2] not in (None, "D")]
    expected = {(c, len(pairs), sum(r[i] != q[i] for r, q in pairs)) for i, c in enumerate(PAYLOAD, 3)}
    assert pairs and {tuple(r) for r in history.column_changes(df, SPEC, PAYLOAD).collect()} == expected


def test_column_changes_without_updates(log):
    assert sorted(map(tuple, history.column_changes(log[1].where("op = 'I'"), SPEC, PAYLOAD).collect())) == [("a", 0, 0), ("b", 0, 0)]
