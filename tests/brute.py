"""A plain-Python statement of the batch reduction, used as the expected result."""

from __future__ import annotations

from collections import defaultdict


def _gt(a, b):
    """a > b where None ranks below everything."""
    if a is None:
        return False
    return b is None or a > b


def top(values):
    best = None
    seen = False
    for v in values:
        if not seen or _gt(v, best):
            best, seen = v, True
    return best


def split(rows, key, seq, op, conflict="delete_wins"):
    """(deleted keys, set of upsert rows) of tuples ``rows``; indexes name the columns."""
    groups = defaultdict(list)
    for r in rows:
        if r[op] is not None:
            groups[r[key]].append(r)
    deleted, upserts = set(), set()
    for k, rs in groups.items():
        dels = [r for r in rs if r[op] == "D"]
        live = [r for r in rs if r[op] != "D"]
        if conflict == "delete_wins":
            if dels:
                deleted.add(k)
            if live and (not dels or k is None):
                t = top(r[seq] for r in live)
                upserts |= {r for r in live if r[seq] == t}
        else:
            t = top(r[seq] for r in rs)
            if any(r[seq] == t for r in dels):
                deleted.add(k)
            else:
                upserts |= {r for r in live if r[seq] == t}
    return deleted, upserts


def apply(target, rows, key, seq, op, conflict="delete_wins"):
    """Target rows (tuples with the key at ``key``) after the batch."""
    deleted, upserts = split(rows, key, seq, op, conflict)
    touched = {r[key] for r in rows if r[op] is not None}
    kept = [t for t in target if t[key] is None or t[key] not in touched]
    return sorted(kept + list(upserts), key=repr)
