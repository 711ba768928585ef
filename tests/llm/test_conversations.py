"""Repairs equal the best of all edit sequences, tried one by one; conversations are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from tidemark.llm.conversations import Repair, cheapest_edits

STRUCTURE = re.compile(r"(s?(ua)+)?")


def best_edits(turns):
    """Dijkstra over (turns done, role initials so far): the least cost, then the least initials.

    ``turns`` are (role, must go, truncated).
    """
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, done, roles = heapq.heappop(queue)
        if done == len(turns) and STRUCTURE.fullmatch(roles):
            return cost, audit
        if (done, roles) in seen:
            continue
        seen.add((done, roles))
        if not any(STRUCTURE.fullmatch(roles + more) for more in ("", "a", "ua")):
            continue
        for role in "ua":
            if len(roles) < 2 * len(turns) + 3:
                heapq.heappush(queue, (cost + 2, audit + "I", done, roles + role))
        if done < len(turns):
            role, must_go, truncated = turns[done]
            heapq.heappush(queue, (cost + 3, audit + "D", done + 1, roles))
            if not must_go:
                heapq.heappush(queue, (cost + truncated, audit + "K", done + 1, roles + role[:1]))
                for other in "ua":
                    heapq.heappush(queue, (cost + 2 + truncated, audit + "R", done + 1, roles + other))


def test_edits_equal_brute_force():
    random.seed(3)
    for _ in range(1500):
        signs = "".join(random.choices("suaSUA-+x", k=random.randint(0, 7)))
        cut = random.randint(0, len(signs))
        turns = [("?" if s in "-+x" else s.lower(), s == "x", s in "SUA+") for s in signs]
        cost, edits = cheapest_edits([signs[:cut], signs[cut:]])
        assert (cost, "".join(e for _, e in edits)) == best_edits(turns), signs


def test_long_runs_equal_single_steps():
    for sign in "suaU-x":
        cost, edits = cheapest_edits([sign * 10_001])
        again, more = cheapest_edits([sign] * 10_001)
        assert (cost, edits[0][1]) == (again, "".join(e for _, e in more))


def plain(rows):
    """The report of every conversation, straight from its definition."""
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in found.items():
        turns.sort()
        counts, seen, marked = defaultdict(int), set(), []
        for _, _, role, text in turns:
            words = text.strip(" \t\n\v\f\r")
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
            counts[fault] += 1
            seen.add((role, text))
            marked.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
        cost, audit = best_edits([(r[:1] if r[:1] in ("s", "u", "a") else "?", a, b) for r, a, b in marked])
        lines, roles, left = [], "", iter(turns)
        for edit in audit:
            own = None if edit == "I" else next(left)
            if edit == "D":
                continue
            role = own[2] if edit == "K" else "assistant" if roles[-1:] == "u" else "user"
            roles += role[0]
            lines.append(f"{role}:{own[3] if own else ''}")
        numbers = [t for known, t, _, _ in turns if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[conv] = (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit,
                     hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.mark.parametrize("block", [3, 4096])
def test_report(spark, block):
    random.seed(block)
    ids = [None, 2 ** 60 + 1, 2 ** 60 + 2, *range(20)]
    rows = [(conv, random.choice([None, *range(9)]), random.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             random.choice(["Yes.", "No", "Why?", " \n", "", None, "é!\t", "Well. So"])) for conv in ids for _ in range(random.randint(1, 9))]
    rows += rows[::7] * 3
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS block", "2 AS signs")
    listed = spark.createDataFrame([(i,) for i in [*ids, 99]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in Repair(turns, block_turns=block).report(listed).collect()}
    assert found == plain(rows) | {99: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert Repair(turns.limit(0)).report().count() == 0


def test_messages(spark):
    rows = [("a", 0, "user", "Hello."), ("a", 1, "user", "Are you there?"), ("a", 2, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    found = Repair(turns).messages.orderBy("block", "position").select("role", "text").collect()
    assert [tuple(r) for r in found] == [("user", "Hello."), ("assistant", "Are you there?")]
