"""Repair of the turn structure of conversations, at the least cost and with an audit of the edits.

A repaired conversation has an optional system turn and then user and assistant turns in
alternation, ended by an assistant turn, or is empty. Turns may be kept, given the other
role, deleted or inserted. For the costs only a turn's role and faults matter, so it
becomes a symbol, and a run of equal symbols is one step: the min-plus transition
between the four states of a conversation is kept in binary powers, and a run of any
length advances through a few of them. The choices are then unrolled from the first turn on.

Turns are laid in blocks by ranges of conversation and order, so a long conversation is
spread over tasks. Only the blocks' symbols meet in one place, one letter a turn, as many
as the audit has.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

WHITE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}
#: States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
#: In every state exactly one of user and assistant may come next, and leads to the state NEXT.
NEXT = (2, 2, 3, 2)
NAMES = (None, "system", "user", "assistant")
#: Where a kept turn with this initial leads from each state; -1: it does not fit there.
KEPT = {"s": (1, -1, -1, -1), "u": (2, 2, -1, 2), "a": (-1, -1, 3, -1), "-": (-1, -1, -1, -1)}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
#: What is left to insert at the end in each state.
END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 40
#: Turns and characters in one block, and the largest power of a transition whose choices are kept.
BLOCK_TURNS, BLOCK_CHARS = 4096, 1 << 20
LARGEST = 12


def symbol(role: str, text: str) -> str:
    """A sound turn's symbol: its role's initial, or ``-`` for other roles; ``S``, ``U``, ``A`` or ``+`` if the text is cut short."""
    initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
    return initial if text.rstrip(WHITE)[-1] in ".!?" else {"-": "+"}.get(initial, initial.upper())


def choices(sign: str, state: int):
    """What may be done with a turn in ``state``, in the order of the initials: initial, cost and next state."""
    yield "D", DELETE, state
    if sign != "x":  # blank and repeated turns can only be deleted
        more = 0 if sign in "sua-" else TRUNCATED
        kept = KEPT["-" if sign == "+" else sign.lower()][state]
        if kept >= 0:
            yield "K", more, kept
        yield "R", REROLE + more, NEXT[state]


def times(left, right):
    """The min-plus product of two transitions."""
    return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*right)) for row in left)


@lru_cache(maxsize=None)
def transition(sign: str, power: int):
    """The least cost between every two states over ``2 ** power`` turns of the same symbol, insertions before them included."""
    if power:
        half = transition(sign, power - 1)
        return times(half, half)
    turn = [[NEVER] * 4 for _ in NEXT]
    for state in range(4):
        for _, cost, to in choices(sign, state):
            turn[state][to] = min(turn[state][to], cost)
    inserted = tuple(tuple(0 if i == j else INSERT if NEXT[i] == j else NEVER for j in range(4)) for i in range(4))
    inserted = times(inserted, times(inserted, inserted))  # more than three in a row never pay
    return times(inserted, turn)


@lru_cache(maxsize=1 << 14)
def costs(sign: str, power: int, after: tuple) -> tuple[int, tuple]:
    """From the costs left ``after`` some equal turns, those before them, as the least one and the rest above it."""
    before = [min(a + b for a, b in zip(row, after)) for row in transition(sign, power)]
    return min(before), tuple(b - min(before) for b in before)


@lru_cache(maxsize=1 << 14)
def unrolled(sign: str, power: int, state: int, after: tuple) -> tuple[str, int]:
    """The edits' initials over ``2 ** power`` equal turns from ``state`` on, and the state they lead to."""
    if power:
        _, middle = costs(sign, power - 1, after)
        first, state = unrolled(sign, power - 1, state, middle)
        second, state = unrolled(sign, power - 1, state, after)
        return first + second, state
    before = [min(a + b for a, b in zip(row, after)) for row in transition(sign, 0)]
    edits = ""
    while True:
        options = [(letter, to) for letter, cost, to in choices(sign, state) if cost + after[to] == before[state]]
        if options and options[0][0] == "D" or before[state] != INSERT + before[NEXT[state]]:
            return edits + options[0][0], options[0][1]
        edits, state = edits + "I", NEXT[state]


def powers(count: int):
    """Exponents of powers of two that add up to ``count``."""
    yield from [LARGEST] * (count >> LARGEST)
    yield from (k for k in range(LARGEST) if count >> k & 1)


def cheapest_edits(blocks: list[str]) -> tuple[int, list[tuple[int, str]]]:
    """The least cost of repairing a conversation, given by the symbols of its blocks, and each block's first state and edits.

    Of equally cheap sequences of edits it takes the first in ASCII order of their
    initials: D(elete), I(nsert), K(eep), R(erole).

    >>> cheapest_edits(["su", "uax"])
    (3, [(0, 'KD'), (1, 'KKD')])
    """
    steps = [(at, sign, power) for at, signs in enumerate(blocks) for sign, run in groupby(signs) for power in powers(len(list(run)))]
    total, after, left = 0, END, []
    for _, sign, power in reversed(steps):
        left.append(after)
        least, after = costs(sign, power, after)
        total += least
    total, state, out = total + after[0], 0, []
    edits: list[list[str]] = [[] for _ in blocks]
    first = [0] * len(blocks)
    for at, own in groupby(zip(steps, reversed(left)), lambda s: s[0][0]):
        first[at] = state
        for (_, sign, power), after in own:
            found, state = unrolled(sign, power, state, after)
            edits[at].append(found)
    if edits:
        edits[-1].append("I" * (END[state] // INSERT))
    return total, [(f, "".join(e)) for f, e in zip(first, edits)]


def repaired(state: int, edits: str, signs: str, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """The turns of a block after its ``edits``; ``roles`` and ``texts`` are those of turns that need not be deleted."""
    turns, sound, out = iter(signs), zip(roles, texts), []
    for edit in edits:
        role, text = None, ""
        if edit != "I" and next(turns) != "x":
            role, text = next(sound)
        if edit in "IR":
            state = NEXT[state]
            out.append((NAMES[state], text))
        elif edit == "K":
            state = KEPT[role[:1]][state]
            out.append((role, text))
    return out


BLOCK_FIELDS = {"block": pa.int64(), "signs": pa.string(), "roles": pa.list_(pa.string()), "texts": pa.list_(pa.string()),
                "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
                "first": pa.string(), "last": pa.string(), "low": pa.int64(), "high": pa.int64(), "turns": pa.int64()}
BLOCK_TYPES = ("block long, signs string, roles array<string>, texts array<string>, blank long, duplicate long, truncated long, "
               "illegal long, first string, last string, low long, high long, turns long")


def _blocks(batches, most: int):
    """Blocks of at most ``most`` of the sorted turns of one range: symbols, the texts that may stay, and what is counted of them."""
    number = (TaskContext.get().partitionId() << 32) - 1
    own, turns, chars, previous, kind = None, 0, 0, None, None
    done: list[dict] = []

    def batch():
        out = pa.RecordBatch.from_arrays([pa.array([b[n] for b in done], t) for n, t in {"conv": kind, **BLOCK_FIELDS}.items()],
                                         names=["conv", *BLOCK_FIELDS])
        done.clear()
        return out

    for rows in batches:
        kind = rows.schema.field(0).type
        for conv, turn, role, text, copies, new in zip(*(c.to_pylist() for c in rows.columns)):
            if own is None or conv != own["conv"] or turns >= most or chars > BLOCK_CHARS:
                number, turns, chars, previous = number + 1, 0, 0, None
                own = dict.fromkeys(BLOCK_FIELDS, 0) | {"conv": conv, "block": number, "signs": [], "roles": [], "texts": [],
                                                        "first": role[:1], "low": turn, "high": None}
                done.append(own)
            turns += 1
            if not text.strip(WHITE):
                own["blank"] += copies
                own["signs"].append("x" * copies)
            else:
                if new:
                    own["signs"].append(symbol(role, text))
                    own["truncated"] += own["signs"][-1] in "SUA+"
                    own["roles"].append(role)
                    own["texts"].append(text)
                    chars += len(text)
                own["signs"].append("x" * (copies - new))
                own["duplicate"] += copies - new
            own["illegal"] += (previous is not None and previous + role[:1] not in LEGAL) + copies - 1
            previous = own["last"] = role[:1]
            if turn is not None:
                own["low"] = turn if own["low"] is None else own["low"]
                own["turns"] += turn != own["high"]
                own["high"] = turn
        if len(done) > 1:
            last = done.pop()
            for b in done:
                b["signs"] = "".join(b["signs"])
            yield batch()
            done.append(last)
    if done:
        done[0]["signs"] = "".join(done[0]["signs"])
        yield batch()


def _counted(blocks: list[dict]) -> dict:
    """What is reported of a conversation, from its blocks in order."""
    cost, edits = cheapest_edits([b["signs"] for b in blocks])
    out = {k: sum(b[k] for b in blocks) for k in ("blank", "duplicate", "truncated", "illegal")}
    out["illegal"] += sum(a["last"] + b["first"] not in LEGAL for a, b in zip(blocks, blocks[1:]))
    dated = [b for b in blocks if b["low"] is not None]
    turns = sum(b["turns"] for b in dated) - sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:]))
    gaps = dated[-1]["high"] - dated[0]["low"] + 1 - turns if dated else 0
    return out | {"gaps": gaps, "cost": cost, "audit": "".join(e for _, e in edits),
                  "edits": [{"block": b["block"], "state": s, "edits": e} for b, (s, e) in zip(blocks, edits)]}


class Repair:
    """The repair of a table of turns: a ``report`` per conversation, and the repaired ``blocks`` of turns.

    Turns are ordered by ``turn`` (NULL first), then role and text; a NULL role or text is one
    blank. A turn's first fault counts: blank, duplicate (role and text seen earlier in the
    conversation), truncated (does not end in one of ``.!?``). Blank and duplicate turns must
    go. Costs: 2 for an inserted turn or another role, 3 for a deletion, 1 for a truncated turn that
    stays. Rows with a NULL conversation id form one conversation. Other columns are
    ignored; an empty table has an empty report.
    """

    def __init__(self, turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 block_turns: int = BLOCK_TURNS):
        spark, self.id_col = turns.sparkSession, id_col
        blank = F.lit(" ")
        rows = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                            F.coalesce(role_col, blank).alias("role"), F.coalesce(text_col, blank).alias("text"))
        rows = rows.withColumn("key", F.unhex(F.sha1(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))
        # Copies are counted, not kept, and the first of equal turns is marked, both by partial aggregates.
        firsts = rows.groupBy("conv", "key").agg(F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("at"))
        marks = firsts.select("conv", "at.turn", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"),
                              "key", F.lit(0).alias("copies"), F.lit(True).alias("new"))
        counted = rows.select("*", F.lit(1).alias("copies"), F.lit(False).alias("new")).unionByName(marks).groupBy("conv", "turn", "key").agg(
            F.max("role").alias("role"), F.max("text").alias("text"), F.sum("copies").alias("copies"), F.max("new").alias("new"))
        order = ["conv", "turn", "role", "text"]
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        kind = turns.schema[id_col].dataType.simpleString()
        self._laid = saved(counted.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(*order, "copies", "new").mapInArrow(
            lambda batches: _blocks(batches, block_turns), f"conv {kind}, {BLOCK_TYPES}"), "turn-blocks")

        counts = "blank long, duplicate long, truncated long, illegal long, gaps long, cost long, audit string"
        found_type = f"{counts}, edits array<struct<block: long, state: int, edits: string>>"

        @F.pandas_udf(found_type)
        def report(blocks):
            import pandas as pd

            return pd.DataFrame([_counted([b if isinstance(b, dict) else b.asDict() for b in own]) for own in blocks],
                                columns=["blank", "duplicate", "truncated", "illegal", "gaps", "cost", "audit", "edits"])

        narrow = F.struct(*(c for c in self._laid.columns if c not in ("conv", "roles", "texts")))
        grouped = self._laid.groupBy("conv").agg(F.sort_array(F.collect_list(narrow)).alias("blocks"))
        self._found = saved(grouped.select("conv", report("blocks").alias("found")).select("conv", "found.*").withColumn(
            "number", F.monotonically_increasing_id()), "repairs")

    @property
    def blocks(self) -> DataFrame:
        """The repaired turns: the conversation's id, ``number`` and count of ``blocks``, ``block`` (ascending in a conversation), ``messages``."""
        @F.pandas_udf("array<struct<role: string, text: string>>")
        def mend(state, edits, signs, roles, texts):
            import pandas as pd

            return pd.Series([[{"role": r, "text": t} for r, t in repaired(*own)] for own in zip(state, edits, signs, roles, texts)], dtype=object)

        plans = self._found.select("number", F.size("edits").alias("blocks"), F.explode("edits").alias("plan")).select("number", "blocks", "plan.*")
        return self._laid.join(plans, "block").select(
            F.col("conv").alias(self.id_col), "number", "blocks", "block", mend("state", "edits", "signs", "roles", "texts").alias("messages"))

    @property
    def messages(self) -> DataFrame:
        """The repaired turns, a row each: the conversation's id, ``block`` and ``position`` (together their order), ``role``, ``text``."""
        return self.blocks.select(self.id_col, "block", F.posexplode("messages").alias("position", "message")).select(
            self.id_col, "block", "position", "message.role", "message.text")

    def report(self, listed: DataFrame | None = None) -> DataFrame:
        """Per conversation: faults, ``gaps`` in the turn numbers, ``cost``, ``audit`` and ``repaired_sha256``.

        The digest is that of the repaired ``role:text`` lines. Conversations that only ``listed``
        (a table with the id column) names have lost all their turns: no faults, an empty audit.
        """
        lines = self.blocks.select("number", "blocks", "block", F.array_join(F.transform(
            "messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n").alias("lines"))

        def digest(batches):
            number, sha, some = None, None, False
            for batch in batches:
                out = []
                for own, text in zip(*(c.to_pylist() for c in batch.columns)):
                    if own != number:
                        if number is not None:
                            out.append((number, sha.hexdigest()))
                        number, sha, some = own, hashlib.sha256(), False
                    sha.update((b"\n" if some and text else b"") + text.encode())
                    some = some or bool(text)
                yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in out], pa.int64()), pa.array([s for _, s in out], pa.string())],
                                                 names=["number", "sha256"])
            if number is not None:
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sha.hexdigest()])], names=["number", "sha256"])

        # Only a digest needs all of a long conversation in order: its blocks pass through one task, one after another.
        lines = saved(lines, "repaired-lines")
        long = lines.where("blocks > 1").repartition("number").sortWithinPartitions("number", "block").select("number", "lines")
        digests = lines.where("blocks = 1").select("number", F.sha2("lines", 256).alias("sha256")).unionByName(
            long.mapInArrow(digest, "number long, sha256 string"))
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        out = self._found.join(digests, "number").select(
            F.col("conv").alias(self.id_col), *names, "audit", F.col("sha256").alias("repaired_sha256"))
        if listed is None:
            return out
        lost = listed.select(self.id_col).distinct().join(out.select(F.col(self.id_col).alias("_own")),
                                                          F.col(self.id_col).eqNullSafe(F.col("_own")), "left_anti")
        return out.unionByName(lost.select(self.id_col, *(F.lit(0).cast("long").alias(n) for n in names), F.lit("").alias("audit"),
                                           F.sha2(F.lit(""), 256).alias("repaired_sha256")))
