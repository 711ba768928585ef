"""A text-quality classifier that needs no labels: heuristics vote, and a model learns from their weighed votes.

Several overlapping heuristics each call a text good, bad or abstain. Expectation
maximisation over the counts of their vote patterns estimates how far each one can
be trusted, and with it how likely a text with a given pattern is good. These
posterior labels train a linear scorer on hashed features of the text itself, which
also judges texts on which the heuristics abstain or disagree.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linear import fit, probability

SYMBOLS = b"#$%&*|<>{}[]~^=+_@\\"
#: For each heuristic: the share up to which a text is called good, and from which on it is called bad.
VOTERS = {
    "capitals": (0.1, 0.2),  # words in capitals only
    "symbols": (0.004, 0.02),  # symbols that prose hardly uses, of all bytes
    "exclaimed": (0.02, 0.15),  # doubled exclamation marks, for each word
    "repeated": (0.02, 0.1),  # words that repeat the one before
    "returning": (0.06, 0.15),  # words that repeat the one before the last
    "unlettered": (0.35, 0.5),  # bytes that are neither letters nor digits
}
BUCKETS = 1 << 12
#: Documents that the scorer is fitted on.
SAMPLE = 12_000
LETTERS = bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
#: A byte's kind: lower case and non-ASCII letters 0, capitals 1, digits 2, white space 3, others by their value.
KINDS = np.array([0 if c >= 128 or 97 <= c < 123 else 1 if 65 <= c < 91 else 2 if 48 <= c < 58 else 3 if c <= 32 else 4 + c % 28
                  for c in range(256)], np.uint16)
PART = 1 << 20


def shares(text: str) -> list[float]:
    """What each heuristic measures, in the order of ``VOTERS``; empty texts are all of one symbol."""
    words, data = text.split(), text.encode("utf-8", "replace")
    if not words:
        return [0.0, 1.0, 0.0, 0.0, 0.0, 1.0]
    n = len(words)
    return [sum(map(str.isupper, words)) / n, 1 - len(data.translate(None, SYMBOLS)) / len(data),
            text.count("!!") / n, sum(map(eq, words, words[1:])) / n, sum(map(eq, words, words[2:])) / n,
            len(data.translate(None, LETTERS)) / len(data)]


def votes(measured: list[float]) -> str:
    """One letter for each heuristic: g(ood), b(ad) or - (abstains)."""
    return "".join("g" if x <= low else "b" if x >= high else "-" for x, (low, high) in zip(measured, VOTERS.values()))


def features(text: str, measured: list[float]):
    """Hashed features: shares of sequences of four byte kinds, and the range that each measured share is in."""
    counts, data = np.zeros(BUCKETS), np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data), PART):
        kinds = KINDS[data[at:at + PART + 3]].astype(np.uint32)
        if len(kinds) > 3:
            code = ((kinds[:-3] * 32 + kinds[1:-2]) * 32 + kinds[2:-1]) * 32 + kinds[3:]
            counts += np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)
    counts = np.sqrt(counts / max(1, len(data)))
    places = np.flatnonzero(counts)
    ranges = [(i * 64 + int(min(1.0, x) ** 0.5 * 20)) * 0x9E3779B1 % (1 << 32) >> 20 for i, x in enumerate(measured)]
    return np.append(places, ranges), np.append(counts[places], np.ones(len(ranges)))


def trust(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability that a text is good, for each vote pattern, from the patterns' counts alone.

    Expectation maximisation with independent voters given the truth. It starts from
    the majority of votes, and a voter's first guesses weigh in as 20 texts, so that
    good stays good.
    """
    if not patterns:
        return {}
    names, weight = list(patterns), np.array(list(patterns.values()), float)
    cast = np.array([[["g", "b", "-"].index(v) for v in name] for name in names])
    good = (1 + (cast == 0).sum(1)) / (2 + (cast < 2).sum(1))
    good = np.where((cast == 1).any(1), np.minimum(good, 0.5), good)
    prior = np.array([[0.85, 0.03, 0.12], [0.45, 0.4, 0.15]]) * 20
    for _ in range(rounds):
        total = np.log([(good @ weight + 2), ((1 - good) @ weight + 1)])
        chance = np.zeros((len(names), 2))
        for side, p in enumerate((good, 1 - good)):
            for voter in range(cast.shape[1]):
                counts = np.bincount(cast[:, voter], p * weight, 3) + prior[side]
                chance[:, side] += np.log(counts / counts.sum())[cast[:, voter]]
            chance[:, side] += total[side]
        good = probability(chance[:, 0] - chance[:, 1])
    return dict(zip(names, good.tolist()))


class Quality:
    """A linear scorer, fitted on texts' features (places and values) and how likely each text is good."""

    def __init__(self, places: list, values: list, targets: list[float]):
        self.weights, self.bias = np.zeros(BUCKETS), 2.0
        if targets:
            rows = np.repeat(np.arange(len(targets)), [len(p) for p in places])
            self.weights, self.bias = fit(rows, np.concatenate(places), np.concatenate(values), np.array(targets), BUCKETS)

    def score(self, text: str, measured: list[float]) -> float:
        places, values = features(text, measured)
        return float(probability(self.bias + self.weights[places] @ values))


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``quality`` (0 to 1), ``votes`` and ``kept`` (quality of 0.5 or more).

    Vote patterns are counted over all texts; the scorer is fitted on at most ``SAMPLE`` of
    them, those with the smallest hashes. NULL and empty texts count as texts without
    letters and are not kept. Columns of ``docs`` with these three names are replaced; repeated
    rows are scored each; an empty table gives an empty result.
    """
    @F.pandas_udf("string")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(shares(t or "")) for t in texts], dtype=object)

    patterns = {r["votes"]: r["count"] for r in docs.select(vote(text_col).alias("votes")).groupBy("votes").count().collect()}
    good = trust(patterns)  # at most 3 ** 6 patterns
    chosen = docs.select(F.col(text_col).alias("text")).where("text is not null").withColumn("h", F.xxhash64("text"))
    n = max(1, sum(patterns.values()))
    share = F.pmod("h", F.lit(1 << 30)) < int(min(1.0, 2 * SAMPLE / n) * (1 << 30))

    @F.pandas_udf("places binary, counts binary, votes string")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = [(features(t, m), votes(m)) for t, m in ((t, shares(t)) for t in texts)]
        return pd.DataFrame({"places": [p.astype("<u2").tobytes() for (p, _), _ in rows],
                             "counts": [v.astype("<f4").tobytes() for (_, v), _ in rows], "votes": [v for _, v in rows]})

    # Texts stay in the tasks; their features take at most 6 bytes for each bucket.
    found = chosen.where(share).select("h", describe("text").alias("d")).dropDuplicates(["h"]).orderBy("h").limit(SAMPLE).select("d.*").collect()
    model = docs.sparkSession.sparkContext.broadcast(Quality(
        [np.frombuffer(r.places, "<u2") for r in found], [np.frombuffer(r.counts, "<f4") for r in found], [good.get(r.votes, 0.5) for r in found]))

    @F.pandas_udf("quality double, votes string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = [(t or "", shares(t or "")) for t in texts]
        return pd.DataFrame({"quality": [model.value.score(t, m) if t.strip() else 0.0 for t, m in rows], "votes": [votes(m) for _, m in rows]})

    return docs.withColumn("_judged", judge(text_col)).withColumns(
        {"quality": F.col("_judged.quality"), "votes": F.col("_judged.votes"), "kept": F.col("_judged.quality") >= 0.5}).drop("_judged")
