"""Spelling variants of the words of a corpus, by composing automata.

The vocabulary is held in minimised acceptors. Composed with a transducer that makes
exactly one edit, and with the acceptor again, they accept the pairs of words that are one
inserted, deleted or replaced character apart. Two such words agree on their first
characters or on their last ones, so the composition is taken apart by its initial states:
the words behind one beginning, and (written backwards) those before one ending, are composed by
themselves. A state with too many words is split further without losing a pair.
"""

from __future__ import annotations

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

#: A word is a longest run of these characters; only A-Z are lower-cased.
RUN = "[A-Za-z\xc0-\xff]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that are composed at once.
MOST = 20_000


class Acceptor:
    """The minimised acceptor of ``words``, which must be sorted and different: per state whether a word ends there, and its arcs."""

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        known: dict = {}
        path, previous = [[False, {}]], ""

        def close(depth: int) -> None:  # states below it get no more arcs: equal ones become one
            while len(path) > depth + 1:
                final, arcs = path.pop()
                state = known.setdefault((final, *arcs.items()), len(self.arcs))
                if state == len(self.arcs):
                    self.final.append(final)
                    self.arcs.append(arcs)
                path[-1][1][previous[len(path) - 1]] = state

        for word in words:
            common = len(commonprefix([previous, word]))
            close(common)
            path += [[False, {}] for _ in word[common:]]
            path[-1][0] = True
            previous = word
        close(0)
        self.start = len(self.arcs)
        self.final.append(path[0][0])
        self.arcs.append(path[0][1])

    def shared(self, a: int, b: int, but: str = "") -> list[str]:
        """What is accepted from both states and does not start with ``but``."""
        out, path, stack = [], [], [(a, b, 0, "")]
        while stack:
            a, b, depth, sign = stack.pop()
            path[depth:] = [sign]
            if self.final[a] and self.final[b]:
                out.append("".join(path))
            stack += [(self.arcs[a][c], self.arcs[b][c], depth + 1, c) for c in self.arcs[a].keys() & self.arcs[b].keys()
                      if depth or c != but]
        return out

    def one_edit_apart(self):
        """Yields every pair of accepted words that are exactly one edit apart, in one order."""
        edited: list[list[tuple[str, str]]] = []  # per state: the transducer makes its edit here, then copies
        onward: list[dict[str, int]] = []  # arcs that lead to edits
        for state, arcs in enumerate(self.arcs):  # later states come before earlier ones in words
            ends = list(arcs.items())
            edited.append([(x + t, y + t) for i, (x, a) in enumerate(ends) for y, b in ends[:i] for t in self.shared(a, b)]
                          + [(x + t, t) for x, a in ends for t in self.shared(a, state, but=x)])
            onward.append({c: to for c, to in ends if edited[to] or onward[to]})
        path, stack = [], [(self.start, 0, "")]
        while stack:
            state, depth, sign = stack.pop()
            path[depth:] = [sign]
            if edited[state]:
                before = "".join(path)
                yield from ((before + a, before + b) for a, b in edited[state])
            stack += [(to, depth + 1, c) for c, to in onward[state].items()]


def vocabulary(docs: DataFrame, text_col: str = "text", least_chars: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``: how often the whole texts hold it, for words that are long and frequent enough."""
    runs = F.explode(F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(RUN), F.lit(0)))
    return docs.select(runs.alias("word")).where(F.length("word") >= least_chars).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def _groups(words: DataFrame, least_chars: int, most: int) -> DataFrame:
    """``key``, ``backwards``, ``text`` (the word in that direction), ``n``: any two near words share a key.

    At most ``most`` words have a key that names a beginning. Beyond that, words are told apart by
    two characters more; pairs that differ in just those agree on all that follows, which
    then is their key.
    """
    head = least_chars // 2
    sides = [words.select(F.lit(back).alias("backwards"), (F.reverse("word") if back else F.col("word")).alias("text"), "n",
                          F.lit(size).alias("size")) for back, size in ((False, head), (True, least_chars - head))]
    begin = lambda: F.concat(F.col("backwards").cast("string"), F.lit(" "), F.expr("substring(text, 1, size)"))
    rows, done = sides[0].unionByName(sides[1]).withColumn("key", begin()), None
    while True:
        rows = saved(rows, "word-groups")
        large = saved(rows.groupBy("key").count().where(F.col("count") > most).select("key"), "large-groups")
        small = rows.join(large, "key", "left_anti")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done.select("key", "backwards", "text", "n")
        split = rows.join(large, "key")
        after = F.explode(F.array(F.expr("substring(text, size + 3)"), F.expr("substring(text, size + 4)")))
        done = done.unionByName(split.withColumn("after", after).withColumn(
            "key", F.concat("key", F.lit(" "), F.col("size").cast("string"), F.lit(" "), "after")).drop("after").distinct())
        rows = split.withColumn("size", F.col("size") + 2).where(F.length("text") >= F.col("size")).withColumn("key", begin())


def near_words(words: DataFrame, least_chars: int = 7, most: int = MOST) -> DataFrame:
    """``word``, ``near``, ``near_n``: every two of ``words`` (``word``, ``n``) that are one edit apart, in both orders."""
    groups = _groups(words, least_chars, most).groupBy("key", "backwards").agg(
        F.sort_array(F.collect_list(F.struct("text", "n"))).alias("words")).where(F.size("words") > 1)

    def compose(batches):
        for batch in batches:
            out = []
            for backwards, words in zip(batch.column("backwards").to_pylist(), batch.column("words").to_pylist()):
                counts = {w["text"]: w["n"] for w in words}
                way = -1 if backwards else 1
                for a, b in Acceptor(sorted(counts)).one_edit_apart():
                    out += [(a[::way], b[::way], counts[b]), (b[::way], a[::way], counts[a])]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                                             names=["word", "near", "near_n"])

    # Words take long for their size: with a number of its own, this step is not coalesced into a few tasks.
    spread = groups.select("backwards", "words").repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(compose, "word string, near string, near_n long").distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", least_chars: int = 7, least_count: int = 2, ratio: int = 10,
                      most: int = MOST) -> DataFrame:
    """Per word: its usual ``form``, the ``root`` that its forms lead to, ``n``, ``n_near`` and ``form_n``.

    Words are those of ``vocabulary``. ``n_near`` counts the words that are one edit apart. The most
    frequent of them (ties: the first in code-point order) is the word's form if it is at
    least ``ratio`` (2 or more) times as frequent; else the word has none and is its own root.
    NULL and empty texts have no words; repeated rows count each; other columns are
    ignored; an empty table gives an empty result.
    """
    words = saved(vocabulary(docs, text_col, least_chars, least_count), "vocabulary")
    best = near_words(words, least_chars, most).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    # Each form is more frequent than the last, so a chain is short, and every round doubles what is known of it.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = saved(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = longer.select("word", "root")
        if longer.where("further is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
