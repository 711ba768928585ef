"""Documents packed into training sequences by column generation for the cutting-stock problem.

Whole sequences are first cut off long documents. What remains of each document is
an item, and the histogram of item lengths (in classes of ``STEP`` tokens) is the demand of
a cutting-stock problem: patterns say how many items of each class fill one
sequence. A linear program over patterns is solved by column generation, in
which knapsack dynamic programming finds the pattern that the current prices favour
most. The patterns' whole multiples are dealt to the documents by their rank in their
class. Class lengths are rounded down, so a filled sequence overflows by a few
tokens: its last item is cut. These ends, and the items that no pattern took, are laid
end to end and cut into sequences too. Only the very last sequence is not full.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.byte_pairs import file_tokenizer
from tidemark.llm.tables import saved

#: Classes of item lengths in one sequence, and rows in a block of a running total.
CLASSES = 128
BLOCK = 4096


def cheapest_pattern(prices, capacity: int):
    """The counts of classes 1 to ``capacity`` (a class is its size) that fill ``capacity`` at the least price."""
    n = len(prices)
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for size in range(1, capacity + 1):
        costs = best[size - np.arange(1, min(size, n) + 1)] + prices[:min(size, n)]
        last[size] = costs.argmin() + 1
        best[size] = costs[last[size] - 1]
    counts, left = np.zeros(n, int), capacity
    while left:
        counts[last[left] - 1] += 1
        left -= last[left]
    return best[capacity], counts


def patterns(demand, capacity: int, rounds: int = 3000):
    """Patterns and how often to use each: as many full sequences as the demand allows, rounded down.

    ``demand[i]`` items have size ``i + 1``. Revised simplex method: maximise the uses of
    patterns, no class used more often than it is in demand; the basis starts from
    the unused items. Stopped early, the uses still fit the demand.
    """
    n = len(demand)
    basis, worth = np.eye(n), np.zeros(n)
    uses = np.asarray(demand, float)
    for _ in range(rounds):
        prices = np.linalg.solve(basis.T, worth)
        if prices.min() < -1e-9:  # leaving items of this class unused is worth more
            enter, value = np.eye(n)[prices.argmin()], 0.0
        else:
            cost, counts = cheapest_pattern(prices, capacity)
            if cost > 1 - 1e-9:
                break
            enter, value = counts.astype(float), 1.0
        step = np.linalg.solve(basis, enter)
        ratios = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        leave = ratios.argmin()
        uses = np.maximum(0, uses - ratios[leave] * step)
        uses[leave] = ratios[leave]
        basis[:, leave], worth[leave] = enter, value
    whole = np.floor(uses + 1e-6).astype(int)
    kept = (worth > 0) & (whole > 0)
    found, times = basis.T[kept].astype(int), whole[kept]
    while (short := (found.T @ times > demand)).any():  # by rounding errors at most
        times[np.flatnonzero(found[:, short.argmax()] * times)[0]] -= 1
    return found, times


def running_total(rows: DataFrame, groups: list[str], key: str, values: list[str]) -> DataFrame:
    """Adds ``before_<value>``: the total of each value over the group's rows with a smaller ``key``.

    Totals run within blocks of ``BLOCK`` keys, and over the blocks' own totals, so no group
    is ever in one task. ``key`` must be unique and nearly without gaps.
    """
    rows = rows.withColumn("_block", F.floor(F.col(key) / BLOCK))
    inner = Window.partitionBy(*groups, "_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*groups, "_block").agg(*(F.sum(v).alias(v) for v in values)).select(
        *groups, "_block", *(F.coalesce(F.sum(v).over(outer), F.lit(0)).alias(f"_{v}") for v in values))
    return rows.join(saved(blocks, "block-totals"), [*groups, "_block"]).withColumns(
        {f"before_{v}": F.coalesce(F.sum(v).over(inner), F.lit(0)) + F.col(f"_{v}") for v in values}).drop(
        "_block", *(f"_{v}" for v in values))


def pack(sizes: DataFrame, length: int = 2048) -> DataFrame:
    """Where every token goes: pieces ``row``, ``start``, ``size``, ``sequence_id``, ``offset``.

    ``sizes`` has a unique long ``row`` and its number of tokens ``n``. Sequences hold
    exactly ``length`` tokens, but for at most one.
    """
    step = max(1, length // CLASSES)
    capacity = length // step
    rest = F.col("n") % length
    items = sizes.select("row", (F.col("n") - rest).alias("start"), rest.alias("size"),
                         F.floor(rest / step).cast("int").alias("kind"), F.lit(1).alias("one")).where("size > 0")
    demand = np.zeros(capacity - 1 or 1, int)
    for r in items.where(F.col("kind").between(1, capacity - 1)).groupBy("kind").count().collect():  # a row per class
        demand[r["kind"] - 1] = r["count"]
    found, times = patterns(demand, capacity)
    first = np.cumsum([0, *times])
    # Per class, the patterns that use it: from which rank on, and how many items a sequence takes.
    users = [np.flatnonzero(found[:, i]) for i in range(len(demand))]
    until = [np.cumsum(found[u, i] * times[u]) for i, u in enumerate(users)]

    def deal(batches):
        for batch in batches:
            sequence, slot = np.full(len(batch), -1), np.zeros(len(batch), int)
            kinds, ranks = batch["kind"].to_numpy(), batch["before_one"].to_numpy()
            for kind in np.unique(kinds):
                i, at = kind - 1, np.flatnonzero(kinds == kind)
                if not 0 <= i < len(demand) or not len(users[i]):
                    continue
                use = np.searchsorted(until[i], ranks[at], "right")
                at, use = at[use < len(users[i])], use[use < len(users[i])]
                pattern = users[i][use]
                among = ranks[at] - (until[i][use] - found[pattern, i] * times[pattern])
                sequence[at] = first[pattern] + among // found[pattern, i]
                slot[at] = -kind * 1000 + among % found[pattern, i]  # long items first
            yield batch[["row", "start", "size"]].assign(sequence_id=sequence, slot=slot)

    dealt = saved(running_total(items, ["kind"], "row", ["one"]).select("row", "start", "size", "kind", "before_one").mapInPandas(
        deal, "row long, start long, size long, sequence_id long, slot long"), "dealt")
    within = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    filled = dealt.where("sequence_id >= 0").withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
    filled = saved(filled.withColumn("fits", F.greatest(F.lit(0), F.least("size", F.lit(length) - F.col("offset")))), "filled")
    stream = dealt.where("sequence_id < 0").select("row", "start", "size").unionByName(
        filled.where("fits < size").select("row", (F.col("start") + F.col("fits")).alias("start"), (F.col("size") - F.col("fits")).alias("size")))
    stream = running_total(stream, [], "row", ["size"])
    place = F.col("before_size")
    cut = stream.withColumn("s", F.explode(F.sequence(F.floor(place / length), F.floor((place + F.col("size") - 1) / length))))
    begin, end = F.greatest(place, F.col("s") * length), F.least(place + F.col("size"), (F.col("s") + 1) * length)
    cut = cut.select("row", (F.col("start") + begin - place).alias("start"), (end - begin).alias("size"),
                     (F.col("s") * 2 + 1).alias("sequence_id"), (begin % length).alias("offset"))
    wholes = running_total(sizes.select("row", F.floor(F.col("n") / length).alias("many")).where("many > 0"), [], "row", ["many"])
    wholes = wholes.withColumn("s", F.explode(F.sequence(F.lit(0).cast("long"), F.col("many") - 1))).select(
        "row", (F.col("s") * length).alias("start"), F.lit(length).cast("long").alias("size"),
        ((F.col("before_many") + F.col("s") + int(first[-1])) * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return filled.where("fits > 0").select("row", "start", F.col("fits").alias("size"), (F.col("sequence_id") * 2).alias("sequence_id"),
                                           "offset").unionByName(cut).unionByName(wholes)


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per piece of a document: where it lies in the document and in its sequence.

    Columns: the id, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids`` (the tokens themselves, in that binary form). Each text is
    encoded whole and followed by ``end_id``; NULL and empty texts are only that.
    Sequences are numbered, not always without gaps. Repeated rows and NULL ids are packed like
    others. Other columns are ignored; an empty table gives an empty result.
    """
    end = struct.pack("<I", end_id)

    def encode(batches):
        library = file_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                ids = [np.frombuffer(ids + end, "<u4") for ids in library.encode(part["text"].fillna("").tolist())]
                # Between the two passes ids below 65536 take two bytes: most texts have no others.
                short = [i.astype("<u2") if i.max() < 1 << 16 else i for i in ids]
                yield part[["id"]].assign(ids=[i.tobytes() for i in short], n=[len(i) for i in ids])

    kind = docs.schema[id_col].dataType.simpleString()
    # Ids pass through Python as text: pandas would round large ones beside a NULL.
    encoded = saved(docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        encode, "id string, ids binary, n long").withColumn("row", F.monotonically_increasing_id()), "encoded")
    pieces = pack(encoded.select("row", "n"), length)
    plans = saved(pieces.groupBy("row").agg(F.collect_list(F.struct("start", "size", "sequence_id", "offset")).alias("pieces")), "pieces")

    def fill(batches):
        import pandas as pd

        for batch in batches:
            rows = []
            for doc, ids, n, pieces in zip(batch["id"], batch["ids"], batch["n"], batch["pieces"]):
                ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4")
                for p in pieces:
                    own = ids[p["start"]:p["start"] + p["size"]].astype("<u4").tobytes()
                    rows.append((doc, p["start"], p["size"], zlib.crc32(own), n, p["sequence_id"], p["offset"], own))
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    return encoded.join(plans, "row").select("id", "ids", "n", "pieces").mapInPandas(
        fill, "id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
    ).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
