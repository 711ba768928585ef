"""Near-duplicate documents by SimHash: fingerprints compared exactly, tile against tile.

Each text gets a 64-bit fingerprint, and documents whose fingerprints differ in few
bits are linked. Every pair of different fingerprints within the radius is found:
fingerprints are laid in tiles by the population counts of their two halves, and
only tiles whose counts lie within the radius are compared, with exclusive-or and
bit counts on whole arrays. Inside a task the same test on the counts of all eight
bytes skips most of the remaining blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import Forest, connected_components
from tidemark.llm.tables import in_tiles, saved

SEED = 42
#: Fingerprints on either side of one comparison task, and of one array comparison.
TILE = 4096
BLOCK = 128


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text, as a signed 64-bit integer.

    A-Z are lower-cased; words are runs without white space (blank and \\t to \\r);
    shingles are ``shingle_words`` neighbouring words joined by blanks, repeats
    included, or all words of a shorter text. A bit is set if more than half of the
    shingles' XXH64 values have it. Texts without words (and NULL) get zero.
    """
    import numpy as np
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and blanks only
    if not words:
        return 0
    shingles = words if len(words) < shingle_words else list(
        map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for i in range(0, len(shingles), 1 << 16):
        joined = b"".join([digest(s, SEED) for s in shingles[i:i + (1 << 16)]])
        ones += np.unpackbits(np.frombuffer(joined, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``print`` (signed 64-bit fingerprint) of every row."""
    def run(batches):
        for batch in batches:
            yield batch[["id"]].assign(print=[fingerprint(t, shingle_words) for t in batch["text"]])

    kind = docs.schema[id_col].dataType.simpleString()
    # Ids pass through Python as text: pandas would round large ones beside a NULL.
    return docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, "id string, print long").withColumn("id", F.col("id").cast(kind))


def _blocks(prints):
    """Blocks of similar bit counts: positions, and the least and greatest count of each byte."""
    import numpy as np

    counts = np.bitwise_count(prints.view(np.uint8).reshape(-1, 8)).astype(np.int16)
    order = np.lexsort(counts.T)
    rows = [order[i:i + BLOCK] for i in range(0, len(order), BLOCK)]
    return rows, np.array([counts[r].min(0) for r in rows]), np.array([counts[r].max(0) for r in rows])


def near_pairs(left, right, radius: int):
    """Positions in two arrays of fingerprints that are at most ``radius`` bits apart, block by block.

    Bit counts of two fingerprints cannot differ by more than their distance, so
    blocks whose counts lie further apart are skipped.
    """
    import numpy as np

    (rows, low, high), (others, low2, high2) = _blocks(left), _blocks(right)
    for k, own in enumerate(rows):
        apart = np.maximum(0, np.maximum(low2 - high[k], low[k] - high2)).sum(1)
        for j in np.flatnonzero(apart <= radius):
            a, b = (np.bitwise_count(left[own, None] ^ right[None, others[j]]) <= radius).nonzero()
            if len(a):
                yield own[a], others[j][b]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (distinct longs, column ``print``) within ``radius`` bits.

    Every pair of tiles that can hold such a pair is compared. Of the pairs found in
    one comparison, those that join nothing new are left out: what is connected
    stays connected, and a group of n fingerprints gives about n links, not n * n.
    """
    size = max(256, min(TILE, prints.count() // 300))
    halves = [F.bit_count(F.shiftrightunsigned("print", 32)).alias("high"),
              F.bit_count(F.col("print").bitwiseAND(0xFFFFFFFF)).alias("low")]
    tiles = saved(in_tiles(prints.select("print", *halves), ["high", "low"], ["print"], size), "tiles")
    # Each pair of tiles once: the left one has the smaller (high, low, tile).
    steps = [(i, j) for i in range(radius + 1) for j in range(-radius, radius + 1) if i + abs(j) <= radius and (i, j) >= (0, 0)]
    step = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps)))
    left = tiles.select("high", "low", F.col("tile").alias("own"), F.col("print").alias("left"), step.alias("step")).select(
        (F.col("high") + F.col("step.i")).alias("high"), (F.col("low") + F.col("step.j")).alias("low"), "own", "left",
        (F.struct("step.*") == F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"))).alias("same"))
    pairs = left.join(tiles.withColumnRenamed("print", "right"), ["high", "low"]).where("not same or own <= tile")

    def compare(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                left, right = (np.ascontiguousarray(x, np.int64).view(np.uint64) for x in (left, right))
                forest = Forest(len(left) + len(right))
                twin = np.intersect1d(left, right, return_indices=True)[1:]  # a tile compared with itself
                forest.join(twin[0], len(left) + twin[1])
                forest.kept.clear()
                for a, b in near_pairs(left, right, radius):
                    forest.join(a, len(left) + b)
                both = np.concatenate([left, right]).view(np.int64)
                a, b = forest.edges()
                yield pd.DataFrame({"a": both[a], "b": both[b]})

    # Pairs take long for their size: with a number of its own, this step is not coalesced into a few tasks.
    spread = pairs.select("left", "right").repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    radius: int = 4) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints at most
    ``radius`` bits apart, the row's own included. NULL, empty and blank texts have
    fingerprint zero and are linked like others. Rows with a NULL id keep a NULL id
    and lend it to no component (a component of such rows alone has a NULL
    ``component_id``). Repeated rows and ids give as many rows. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = saved(prints.groupBy("print").agg(F.min("id").alias("least")), "fingerprint-groups")
    parts = connected_components(links(groups.select("print"), radius))
    linked = groups.join(parts.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    least = saved(linked.groupBy("component").agg(F.min("least").alias("component_id")), "components")
    named = saved(linked.select("print", "component").join(least, "component"), "components")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
