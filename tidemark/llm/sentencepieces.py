"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

Ordinary texts go to the sentencepiece library. A giant text is cut into chunks that
tasks encode apart, with exactly the library's result. A sequence of pieces is the
byte-pair encoding of a text if and only if every two neighbours are the encoding of
the text they cover. So the encoding is the one path through the text on which no step
costs minus infinity, and a max-plus scan finds it: each chunk yields the matrix
from the piece that reaches over its start to the piece that reaches over its end (0:
possible, left out: minus infinity), the matrices are multiplied along the
document, and with its boundary pieces known each chunk is traced back by itself.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

#: Characters of a chunk; texts of more than two chunks are giant.
CHUNK = 1 << 15
SPACE = "▁"


class Pieces:
    """A byte-pair SentencePiece model: its pieces, their scores and how they merge."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.library = SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        if model.trainer_spec.model_type != 2:
            raise ValueError("not a byte-pair model")
        normal = [(i, p) for i, p in enumerate(model.pieces) if p.type == 1]
        self.ids = {p.piece: i for i, p in normal}
        self.scores = {p.piece: p.score for _, p in normal}
        self.longest = max(map(len, self.ids))
        #: What each id stands for when decoded.
        self.bytes = [p.piece.replace(SPACE, " ").encode() if p.type == 1 else bytes([int(p.piece[3:5], 16)]) if p.type == 6
                      else b"" for p in model.pieces]
        self.fallback = {bytes([int(p.piece[3:5], 16)]): i for i, p in enumerate(model.pieces) if p.type == 6}
        self.unknown = self.library.unk_id()
        self.fits = lru_cache(maxsize=500_000)(self._fits)

    def _fits(self, left: str, right: str) -> bool:
        """Whether the encoding of the joined text is these two pieces (or one, if ``left`` is empty)."""
        parts = [*left, *right]
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts == ([left, right] if left else [right])

    def trace(self, text: str, start: int, first: str, stop: int) -> list[str | None]:
        """For each position from ``start`` to ``stop``, the piece that ends there on the only path from ``start``.

        ``first`` is the piece that ends at ``start``, empty at the start of a text.
        """
        last: list[str | None] = [None] * (stop + 1)
        last[start] = first
        self._extend(text, last, start, start + 1, stop)
        return last

    def _extend(self, text, last, start, begin, stop, like=None):
        """Fill ``last``; with another path ``like``, stop as soon as both stay the same, and copy the rest."""
        same = 0
        for end in range(begin, stop + 1):
            for at in range(end - 1, max(start, end - self.longest) - 1, -1):
                if last[at] is not None:
                    piece = text[at:end]
                    if (piece in self.ids or end - at == 1) and self.fits(last[at], piece):
                        last[end] = piece
                        break
            if like is not None:
                same = same + 1 if last[end] == like[end] else 0
                if same > self.longest:
                    last[end + 1:] = like[end + 1:]
                    return

    def transfer(self, text: str, begin: int, end: int, first: bool) -> list[tuple[int, int]]:
        """The possible (state at ``begin``, state at ``end``) of a chunk.

        A state is the piece that starts before a position and ends at or after it, as
        its number of characters before the position times 256 plus those after it.
        """
        stop, like, out = min(len(text), end + self.longest - 1), None, []
        states = [(0, 0)] if first else [
            (before, after) for before in range(1, min(self.longest, begin) + 1)
            for after in range(min(self.longest - before, len(text) - begin) + 1)
            if (before + after == 1 or text[begin - before:begin + after] in self.ids) and self.fits("", text[begin - before:begin + after])]
        for before, after in states:
            last: list[str | None] = [None] * (stop + 1)
            last[begin + after] = text[begin - before:begin + after]
            self._extend(text, last, begin + after, begin + after + 1, stop, like)
            like = like or last
            for at in range(end, stop + 1):
                if last[at] is not None and at - len(last[at]) < end:
                    out.append((before * 256 + after, (len(last[at]) - at + end) * 256 + at - end))
        return out

    def chunk_ids(self, text: str, begin: int, end: int, entry: int, leave: int) -> list[int]:
        """The ids of the pieces that start in a chunk, given the states at its two ends."""
        before, after = divmod(entry, 256)
        start, at = begin + after, end + leave % 256
        last = self.trace(text, start, text[begin - before:start], at)
        pieces = []
        while at > start:
            pieces.append(last[at])
            at -= len(last[at])
        return [i for p in reversed(pieces) for i in self._id(p)]

    def _id(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.fallback[bytes([b])] for b in piece.encode()] if self.fallback else [self.unknown]

    def decode(self, ids: list[int]) -> str:
        """The normalised text that ``ids`` stand for, with blanks for the model's space sign."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def boundary_states(transfers: list[list[tuple[int, int]]]) -> list[int]:
    """The state at every boundary of a document, from its chunks' transfer matrices in order.

    Max-plus products from both ends: the states that a path from the start reaches, and
    of these the ones from which the end is reached. Exactly one is left at each boundary.
    """
    reached = [{0}]
    for matrix in transfers:
        reached.append({b for a, b in matrix if a in reached[-1]})
    states = [next(s for s in reached[-1] if s % 256 == 0)]  # no piece reaches over the end of the text
    for matrix, before in zip(reversed(transfers), reversed(reached[:-1])):
        states.append(next(a for a, b in matrix if b == states[-1] and a in before))
    return states[::-1]


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """The worker's copy of a model, kept between tasks."""
    return Pieces(path)


def encoded(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """The ids of all texts: the id column, ``part``, ``ids`` (little-endian unsigned 32-bit integers) and ``exact``.

    The parts of a document, in order, give what the sentencepiece library gives for its
    whole text; only texts of more than two chunks have several. ``exact`` says
    whether decoding a part gives back its normalised text. NULL and empty texts have
    one part without ids. Repeated rows and NULL ids are encoded like others. Other
    columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    # Ids pass through Python as text: pandas would round large ones beside a NULL.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    giant = F.length("text") > 2 * chunk
    pack = lambda ids: np.array(ids, "<u4").tobytes()

    def whole(batches):
        own = pieces(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                strings = part["text"].tolist()
                ids = own.library.encode(strings, num_threads=1)
                plain = [t.replace(SPACE, " ") for t in own.library.normalize(strings)]
                yield part[["id"]].assign(part=0, ids=[pack(i) for i in ids], exact=[own.decode(i) == t for i, t in zip(ids, plain)])

    schema = "id string, part int, ids binary, exact boolean"
    ordinary = texts.where(~giant).mapInPandas(whole, schema)

    def split(batches):
        own = pieces(model)
        for batch in batches:
            for row, doc, text in zip(batch["row"], batch["id"], batch["text"]):
                text = own.library.normalize(text)
                for part, at in enumerate(range(0, len(text), chunk)):
                    low, end = max(0, at - own.longest), min(len(text), at + chunk)
                    yield pd.DataFrame({"row": [row], "id": [doc], "part": [part], "text": [text[low:end + own.longest]],
                                        "begin": [at - low], "end": [end - low]})

    chunks = saved(texts.where(giant).withColumn("row", F.monotonically_increasing_id()).select("row", "id", "text").mapInPandas(
        split, "row long, id string, part int, text string, begin int, end int"), "chunks")

    def transfers(batches):
        own = pieces(model)
        for batch in batches:
            found = [own.transfer(t, b, e, p == 0) for t, b, e, p in zip(batch["text"], batch["begin"], batch["end"], batch["part"])]
            yield batch[["row", "part"]].assign(entry=[[a for a, _ in f] for f in found], leave=[[b for _, b in f] for f in found])

    def combine(document: pd.DataFrame) -> pd.DataFrame:  # a few hundred numbers a chunk; a text has at most 2 GB
        document = document.sort_values("part")
        states = boundary_states([list(zip(a.tolist(), b.tolist())) for a, b in zip(document["entry"], document["leave"])])
        return document[["row", "part"]].assign(entry=states[:-1], leave=states[1:])

    # With a number of partitions of its own this step is not coalesced: a chunk takes long, however small it is.
    spread = chunks.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row", "part")
    known = spread.mapInPandas(transfers, "row long, part int, entry array<int>, leave array<int>").groupBy("row").applyInPandas(
        combine, "row long, part int, entry int, leave int")

    def trace(batches):
        own = pieces(model)
        for batch in batches:
            rows = []
            for text, begin, end, entry, leave in zip(*(batch[c] for c in ("text", "begin", "end", "entry", "leave"))):
                ids = own.chunk_ids(text, begin, end, entry, leave)
                rows.append((pack(ids), own.decode(ids) == text[begin + entry % 256:end + leave % 256].replace(SPACE, " ")))
            yield batch[["id", "part"]].assign(ids=[r[0] for r in rows], exact=[r[1] for r in rows])

    traced = chunks.join(saved(known, "boundaries"), ["row", "part"]).select(
        "id", "part", "text", "begin", "end", "entry", "leave").mapInPandas(trace, schema)
    return ordinary.unionByName(traced).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)


def decoded(parts: DataFrame, model: str) -> DataFrame:
    """``parts``, as ``encoded`` returns them, with their ``text``; the space that the model puts before a text is gone."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series, part: pd.Series) -> pd.Series:
        texts = [pieces(model).decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
        return pd.Series([t[1:] if not p and t[:1] == " " else t for t, p in zip(texts, part)], dtype=object)

    return parts.withColumn("text", decode("ids", "part"))


def piece_summary(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per part of a document: the id, ``part``, ``n_tokens``, ``ids_crc32`` and whether decoding is ``exact``."""
    return encoded(docs, model, id_col, text_col).select(
        id_col, "part", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), "exact")
