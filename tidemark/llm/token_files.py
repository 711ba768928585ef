"""Token ids of a corpus in compact binary files.

A file holds the ids of its documents, end to end, in blocks of ``BLOCK`` ids. A
block's unsigned 32-bit ids are transposed into four planes, one for each byte, and
every plane is compressed with zstandard by itself: the upper planes are nearly
constant and all but vanish. Layout, all numbers little-endian:

    planes of the first block, planes of the second, ...
    zstandard frame: document ids (int64), 1 for a missing id (uint8), id counts (int64), each as a whole column
    index: for each block its number of ids and the sizes of its planes (5 x uint32)
    blocks, documents, size of the documents' frame, number of ids (4 x int64), b"TIDEIDS1"
"""

from __future__ import annotations

import struct
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.shards import in_key_order, new_file, open_input
from tidemark.llm.tables import saved
from tidemark.llm.tokens import word_tokenizer
from tidemark.session import fresh_location

BLOCK = 1 << 16
MAGIC = b"TIDEIDS1"
TAIL = struct.Struct("<4q8s")
#: Characters of the texts that are encoded in one go, beside one longer text.
TOGETHER = 4 << 20


class TokenFileWriter:
    """Writes documents' ids to a binary stream in the layout above."""

    def __init__(self, out):
        import zstandard

        self.out, self.pack = out, zstandard.ZstdCompressor(level=3).compress
        self.waiting, self.index, self.ids, self.sizes = bytearray(), [], [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document: its ids as little-endian unsigned 32-bit integers."""
        self.ids.append(doc_id)
        self.sizes.append(len(ids) // 4)
        self.waiting += ids
        while len(self.waiting) >= 4 * BLOCK:
            self._block(self.waiting[:4 * BLOCK])
            del self.waiting[:4 * BLOCK]

    def _block(self, ids: bytes) -> None:
        import numpy as np

        planes = [self.pack(p.tobytes()) for p in np.frombuffer(ids, np.uint8).reshape(-1, 4).T]
        self.index.append([len(ids) // 4, *map(len, planes)])
        self.out.write(b"".join(planes))

    def finish(self) -> None:
        import numpy as np

        if self.waiting:
            self._block(self.waiting)
        missing = np.array([i is None for i in self.ids], np.uint8)
        columns = (np.array([i or 0 for i in self.ids], "<i8"), missing, np.array(self.sizes, "<i8"))
        documents = self.pack(b"".join(c.tobytes() for c in columns))
        self.out.write(documents + np.array(self.index, "<u4").tobytes())
        self.out.write(TAIL.pack(len(self.index), len(self.ids), len(documents), sum(self.sizes), MAGIC))


def read_token_file(stream):
    """Yields (document id, part of its ids as bytes, whether it ends the document), in file order."""
    import numpy as np
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    size = stream.size()
    stream.seek(size - TAIL.size)
    blocks, documents, packed, _, magic = TAIL.unpack(stream.read(TAIL.size))
    if magic != MAGIC:
        raise ValueError("not a token file, or an incomplete one")
    stream.seek(size - TAIL.size - 20 * blocks - packed)
    columns = unpack(stream.read(packed))
    index = np.frombuffer(stream.read(20 * blocks), "<u4").reshape(-1, 5).tolist()
    ids = np.frombuffer(columns, "<i8", documents)
    missing = np.frombuffer(columns, np.uint8, documents, 8 * documents)
    left = np.frombuffer(columns, "<i8", documents, 9 * documents).tolist()
    stream.seek(0)
    doc, data = 0, b""
    for n, *planes in index + [[0]]:
        data = np.array([np.frombuffer(unpack(stream.read(p)), np.uint8) for p in planes]).T.tobytes() if n else b""
        at = 0
        while doc < documents and (at < len(data) or not left[doc]):
            step = min(left[doc], (len(data) - at) // 4)
            left[doc] -= step
            yield None if missing[doc] else int(ids[doc]), data[at:at + 4 * step], not left[doc]
            at += 4 * step
            doc += not left[doc]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int | None, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", shard_bytes: int = 24 << 20) -> DataFrame:
    """Write the ids of all texts to ``folder``, in ascending id order, and return the manifest.

    Each text is encoded whole, without added special tokens, and followed by
    ``end_id`` (NULL and empty texts are only that; with ``end_id=None`` they have no
    ids). The manifest has a row per file: ``shard``, ``path``, ``documents`` and
    ``tokens``. Only files it names count: a task that failed leaves at most a file
    with a temporary name, and a repeated task writes the same file again. Rows with
    a NULL id come first; repeated rows are written each. Other columns are ignored.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches):
        import pandas as pd

        encode, writer, shard = word_tokenizer(tokenizer).encode, None, None
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        shard = int(first["shard"].iloc[0])
        path = f"{folder}/{shard:06d}.ids"
        with new_file(path) as out:
            writer = TokenFileWriter(out)
            for batch in _chain(first, batches):
                texts = batch["text"].fillna("")
                # Texts encoded together share the look-up of their words.
                for _, part in texts.groupby(texts.map(len).cumsum() // TOGETHER):
                    for doc, ids in zip(batch["id"][part.index], encode(part.tolist())):
                        writer.add(None if doc is None else int(doc), ids + end)
            writer.finish()
        yield pd.DataFrame({"shard": [shard], "path": [path], "documents": [len(writer.ids)], "tokens": [sum(writer.sizes)]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Ids pass through Python as text: pandas would round large ones beside a NULL.
    return saved(in_key_order(rows, "id", "text", shard_bytes).select("shard", F.col("id").cast("string"), "text").mapInPandas(
        write, "shard int, path string, documents long, tokens long"), "token-manifest")


def _chain(first, rest):
    yield first
    yield from rest


def read_documents(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of the manifest's files: its id, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    ``start`` counts over all files in order; the checksum covers the document's ids as
    little-endian unsigned 32-bit integers.
    """
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = saved(manifest.select("path", before.alias("start")), "token-files")

    def read(batches):
        import pandas as pd

        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                rows, size, crc = [], 0, 0
                with open_input(path) as stream:
                    for doc, ids, ends in read_token_file(stream):
                        size, crc = size + len(ids) // 4, zlib.crc32(ids, crc)
                        if ends:
                            rows.append((None if doc is None else str(doc), start, size, crc))
                            start, size, crc = start + size, 0, 0
                yield pd.DataFrame(rows, columns=["id", "start", "n_tokens", "ids_crc32"])

    shards = max(1, manifest.count())
    return files.repartition(shards).mapInPandas(read, "id string, start long, n_tokens long, ids_crc32 long").withColumn(
        "id", F.col("id").cast("long")).withColumnRenamed("id", id_col)


def token_file_contents(docs: DataFrame, tokenizer: str, end_id: int = 1, **options) -> DataFrame:
    """Write ``docs`` to a new folder of the shared location and return what the files hold of each document."""
    folder = fresh_location(docs.sparkSession, "token-files")
    return read_documents(write_token_files(docs, tokenizer, end_id, folder, **options))
