"""Byte-level byte-pair encoding and decoding with tiktoken and a local rank file.

The library splits a text by a pattern and merges the bytes of every match. Long texts are
cut before it sees them, at places where a match ends whatever surrounds it: right
before the last white space in front of a word. Its pattern engine cannot scan
very long runs of white space; such a run is one match and goes to the merging step
directly. Ids decode to raw bytes, so a sequence cut inside a character is decoded as well.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import word_tokenizer

#: The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's White_Space, which the pattern's \s stands for (Python's own \s has four characters more).
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters after which a text is cut at the next safe place, and from which on a run of white space is long.
PART = 1 << 16
RUN = 1 << 12
SAFE = re.compile(f"[{BLANK}][^{BLANK}]")
LONG_RUN = re.compile(f"[{BLANK}]{{{RUN},}}(?=[{BLANK}][^{BLANK}]|\\Z)")


def parts(text: str, size: int = PART):
    """Yields ``text`` in parts that are encoded apart: each one and whether it is a long run of white space.

    >>> list(parts("one two  three", size=4))
    [('one two ', False), (' three', False)]
    """
    done = 0
    for start, end in [*(m.span() for m in LONG_RUN.finditer(text)), (len(text), len(text))]:
        while start - done > size and (cut := SAFE.search(text, done + size, start)):
            yield text[done:cut.start()], False
            done = cut.start()
        if start > done:
            yield text[done:start], False
        if end > start:
            yield text[start:end], True
        done = end


def file_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (lines of a base64 token and its rank) and their ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class BytePairs:
    """A tiktoken encoding with the given ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import tiktoken

        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; special tokens' names are ordinary text."""
        if len(text) <= RUN:
            return np.array(self.library.encode_ordinary(text), "<u4").tobytes()
        return b"".join(np.array(self.library._encode_single_piece(part) if run else self.library.encode_ordinary(part), "<u4").tobytes()
                        for part, run in parts(text))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for; they need not be whole characters."""
        return self.library.decode_bytes(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The worker's encoding for a rank file, kept between tasks."""
    return BytePairs(file_ranks(path))


#: Characters that every version of Unicode puts into the same classes, so that all pattern engines split them alike.
SETTLED = re.compile("[%s]*" % "".join(f"{chr(a)}-{chr(b)}" for a, b in (
    (0, 0x24F), (0x400, 0x45F), (0x2010, 0x2027), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))))


def tokenizer_ranks(path: str) -> dict[bytes, int] | None:
    """The ranks in a byte-level file of the tokenizers library; None if it does anything beyond splitting and merging."""
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    model, split = made["model"], made["pre_tokenizer"] or {}
    if made["normalizer"] or model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        return None
    ids = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if ids != sorted(ids):  # merges by rank are then not merges by id
        return None
    # The file writes each byte as a visible character: itself, or the next one from 256 on.
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    signs = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    special = {t["content"] for t in made["added_tokens"]}
    return {bytes(map(signs.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}


class FileTokenizer:
    """Ids as the tokenizers library gives them for a byte-level file, computed by tiktoken where both must agree."""

    def __init__(self, path: str, ranks: dict[bytes, int]):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.library, self.fast = Tokenizer.from_file(path), BytePairs(ranks)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [self.fast.encode(t) if SETTLED.fullmatch(t) and not any(s in t for s in self.special)
                else np.array(self.library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


@lru_cache(maxsize=2)
def file_tokenizer(path: str):
    """The worker's quickest exact tokenizer for a file of the tokenizers library, kept between tasks."""
    ranks = tokenizer_ranks(path)
    return FileTokenizer(path, ranks) if ranks else word_tokenizer(path)


def encoded(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``ids``, those of the whole text as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids (an empty value). Repeated rows and NULL ids are
    encoded like others; other columns are ignored; an empty table gives an empty result.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([byte_pairs(ranks).encode(t or "") for t in texts], dtype=object)

    return docs.select(F.col(id_col), encode(F.col(text_col)).alias("ids"))


def decoded(rows: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``: the bytes that their ids stand for (NULL for NULL)."""
    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else byte_pairs(ranks).decode(i) for i in ids], dtype=object)

    return rows.withColumn("decoded", decode(F.col(ids_col)))


def round_trip(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, and the SHA-256 of its ids and of the bytes decoded from them."""
    return decoded(encoded(docs, ranks, id_col, text_col), ranks).select(
        id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
