import io
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import token_files
from tidemark.llm.tokens import WordTokenizer, tokenizer_file

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("name", FILES)
def test_ids_and_counts_equal_the_library(name):
    # Made-up strings of characters on which splitting could go wrong.
    parts = [*" \t\n\r\x1c\x85\xa0ab.,'sé́1२ßẞİΣς<|!_-​　日e", "  ", "<|endoftext|>", "<|startoftext|>", " the", "'ll", "x" * 150]
    rng, words, library = random.Random(2), WordTokenizer(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(4000)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time every word is known
        assert [np.frombuffer(x, "<u4").tolist() for x in words.encode(texts)] == want
        assert words.count(texts) == [len(x) for x in want]


class Sized(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_file_round_trip(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 8)
    rng = np.random.default_rng(0)
    docs = [(int(i) if i % 5 else None, rng.integers(0, 2 ** 32, n, dtype="<u4").tobytes())
            for i, n in enumerate([0, 3, 8, 0, 0, 40, 1, 7, 9, 0])]
    for some in (docs, docs[:1], [], docs[:3]):
        out = Sized()
        writer = token_files.TokenFileWriter(out)
        for doc in some:
            writer.add(*doc)
        writer.finish()
        got, ids = [], b""
        for doc, part, ends in token_files.read_token_file(out):
            ids += part
            if ends:
                got.append((doc, ids))
                ids = b""
        assert got == some


def test_documents_read_back(spark):
    path = tokenizer_file(FILES[0])
    rows = [(i * 7 % 101, f"Word{i}, " * (i % 13) + "é") for i in range(101)] + [(None, "a"), (3, None), (3, ""), (3, "b"), (200, "long " * 90_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, shard int, path string")
    got = token_files.token_file_contents(docs, path, shard_bytes=600).collect()
    library = Tokenizer.from_file(path)
    ids = lambda text: np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
    want = sorted((r[0] if r[0] is not None else -1, len(ids(r[1])), zlib.crc32(ids(r[1]).tobytes())) for r in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.ids_crc32) for r in got) == want
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    order = [r.doc_id if r.doc_id is not None else -1 for r in sorted(got, key=lambda r: r.start)]
    assert order == sorted(order)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.token_file_contents(docs, tokenizer_file(FILES[0])).collect() == []


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("a.json") == os.path.join(os.environ["TOKENIZER_DIR"], "a.json")
