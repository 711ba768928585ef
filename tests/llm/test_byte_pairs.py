"""Byte-pair ids equal the library's for the whole text, however long texts are cut, and decode to the same bytes."""

import hashlib
import random

import numpy as np
import pytest

from tidemark.llm import byte_pairs
from tidemark.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


def test_cut_texts_give_the_ids_of_whole_texts(ranks):
    own = byte_pairs.byte_pairs(ranks)
    random.seed(5)
    signs = ["a", "It's", " ", "  ", "\n", "\x85", "　", "\x1c", "12", "é", "世界", "!?", "'ll", "<|endoftext|>", "\t", "🙂"]
    for _ in range(300):
        text = "".join(random.choices(signs, k=60))
        found = list(byte_pairs.parts(text, size=5))
        assert "".join(p for p, _ in found) == text and not any(run for _, run in found)
        ids = [i for p, _ in found for i in own.library.encode_ordinary(p)]
        assert ids == own.library.encode_ordinary(text)


@pytest.mark.parametrize("end", ["", "x", " x"])
def test_long_runs_of_white_space(ranks, end):
    own = byte_pairs.byte_pairs(ranks)
    text = "one" + "\n " * 5000 + end
    assert np.frombuffer(own.encode(text), "<u4").tolist() == own.library.encode_ordinary(text)
    huge = "one" + " " * 1_000_000 + "two"
    assert own.decode(own.encode(huge)) == huge.encode()


def test_rows(spark, ranks):
    rows = [(None, "It's a test."), (2 ** 60 + 1, None), (3, ""), (3, ""), (4, "é" * 70_000 + " end" * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS ids", "2 AS decoded")
    own = byte_pairs.byte_pairs(ranks).library

    def expected(doc, text):
        ids, sha = own.encode_ordinary(text or ""), lambda data: hashlib.sha256(data).hexdigest()
        return doc, len(ids), sha(np.array(ids, "<u4").tobytes()), sha((text or "").encode())

    assert sorted(map(tuple, byte_pairs.round_trip(docs, ranks).collect()), key=repr) == sorted((expected(*r) for r in rows), key=repr)
    assert byte_pairs.round_trip(docs.limit(0), ranks).count() == 0


def test_tokenizer_files_give_the_tokenizers_ids(ranks):
    path = tokenizer_file("byte_bpe_50k.json")
    assert byte_pairs.tokenizer_ranks(path) == byte_pairs.file_ranks(ranks)
    assert byte_pairs.tokenizer_ranks(tokenizer_file("word_bpe_49k.json")) is None
    own = byte_pairs.file_tokenizer(path)
    random.seed(8)
    old = [chr(c) for c in range(0x250)] * 3 + list("'s'll  \n\n世界한国жы–’…") * 20
    texts = ["", "a <|endoftext|> b", "\ua7c0 \U0001f642 x", *("".join(random.choices(old, k=200)) for _ in range(400))]
    texts += [" ".join(random.choices(["It's", "the", "I'LL", "x1y2", "Straße", "\t", "..."], k=3000))]
    assert [np.frombuffer(i, "<u4").tolist() for i in own.encode(texts)] == [
        own.library.encode(t, add_special_tokens=False).ids for t in texts]
