import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.packing import packed_documents, patterns
from tidemark.llm.tokens import tokenizer_file


def test_patterns_fill_sequences_within_the_demand():
    # Of sizes 1, 2 and 3 in sequences of 4: each 3 needs a 1, the 2s pair up.
    assert patterns([2179, 2829, 2644], 4)[1].sum() == 2179 + 1414
    rng = np.random.default_rng(4)
    for size in (16, 128):
        demand = np.sort(rng.integers(0, 30_000, size - 1))[::-1]  # small items abound: all can be packed
        found, times = patterns(demand, size)
        assert (found @ np.arange(1, size) == size).all()
        assert (found.T @ times <= demand).all()
        assert times.sum() >= demand @ np.arange(1, size) / size - size  # rounding loses less than one use a pattern
    assert patterns(np.zeros(127, int), 128)[1].sum() == 0


def check(spark, rows, length):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, row int, n int, start int")
    got = packed_documents(docs, path, length=length).collect()
    want = sorted(np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for _, t in rows)
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length > 0 and zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, r.length, r.doc_tokens, bytes(r.ids)))
    for pieces in sequences.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length
    assert sum(sum(n for _, n in p) < length for p in sequences.values()) <= 1
    assert sum(r.length for r in got) == sum(len(w) for w in want) // 4
    unique = {i for i, _ in rows if sum(j == i for j, _ in rows) == 1}
    for i, text in rows:
        if i in unique:
            ids = b"".join(p[3] for p in sorted(texts[i]))
            assert ids in want and len(ids) == 4 * texts[i][0][2]


def test_every_token_is_in_one_piece(spark):
    rng = np.random.default_rng(9)
    rows = [(i, "word, other Words " * int(rng.exponential(30))) for i in range(700)]
    rows += [(None, "a b"), (None, None), (1, "again"), (1, "again"), (9000, ""), (9001, "x y " * 30_000)]
    check(spark, rows, 256)
    check(spark, rows[:3], 2048)


def test_ids_of_more_than_two_bytes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=70_000).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4")[-1] for r in got] == [70_000, 70_000]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packed_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect() == []
