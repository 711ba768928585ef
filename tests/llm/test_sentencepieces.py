import random
from collections import defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor

from tidemark.llm.sentencepieces import Pieces, boundary_states, decoded, encoded
from tidemark.llm.tokens import tokenizer_file

MODEL = "piece_bpe_32k.model"
#: Made-up fragments: words, runs of blanks, no blanks at all, characters outside the vocabulary.
PARTS = ["the ", "international", "ization", "  ", "        ", "\n", "é", "日本", "\U0001F600", "a", "b", "ab", "▁", "0", "123", ". ", "==", "=", "ing"]


def test_chunks_give_the_library_encoding():
    own, rng = Pieces(tokenizer_file(MODEL)), random.Random(1)
    for trial in range(150):
        raw = "".join(rng.choices(rng.sample(PARTS, rng.randint(1, 8)), k=rng.randint(1, 60)))
        text, size = own.library.normalize(raw), rng.choice([1, 5, 17, 40])
        ends = [(at, min(len(text), at + size)) for at in range(0, len(text), size)]
        states = boundary_states([own.transfer(text, a, b, not a) for a, b in ends])
        ids = [i for (a, b), s, t in zip(ends, states, states[1:]) for i in own.chunk_ids(text, a, b, s, t)]
        assert ids == own.library.encode(raw), (raw, size)


def test_documents(spark):
    path, rng = tokenizer_file(MODEL), random.Random(5)
    library = SentencePieceProcessor(model_file=path)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.choice([3, 50, 400])))) for i in range(40)]
    rows += [(100, None), (101, ""), (None, "a b"), (102, " "), (102, " "), (103, "x" * 3000), (104, " " * 2000)]
    docs = spark.createDataFrame([(*r, 1, "y") for r in rows], "doc_id long, text string, part int, ids string")
    got = defaultdict(list)
    for r in decoded(encoded(docs, path, chunk=200), path).collect():
        assert r.exact
        got[r.doc_id].append((r.part, np.frombuffer(r.ids, "<u4").tolist(), r.text))
    assert max(len(p) for p in got.values()) > 5
    for i, text in rows:
        parts = sorted(got[i])
        if i == 102:
            assert parts[0] == parts[1]
            parts = parts[:1]
        assert [x for _, ids, _ in parts for x in ids] == library.encode(text or "")
        assert "".join(t for _, _, t in parts) == (text or "").replace("▁", " ")
    assert encoded(docs.limit(0), path).collect() == []
