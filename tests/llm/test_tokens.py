"""Ids and counts put together from words equal those of the tokenizers library for the whole text."""

import random
from itertools import cycle

import numpy as np
import pytest

from tidemark.llm.tokens import WordTokenizer, cut, tokenizer_file

# Made up for the test: runs of white space of all kinds, marks beside letters, special tokens, control characters.
TEXTS = ["", " ", "a", "a   b", "  x  ,y\n\n z", "é.é,a", "don't. 3.5%!!", "<|endoftext|> a.<|endoftext|>", "\x01\x02 a", "a\x1c b\x85c",
         "x　. y ", " a", "a   b\v c", "word, " * 5000, "x" * 300 + ". " + "x" * 300,
         "".join(chr(c) for c in range(1, 0x3000)) + "\x010\x02 a"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_whole_texts(name):
    words = WordTokenizer(tokenizer_file(name))
    want = [words.library.encode(t, add_special_tokens=False).ids for t in TEXTS]
    for _ in range(2):  # the second time all but the longest words are known
        assert [np.frombuffer(i, "<u4").tolist() for i in words.encode(TEXTS)] == want
        assert words.count(TEXTS) == list(map(len, want))


def test_words_of_letters():
    words = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    letters = [chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and c not in (0xAA, 0xB5, 0xBA)]
    rng = random.Random(5)
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(20_000)] + letters
    texts += [t.removesuffix("</w>") for t in words.library.get_vocab() if t.isascii()]  # every token as a word of its own
    texts = [space + t for t, space in zip(texts, cycle(["", " ", "\n", "\r\n\t "]))]
    assert words.letters.usable and not WordTokenizer(tokenizer_file("byte_bpe_50k.json")).letters.usable
    want = [e.ids for e in words.library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in words.encode(texts)] == want
    assert words.count(texts) == list(map(len, want))


def test_no_texts():
    assert cut([])[1:] == ([], [0])
