"""Exact tokenizer output for whole texts, computed once per distinct word.

A byte-pair tokenizer never merges across the start of a run of white space, nor
from a letter or digit into punctuation, so a text is cut there into words (with
the white space before them) and the ids of the text are those of its words, one
after another. Each worker keeps the ids of
the words it has met; the tokenizers library encodes only new ones.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain, count

#: White space as Unicode's White_Space property has it, and where a word ends before a punctuation mark.
SPACE = r"([\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+)"
MARK = "([A-Za-z0-9À-ÖØ-öø-ÿ])([.,;:!?$%&*#])"
#: Characters that may stand for a cut: the first that no text holds is taken.
CUTS = [*map(chr, range(1, 9))]
#: The steps before merging of files that lower-case texts and take words without the white space around them.
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
BARE_WORDS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
#: Words on which these steps do no more than lower-case and strip, and how many are encoded as one text.
LETTERS = re.compile("[ \t\r\n]*[A-Za-zÀ-ÖØ-öø-ÿ]+")
WORDS_TOGETHER = 128
#: Words a worker keeps in each of two generations (about 200 bytes a word), and the longest word kept.
KEEP_WORDS = 600_000
KEEP_CHARS = 100


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name``; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut(texts: list[str]):
    """The words of ``texts``, each with the white space before it: their numbers in order, the
    different words, and where in that order each text ends (after a first 0).

    >>> numbers, words, ends = cut(["a, b", "a"])
    >>> [words[i] for i in numbers], ends.tolist()
    (['a', ',', ' b', 'a'], [0, 3, 4])
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    # Texts that hold all of them get a number between two of these: none can start inside another.
    sign = next(c for c in chain(CUTS, (f"{CUTS[0]}{n}{CUTS[1]}" for n in count())) if not any(c in t for t in texts))
    marked = pc.replace_substring_regex(pa.array(texts, pa.large_string()), MARK, f"\\1{sign}\\2")
    parts = pc.split_pattern(pc.replace_substring_regex(marked, SPACE, f"{sign}\\1"), sign)
    words = parts.flatten().dictionary_encode()
    ends = np.cumsum([0, *pc.list_value_length(parts).to_numpy(zero_copy_only=False)], dtype=int)
    return words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False).tolist(), ends


class Known(dict):
    """What is known of words, in two generations: the older one goes when the newer one is full."""

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def unknown(self, words: set[str]) -> set[str]:
        """Those of ``words`` to be looked up; afterwards all the others are in the newer generation."""
        new = {w for w in words if w not in self}  # looks at these words only, not at all known ones
        if len(self) + len(new) > KEEP_WORDS:
            self.older = dict(self)
            self.clear()
            new = words
        again = {w for w in new if w in self.older}
        self.update((w, self.older[w]) for w in again)
        return new - again

    def forget_long(self, words: list[str]) -> None:
        for w in words:
            if len(w) > KEEP_CHARS:
                del self[w]


class LetterWords:
    """Ids of words that match ``LETTERS``, for files with the steps above: they are done here, and the library only merges.

    ``usable`` tells whether ``library`` is such a file.
    """

    def __init__(self, library):
        import numpy as np
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        made = json.loads(library.to_str())
        suffix = made["model"].get("end_of_word_suffix")
        self.usable = bool(suffix) and (made["normalizer"], made["pre_tokenizer"]) == (LOWER_CASE, BARE_WORDS)
        if self.usable:
            self.library = Tokenizer(library.model)
            self.library.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            self.last = np.zeros(library.get_vocab_size(), bool)  # whether an id ends a word
            self.last[[i for token, i in made["model"]["vocab"].items() if token.endswith(suffix)]] = True

    def encode(self, words: list[str]):
        """The ids of all ``words``, and where those of each one end."""
        import numpy as np

        texts = [" ".join(words[i:i + WORDS_TOGETHER]).lower() for i in range(0, len(words), WORDS_TOGETHER)]
        ids = np.array([i for e in self.library.encode_batch_fast(texts, add_special_tokens=False) for i in e.ids], "<u4")
        return ids, np.flatnonzero(self.last[ids]) + 1


class WordTokenizer:
    """Ids and piece counts of texts by one tokenizers file, with a bounded store of known words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.letters = LetterWords(self.library)
        self.ids = Known()
        self.counts = Known()

    def _encode(self, words: set[str]):
        """``words`` in some order, the ids of all of them, and where those of each word start and end."""
        import numpy as np

        letters = [w for w in words if LETTERS.fullmatch(w)] if self.letters.usable else []
        if not letters:
            return self._encode_any(words)
        ids, ends = self.letters.encode(letters)
        others, more, at = self._encode_any(words.difference(letters))
        return letters + others, np.concatenate([ids, more]), np.concatenate([[0], ends, len(ids) + at[1:]])

    def _encode_any(self, words: set[str]):
        """The same for words of any characters, through all steps of the file."""
        import numpy as np

        special = [w for w in words if any(x in w for x in self.special)]
        plain = list(words.difference(special)) if self.special else []
        # One call for all words: a special token between them keeps them apart, and is then taken out.
        ids, ends = np.zeros(0, "<u4"), np.zeros(0, int)
        if plain:
            mark = self.special[0]
            joined = self.library.encode_batch_fast([mark.join(plain) + mark], add_special_tokens=False)[0]
            ids = np.array(joined.ids, "<u4")
            between = ids == self.library.token_to_id(mark)
            ends = np.flatnonzero(between) - np.arange(len(plain))
            ids = ids[~between]
        rest = special if self.special else list(words)
        singly = self.library.encode_batch_fast(rest, add_special_tokens=False)
        more = np.array([i for e in singly for i in e.ids], "<u4")
        return plain + rest, np.concatenate([ids, more]), np.concatenate([[0], ends, len(ids) + np.cumsum([len(e) for e in singly], dtype=int)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        import numpy as np
        import pyarrow as pa

        numbers, words, ends = cut(texts)
        new, ids, at = self._encode(self.ids.unknown(set(words)))
        data, at = ids.tobytes(), (4 * at).tolist()
        self.ids.update((w, data[a:b]) for w, a, b in zip(new, at, at[1:]))
        joined = pa.array(map(self.ids.__getitem__, words), pa.large_binary()).take(pa.array(numbers))
        self.ids.forget_long(new)
        _, starts, data = joined.buffers()
        at = np.frombuffer(starts, "<i8", len(numbers) + 1)[ends].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(at, at[1:])]

    def count(self, texts: list[str]) -> list[int]:
        """The number of ids of each text: pieces per distinct word, times the word's frequency."""
        import numpy as np

        numbers, words, ends = cut(texts)
        new, _, at = self._encode(self.counts.unknown(set(words)))
        self.counts.update(zip(new, (at[1:] - at[:-1]).tolist()))
        pieces = np.fromiter(map(self.counts.__getitem__, words), int, len(words))
        self.counts.forget_long(new)
        frequencies = (np.unique(numbers[a:b], return_counts=True) for a, b in zip(ends, ends[1:]))
        return [int(pieces[word] @ times) for word, times in frequencies]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``, kept between tasks."""
    return WordTokenizer(path)
