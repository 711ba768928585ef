import random

import xxhash

from tidemark.llm.simhash import near_duplicates


def brute(rows, words, radius):
    """Fingerprint and component of each (id, text), by comparing all pairs."""
    prints = []
    for _, text in rows:
        raw = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for space in "\t\n\v\f\r":
            raw = raw.replace(space, " ")
        parts = [w for w in raw.split(" ") if w]
        shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    least = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= radius and least[b] < least[a]:
                    least[a], changed = least[b], True
    return sorted((i, f"{p:016x}", c) for (i, _), p, c in zip(rows, prints, least))


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "İx", "a b", "\x1c"]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 4, 5, 40, 300]))
        rows.append((i * 3, rng.choice([" ", "\n", "\t "]).join(words)))
        for copy in range(rng.choice([0, 0, 1, 4])):
            changed = list(words)
            changed[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
            rows.append((i * 3 + 1000 * (copy + 1), " ".join(changed)))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (2, rows[0][1]), (2, rows[0][1]), (7000, "x " * 200_000)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, print int, component int")
    for radius in (0, 4, 12):
        got = near_duplicates(docs, radius=radius).collect()
        assert sorted(map(tuple, got)) == brute(rows, 4, radius)


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "other words here")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(None, 4), (4, 4), (None, None)}
