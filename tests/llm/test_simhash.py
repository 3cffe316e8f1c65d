"""SimHash near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tallywind.llm import bitslice, simhash


def plain_fingerprint(text, shingle):
    words = simple_words(text)
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simple_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w]


def plain_groups(prints, radius):
    """Smallest place reachable, by repeated passes over all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def rows_for_test():
    """Invented texts: copies, copies with one word changed, odd and empty ones."""
    rng = random.Random(5)
    words = ["oak", "Elm", "fir", "ÄSH", "yew", "bay", "fig", " box"]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one  two", "x" * 5000]
    for _ in range(12):
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.randrange(3, 400))]
        texts.append(" ".join(base))
        for _ in range(4):
            base = list(base)
            base[rng.randrange(len(base))] = "changed"
            texts += [" ".join(base), "\n".join(base)]
    return texts


def test_groups_equal_all_pairs(spark):
    texts = rows_for_test()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, 3, 2).collect()}
    prints = [plain_fingerprint(t, 3) for t in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(prints, 2)
    kept = simhash.without_near_duplicates(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(prints, 2)))


def test_repeated_rows_null_ids_and_no_rows(spark):
    same = "a text that occurs more than once here"
    docs = spark.createDataFrame([(None, same), (4, same), (4, same), (None, "alone"), (None, "alone")],
                                 "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs, 3, 2).collect()) == [
        (0, 0), (0, 0), (0, 4), (4, 4), (4, 4)]
    assert sorted((r.doc_id or 0, r.text) for r in simhash.without_near_duplicates(docs, 3, 2).collect()) == [
        (0, "alone"), (4, same)]
    assert simhash.without_near_duplicates(docs.limit(0), 3, 2).count() == 0


def test_spanning_links_over_several_blocks():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 16, 9000).astype(np.uint64) << np.uint64(40))
    rng.shuffle(values)
    root = list(range(len(values)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in bitslice.spanning_links(values, 2):
        root[top(a)] = top(b)
    place = {int(v): i for i, v in enumerate(values)}
    masks = [1 << a | 1 << b for a in range(40, 56) for b in range(a, 56)]
    assert all(top(i) == top(place[int(v) ^ m]) for i, v in enumerate(values[:500]) for m in masks if int(v) ^ m in place)
    assert len(bitslice.spanning_links(values[:1], 2)) == 0
    far = np.array([0, 7 << 40, 56 << 40], np.uint64)
    assert bitslice.spanning_links(far, 2) == []
    assert bitslice.spanning_links(far, 3) == [(1, 0), (2, 0)]


def test_components_of_a_long_chain(spark):
    from tallywind.llm.components import components

    chain = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 2), (1, 3)]
    random.Random(2).shuffle(chain)
    got = components(spark.createDataFrame(chain, "u long, v long")).collect()
    assert {(r.u, r.v) for r in got} == {(i, 100) for i in range(101, 161)} | {(2, 1), (3, 1)}
