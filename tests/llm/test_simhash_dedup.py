"""Fingerprints and groups against a plain comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from locusframe.llm.simhash_dedup import fingerprint, link_buckets, near_duplicates, one_per_group


def test_fingerprint_is_a_majority_vote():
    text = "The quick brown fox jumps over the lazy dog and the quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    votes = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    assert fingerprint(text.encode(), 4) == votes
    assert fingerprint(b"", 4) == 0 and fingerprint(b"Two words", 4) == xxhash.xxh64_intdigest("two words", 42)


@pytest.mark.parametrize("radius", [1, 3, 4, 7, 15])
def test_bit_sliced_links_equal_plain_ones(radius):
    chance = random.Random(radius)
    prints = [chance.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        near = chance.choice(prints)
        for _ in range(chance.randrange(1, 2 * radius + 2)):
            near ^= 1 << chance.randrange(64)
        prints.append(near)
    bucket = np.sort(np.array([chance.randrange(4) for _ in prints]))
    labels = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bucket[i] == bucket[j] and (prints[i] ^ prints[j]).bit_count() <= radius and labels[i] != labels[j]:
                old, new = sorted((labels[i], labels[j]), reverse=True)
                labels = [new if x == old else x for x in labels]
    rows, others = link_buckets(bucket, np.array(prints, np.uint64), radius)
    got = list(range(len(prints)))
    for row, other in zip(rows, others):
        got[row] = int(other)
    assert got == labels


def test_groups_with_odd_rows(spark):
    chance = random.Random(1)
    text = " ".join("".join(chance.choices("abcdef", k=5)) for _ in range(400))
    rows = [(9, text, 1), (4, text.upper() + " end", 2), (7, None, 3), (8, " \n", 4), (6, "alone here", 5), (None, text, 6), (4, text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    for tile in (2, 1000):  # a tiny tile makes every bucket span several
        got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs, tile=tile).collect())
        assert got == [(0, 4), (4, 4), (4, 4), (6, 6), (7, 7), (8, 7), (9, 4)]
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 6, 7]
    assert near_duplicates(docs.limit(0)).count() == 0
