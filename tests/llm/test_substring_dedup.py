"""Removal of repeated passages against a plain search over all runs of words."""

import random

import pytest

from locusframe.llm.substring_dedup import remove_repeats


def plain(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - length + 1):
            run = tuple(words[at : at + length])
            if run in seen:
                gone.update(range(at, at + length))
            seen.add(run)
        out[doc_id] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    return out


@pytest.mark.parametrize("length", [8, 11, 20])
def test_matches_plain_search(spark, length):
    chance = random.Random(length)
    common = [" ".join(chance.choices("abcdefgh", k=chance.randrange(5, 60))) for _ in range(6)]
    rows = [(i, "  ".join(chance.choices(common + ["ü x\ty", "q" * 300], k=chance.randrange(5)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "one"), (63, "la " * 2000)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=length).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == plain(rows, length)


def test_null_and_repeated_ids_and_other_columns(spark):
    text = " ".join(map(str, range(30)))
    rows = [(None, text, "a"), (5, text, "b"), (5, text, "b"), (7, text, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, key string"), length=20).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in got) == [(-1, 30), (5, 0), (5, 0), (7, 30)]


def test_empty_table_and_bad_length(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(empty, length=3)
