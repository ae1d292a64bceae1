"""Operators that learn: held-out accuracy of toxicity, and text scores against plain counts."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from locusframe.llm.toxicity import learn_toxicity, posterior_labels, score_toxicity, signs


def test_toxic_words_are_learned(spark):
    chance = random.Random(2)
    word = lambda: "".join(chance.choices("abcdefgh", k=4))
    rows, labels = [], []
    for i in range(900):  # insults are made-up words
        toxic = i % 6 == 0
        words = [word() for _ in range(30)] + ([chance.choice(["zorkish", "zorked", "Blemph!"])] if toxic else [])
        rows.append((i, " ".join(chance.sample(words, len(words))), "x"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(None, None, "x"), (901, "", "x")], "doc_id long, text string, label string")
    known = spark.createDataFrame([x for x in labels if x[0] % 2 == 0] + [(3, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.row.doc_id: r.score for r in score_toxicity(docs, learn_toxicity(docs, known)).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels)
    assert scores[None] == scores[901] < 0.5
    nothing = learn_toxicity(docs, known.limit(0))
    assert all(r.score < 0.5 for r in score_toxicity(docs, nothing).collect())


def test_shouting_counts_every_letter():
    # Made-up text whose capitals come back at even distances.
    assert "#shouting" not in signs("Abb" * 500)
    assert "#shouting" in signs("aBB" * 500)
    assert "#shouting" in signs("éÀÉ" * 500)


def test_label_model_sees_through_wrong_labels():
    """Voters of known accuracy outvote labels that were flipped; copies of one voter count as one."""
    rng = np.random.default_rng(6)
    truth = rng.random(4000) < 0.3
    flipped = rng.random(4000) < 0.02
    rates = [(0.9, 0.02), (0.8, 0.05), (0.85, 0.03), (0.7, 0.02), (0.75, 0.04)]
    votes = np.stack([np.where(truth, rng.random(4000) < hit, rng.random(4000) < wrong) for hit, wrong in rates], axis=1)
    chance = posterior_labels(votes, np.where(flipped, ~truth, truth).astype(int))
    assert ((chance > 0.5) == truth)[flipped].mean() > 0.6 and ((chance > 0.5) == truth).mean() > 0.99
    noise = rng.random(4000) < 0.3
    copies = np.concatenate([votes, np.repeat(noise[:, None], 30, axis=1)], axis=1)
    again = posterior_labels(copies, np.where(flipped, ~truth, truth).astype(int))
    assert ((again > 0.5) == (chance > 0.5)).mean() > 0.99
