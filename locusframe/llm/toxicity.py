"""Toxicity of documents from weak supervision.

Signs of toxic text are words and word beginnings.  Those that labelled toxic
documents share, and clean ones lack, become *voters*, beside patterns such as
shouting.  The choice is greedy: a toxic document counts less with each sign
that explains it, so the ordinary words of a few toxic texts stay out.

A generative label model then estimates how often each voter speaks up in toxic
and in clean documents and how voters move together; correlated voters share
their weight.  The given label is one more vote, good but not infallible.  The
posterior labels train a linear classifier over the signs of the voters, which
scores each document from its text alone.

Learning uses a bounded sample of labelled documents, ``SAMPLE``; scoring reads
every whole text in one pass without a shuffle.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusframe.llm.common import fold_of, map_arrow, read_table

#: Labelled documents to learn from at most, drawn by a hash of their ids.
SAMPLE = 20_000
#: Log-likelihood ratio from which a sign is no chance find, for a candidate and for a voter.
CHANCE, SURE = 10.0, 16.0
#: What a toxic document still counts after each voter that explains it.
EXPLAINED = 0.3
#: How often a given label is right.
LABEL_ACCURACY = 0.98
#: Lengths of word beginnings.
BEGINNINGS = (4, 5, 6)
PATTERNS = ("#shouting", "#exclaiming", "#symbols")
_STRIP = string.punctuation + "¡¿«»„“”‘’…"
_ASCII = bytes(range(128))
_NO_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)


def _words(text: str) -> set[str]:
    return {w.strip(_STRIP) for w in set(text.lower().split())}


def _signs_of(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def _capitals(text: str) -> int:
    """Number of capital letters, of which those outside ASCII are looked at one by one."""
    data = text.encode()
    return len(data.translate(None, _NO_CAPITALS)) + sum(map(str.isupper, data.translate(None, _ASCII).decode()))


def _patterns(text: str) -> list[str]:
    size = max(1, len(text))
    found = (
        2 * _capitals(text) > size,
        text.count("!") * 40 > size,
        sum(map(text.count, "#$%&*@")) * 40 > size,
    )
    return [name for name, here in zip(PATTERNS, found) if here]


def signs(text: str) -> set[str]:
    """All signs that a text shows: words, word beginnings and patterns."""
    return {s for w in _words(text) if w for s in _signs_of(w)}.union(_patterns(text))


class Lookup:
    """Finds the given signs in texts, looking closely only at words that may carry one."""

    def __init__(self, wanted: list[str]):
        self.places = {s: i for i, s in enumerate(wanted)}
        least = min(BEGINNINGS)
        self.starts = {s.rstrip("*")[:least] for s in wanted}
        self.least = least

    def find(self, text: str) -> list[int]:
        words = [w for w in _words(text) if w[: self.least] in self.starts]
        shown = {s for w in words for s in _signs_of(w)}.union(_patterns(text))
        return sorted(self.places[s] for s in shown if s in self.places)


def _sign_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            (toxic if label else clean).update(signs(text or ""))
        names = list(toxic | clean)
        columns = [pa.array(names, pa.string()), *(pa.array([c[s] for s in names], pa.int64()) for c in (toxic, clean))]
        yield pa.record_batch(columns, ["sign", "toxic", "clean"])


def _sample_signs(candidates: list[str]):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Lookup(candidates).find
        for batch in batches:
            found = [find(t or "") for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["signs", "label"])

    return step


def surprise(toxic: np.ndarray, clean: np.ndarray, all_toxic: float, all_clean: float) -> np.ndarray:
    """Log-likelihood ratio of a sign's toxic share against the share of all; 0 if it is lower."""
    share = all_toxic / max(1.0, all_toxic + all_clean)
    seen = np.maximum(toxic + clean, 1e-9)
    part = lambda n, p: np.where(n > 0, n * np.log(np.maximum(n, 1e-9) / seen / max(p, 1e-9)), 0)
    return np.where(toxic > share * seen, 2 * (part(toxic, share) + part(clean, 1 - share)), 0)


def choose_voters(shown: np.ndarray, label: np.ndarray) -> list[int]:
    """Signs (columns) that explain the toxic rows, the most telling first."""
    toxic_rows = shown[label == 1]
    counts = np.ones(len(toxic_rows))
    toxic, clean = toxic_rows.sum(axis=0).astype(float), shown[label == 0].sum(axis=0).astype(float)
    all_toxic, all_clean = float(len(toxic_rows)), float(len(label) - len(toxic_rows))
    mostly_toxic = toxic > clean
    chosen: list[int] = []
    while len(toxic):
        worth = np.where(mostly_toxic, surprise(toxic, clean, all_toxic, all_clean), 0)
        worth[chosen] = 0
        best = int(worth.argmax())
        if worth[best] < SURE:
            break
        chosen.append(best)
        rows = np.flatnonzero(toxic_rows[:, best])
        toxic -= (1 - EXPLAINED) * (counts[rows] @ toxic_rows[rows])
        counts[rows] *= EXPLAINED
    return chosen


def posterior_labels(votes: np.ndarray, label: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Chance that each row is toxic, by a label model fitted with expectation maximisation.

    ``votes`` says which voters spoke up for which row, ``label`` is the given
    label.  Voters that agree beyond what the labels explain are correlated, and
    each counts by one over the number that it moves with.
    """
    votes = votes.astype(np.float64)
    given = np.where(label == 1, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    chance = np.where(label == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    for _ in range(rounds):
        weight = np.stack([chance, 1 - chance])
        total = weight.sum(axis=1, keepdims=True)
        rate = (weight @ votes + [[0.1], [0.01]]) / (total + 1)  # how often each voter speaks up, by label
        rest = votes - chance[:, None] * rate[0] - (1 - chance)[:, None] * rate[1]
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        share = 1 / np.maximum(1, np.where(together > 0.2, together, 0).sum(axis=0))
        says = share * np.log(rate[0] / rate[1])
        silent = share * np.log((1 - rate[0]) / (1 - rate[1]))
        odds = given + np.log((total[0] + 1) / (total[1] + 1))
        odds = (odds + votes @ says + (1 - votes) @ silent).ravel()
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit_linear(shown: np.ndarray, target: np.ndarray, penalty: float = 0.3, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels."""
    x = shown.astype(np.float32)
    weights, bias = np.zeros(x.shape[1], np.float32), float(np.log((target.sum() + 0.5) / ((1 - target).sum() + 0.5)))
    scale = 1 / (0.25 * x.sum(axis=0) * np.sqrt(max(1.0, x.sum(axis=1).mean())) + penalty)
    ahead, old = weights.copy(), weights
    for step in range(rounds):
        error = 1 / (1 + np.exp(-(x @ ahead + bias))) - target
        weights = ahead - scale * (error @ x + penalty * ahead)
        bias -= float(error.mean())
        ahead = weights + step / (step + 3) * (weights - old)
        old = weights
    return weights, bias


@dataclass
class Classifier:
    """A linear score over the signs of a text."""

    signs: list[str]
    weights: np.ndarray
    bias: float

    def scorer(self):
        find = Lookup(self.signs).find
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[find(text)].sum(), -30, 30))))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE
) -> Classifier:
    """Fit the classifier on at most ``sample`` of the labelled documents.

    How many signs are looked at and how many vote follows from the evidence in
    that sample, by ``CHANCE`` and ``SURE``.

    Equal texts count once, as toxic if any of their labels says so.  Rows without
    label, id or text teach nothing.  Without a toxic document, or
    without any, the classifier finds every text clean.
    """
    known = labels.select(F.col(doc_id).cast("long").alias("_id"), F.col(label).cast("int").alias("label")).dropna().distinct()
    known = known.orderBy(F.xxhash64("_id"), "label").limit(sample)
    texts = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).cast("string").alias("text"))
    texts = texts.filter("text is not null").join(F.broadcast(known), "_id").groupBy("text").agg(F.max("label").alias("label"))

    sizes = {bool(r["label"]): r["count"] for r in texts.groupBy((F.col("label") == 1).alias("label")).count().collect()}
    all_toxic, all_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not all_toxic:
        return Classifier([], np.zeros(0, np.float32), -5.0)
    counts = map_arrow(texts, _sign_counts, "sign string, toxic long, clean long")
    counts = counts.groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Only signs over the usual share of toxic documents can tell anything.
    telling = counts.filter((F.col("toxic") >= 3) & (F.col("toxic") * all_clean > 2 * F.col("clean") * all_toxic))
    share = all_toxic / (all_toxic + all_clean)
    seen = F.col("toxic") + F.col("clean")
    worth = F.col("toxic") * F.log(F.col("toxic") / seen / share)
    worth += F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / seen / max(1e-9, 1 - share))).otherwise(0.0)
    telling = telling.withColumn("worth", 2 * worth).filter(F.col("worth") >= CHANCE)
    candidates = [r["sign"] for r in telling.orderBy(F.desc("worth"), "sign").collect()]
    candidates += [p for p in PATTERNS if p not in candidates]

    table = map_arrow(texts, _sample_signs(candidates), "signs array<int>, label int").toArrow()
    found, label_ = table.column("signs").combine_chunks(), table.column("label").to_numpy()
    shown = np.zeros((len(label_), len(candidates)), bool)
    shown[np.repeat(np.arange(len(label_)), found.value_lengths().to_numpy()), found.flatten().to_numpy()] = True
    voters = choose_voters(shown, label_)
    voters += [at for at, sign in enumerate(candidates) if sign in PATTERNS and at not in voters]
    shown = shown[:, voters]
    weights, bias = fit_linear(shown, posterior_labels(shown, label_))
    return Classifier([candidates[i] for i in voters], weights, bias)


def _scores(classifier: Classifier):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = classifier.scorer()
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([score(t or "") for t in batch.column(1).to_pylist()], pa.float64())], ["row", "score"])

    return step


def score_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """``(row, score)``: each row of ``docs`` as it was, and how likely its text is toxic.

    A null text counts as empty, and an empty text has the score of a text without
    any sign.  Nothing but the text has a part in the score.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    return map_arrow(rows, _scores(classifier), rows.select("row").schema.add("score", "double"))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring: one in five."""
    return fold_of(doc_id) == 0


def learn_from_tables(spark: SparkSession, data_dir: str) -> Classifier:
    """The classifier of the stored documents, from labels that are not held out."""
    labels = read_table(spark, data_dir, "labels")
    return learn_toxicity(read_table(spark, data_dir, "documents"), labels.filter(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = score_toxicity(docs, learn_from_tables(spark, data_dir)).select("row.doc_id", "score")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
