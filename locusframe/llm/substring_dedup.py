"""Removal of passages that repeat anywhere in a corpus, by anchors and hashes of runs.

A passage repeats when ``length`` consecutive words also start earlier: in a
document with a smaller id, or earlier in the same document.  Comparing every
run of words with every other costs too much, so the search has two steps.

Seed: each run of ``length`` words contains one *anchor*, the short run of
``ANCHOR_WORDS`` words with the least hash in it (winnowing).  Equal runs have
equal anchors, so only runs whose anchor occurs in two documents or more can
repeat across documents.  Most text leaves the search here.

Match: every run of ``length`` words that holds a shared anchor is matched by the
hash of all its words; documents are not joined with one another.  Runs that match and overlap
add up to maximal repeats, and each word covered by one goes.  The earliest
document of a run is a minimum that Spark combines before the shuffle, so a
passage with a million copies costs a million rows and not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusframe.llm.common import binary_values, map_arrow, mix64, read_table

#: Words in an anchor: long enough to be rare, short enough for few anchors a text.
ANCHOR_WORDS = 8
#: Stands for a null id in comparisons: after every other id.
LAST_ID = 2**63 - 1

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix64(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _place_factors(size: int) -> np.ndarray:
    return mix64(np.arange(1000, 1000 + size, dtype=np.uint64) * _BASE) | np.uint64(1)


_PLACES = _place_factors(256)


def word_hashes(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The words of a text and a 64-bit hash of each."""
    words = text.split()
    if not words:
        return words, np.zeros(0, np.uint64)
    joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(joined == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - starts + 1
    place = np.arange(len(joined), dtype=np.int64) - np.repeat(starts, sizes)
    factors = _PLACES if sizes.max() <= len(_PLACES) else _place_factors(int(sizes.max()))
    # Each byte counts by its value and its place in the word.
    return words, mix64(np.add.reduceat(_BYTES[joined] * factors[place], starts) + sizes.astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, built by doubling."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    count = len(words) - length + 1
    out, done, part, size = np.zeros(count, np.uint64), 0, words, 1
    factor = _BASE | np.uint64(1)
    while done < length:
        if length & size:
            out = out * factor + part[done : done + count]
            done += size
        if done < length:
            part = mix64(part[: len(part) - size] * factor + part[size:])
            size *= 2
    return mix64(out)


def anchors_of(words: np.ndarray, length: int, anchor_words: int) -> np.ndarray:
    """For each run of ``length`` words, the least hash of a short run inside it."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    short = run_hashes(words, anchor_words)
    left, span, least = length - anchor_words + 1, 1, short
    while 2 * span <= left:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    count = len(words) - length + 1
    return np.minimum(least[:count], least[left - span : left - span + count])


def _anchors(length: int, anchor_words: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors_of(word_hashes(t)[1], length, anchor_words)) for t in binary_values(batch.column(1))]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(a) for a in found])))
            yield pa.record_batch([ids, pa.array(np.concatenate(found).view(np.int64))], ["key", "anchor"])

    return step


def _among(values: np.ndarray, known: pa.Scalar) -> np.ndarray:
    """Which values the list has; a null list has none."""
    if not known.is_valid or not len(known.values):
        return np.zeros(len(values), bool)
    have = np.sort(known.values.to_numpy().view(np.uint64))
    return have[np.minimum(np.searchsorted(have, values), len(have) - 1)] == values


def _first_runs(text: bytes, own_anchors: pa.Scalar, length: int, anchor_words: int):
    """Words; run hashes; whether each run is its document's first; whether others may have it."""
    words, hashes = word_hashes(text)
    runs = run_hashes(hashes, length)
    first = np.zeros(len(runs), bool)
    first[np.unique(runs, return_index=True)[1]] = True
    shared = first & ~_among(anchors_of(hashes, length, anchor_words), own_anchors)
    return words, runs, first, shared


def _shared_runs(length: int, anchor_words: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, own in zip(binary_values(batch.column("text")), batch.column("own")):
                _, runs, _, shared = _first_runs(text, own, length, anchor_words)
                found.append(runs[shared])
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(a) for a in found])))
            yield pa.record_batch([ids, pa.array(np.concatenate(found).view(np.int64))], ["key", "run"])

    return step


def _without_repeats(length: int, anchor_words: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, gone = [], [], []
            for text, own, first_here in zip(
                binary_values(batch.column("text")), batch.column("own"), batch.column("first")
            ):
                words, runs, first, shared = _first_runs(text, own, length, anchor_words)
                again = ~first
                again[shared] = ~_among(runs[shared], first_here)
                edges = np.zeros(len(words) + 1, np.int64)
                starts = np.flatnonzero(again)
                edges[starts] += 1
                edges[starts + length] -= 1
                keep = np.cumsum(edges[:-1]) == 0
                texts.append(b" ".join([words[i] for i in np.flatnonzero(keep)]) if len(starts) else b" ".join(words))
                sizes.append(len(words))
                gone.append(int(len(words) - keep.sum()))
            kept = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.record_batch(
                [batch.column("doc_id"), kept, pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    return step


def remove_repeats(
    docs: DataFrame, length: int = 20, doc_id: str = "doc_id", text: str = "text", anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: each text without its repeated passages.

    ``text`` is the words that stay, joined by one space.  Every row of ``docs``
    gives one row; its other columns are not read.  A null text has no words and
    a text shorter than ``length`` keeps all of them.  A null id comes after
    every other id.  Rows that share an id do not repeat one another: what they
    have in common stays in all of them, unless a smaller id has it too.
    """
    if length < anchor_words:
        raise ValueError("length must be at least anchor_words")
    docs = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("key"),
        F.col(text).cast("string").alias("text"),
        F.col(doc_id).cast("long").alias("doc_id"),
    )
    # An anchor that one document has alone rules out its runs; it goes back to that document only.
    own = (
        map_arrow(docs.select("key", "text"), _anchors(length, anchor_words), "key long, anchor long")
        .groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"))
        .filter("n = 1")
        .groupBy("key")
        .agg(F.collect_list("anchor").alias("own"))
    )
    # Both joins below read the same shuffled texts: Spark writes that exchange once.
    seeded = docs.join(own, "key", "left")
    first = (
        map_arrow(seeded, _shared_runs(length, anchor_words), "key long, run long")
        .groupBy("run")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .agg(F.collect_list("run").alias("first"))
    )
    return map_arrow(
        seeded.join(first, "key", "left"),
        _without_repeats(length, anchor_words),
        "doc_id long, text string, n_words long, n_removed long",
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words that occur earlier are cut."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
