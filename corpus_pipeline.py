"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, personal
data is masked, sources are mixed to their weights, and the result is packed
into training sequences.  Each stage takes ``(spark, docs, data_dir)``, where
``docs`` is what the stage before kept, and reads every row of it.  The result
of a stage is written as Parquet before the next one starts, so a lost executor
repeats part of one stage and not the whole run.

A repeated row is judged like its first, until the near-duplicate stage leaves
one of each document.  Rows without text or source stay unless they repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusframe.llm.common import read_table, stored
from locusframe.llm.packing import pack_documents
from locusframe.llm.personal_data import find_personal_data
from locusframe.llm.simhash_dedup import one_per_group
from locusframe.llm.source_mixing import take_mix
from locusframe.llm.tokens import vocabulary_path
from locusframe.llm.toxicity import held_out, learn_toxicity, score_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the stored labels, does not reject."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score_toxicity(docs, learn_toxicity(docs, labels)).filter("score < 0.5").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return one_per_group(docs, shingle=4, radius=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    instead = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    columns = [instead.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    return find_personal_data(docs).select(*columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs, weights=(5, 2, 1), share=1.5, most=2)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"), size=4096)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
