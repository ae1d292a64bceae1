"""Number of tokens of each document, to plan budgets and find what is over a limit.

Texts go to the tokenizer in Arrow batches and only their lengths come back.
Batches hold about the same number of characters, and a long text is cut at
places where a new token starts anyway, so one large document neither stalls a
batch nor needs its memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusframe.llm.common import map_arrow, read_table
from locusframe.llm.tokens import counter, in_batches, vocabulary_path

#: Characters that are encoded at a time.
BATCH_CHARS = 4_000_000


def _counts(path: str, batch_chars: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(path).count
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = [n for part in in_batches(texts, batch_chars) for n in count([texts[i] for i in part])]
            sizes = [len(t.encode()) for t in texts]
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    return step


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int = 1024, doc_id: str = "doc_id", text: str = "text", batch_chars: int = BATCH_CHARS
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE file that every executor has.
    Special strings inside a text count as the tokenizer counts them by default,
    and nothing is added or cut off.  A null text is empty and has no tokens;
    null and repeated ids stay as they are.  Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    counts = map_arrow(rows, _counts(vocabulary, batch_chars), "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is over 1024 of them."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), limit=1024)
