"""Packing documents into training sequences of one length and similar cost.

Attention makes a document of ``n`` tokens cost ``n + QUADRATIC * n**2``, so
sequences of equal length can differ much in time, and the slowest one holds up
a training step.  Documents are taken by falling cost, and each goes to the
sequence with the lowest cost so far among those with room for it.  What fits
nowhere whole is cut to fill the room that is left.

A task packs the documents it reads, a block of sequences at a time, and hands
what does not fill a sequence on to its next block.  Only a task's last tokens
remain; they are cut into sequences whose lengths are powers of two, which need
no padding.  Nothing is shuffled, and a document of any length is only pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusframe.llm.common import map_arrow, read_table
from locusframe.llm.tokens import encoder, in_batches, vocabulary_path

#: Cost of a pair of tokens beside that of one token.
QUADRATIC = 1 / 4096
#: Full sequences that are packed together.
BLOCK = 256
#: Characters that are encoded at a time.
BATCH_CHARS = 2_000_000

Piece = tuple[int, int, int]  # document, start, length


def cost(length, quadratic: float = QUADRATIC):
    return length + quadratic * length * length


def balanced(pieces: list[Piece], count: int, size: int, quadratic: float = QUADRATIC) -> list[list[Piece]]:
    """Fill ``count`` sequences of ``size`` tokens with pieces that have exactly as many tokens."""
    whole = []
    for doc, start, length in pieces:  # a document longer than a sequence fills some of its own
        while length > size:
            whole.append((doc, start, size))
            start, length = start + size, length - size
        whole.append((doc, start, length))
    whole.sort(key=lambda p: (-p[2], p[0], p[1]))
    room, load = np.full(count, size), np.zeros(count)
    out: list[list[Piece]] = [[] for _ in range(count)]

    def put(at: int, piece: Piece) -> None:
        out[at].append(piece)
        room[at] -= piece[2]
        load[at] += cost(piece[2], quadratic)

    later = []
    for piece in whole:
        able = np.where(room >= piece[2], load, np.inf)
        at = int(able.argmin())
        if able[at] < np.inf:
            put(at, piece)
        else:
            later.append(piece)
    for doc, start, length in later:
        while length:
            at = int(np.where(room > 0, load, np.inf).argmin())
            part = min(length, int(room[at]))
            put(at, (doc, start, part))
            start, length = start + part, length - part
    return out


def _packed(path: str, end_id: int, size: int, block: int, quadratic: float):
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        docs: dict[int, tuple[int | None, bytes]] = {}
        waiting: list[Piece] = []
        tokens, seen, sequence = 0, 0, TaskContext.get().partitionId() << 32

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in names]
            for pieces in sequences:
                offset = 0
                for doc, start, length in pieces:
                    name, ids = docs[doc]
                    row = (name, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += length
                sequence += 1
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        def take(count: int) -> list[Piece]:
            """The first ``count`` waiting tokens; the last piece is cut there."""
            nonlocal waiting, tokens
            taken, left = [], count
            for at, (doc, start, length) in enumerate(waiting):
                part = min(left, length)
                taken.append((doc, start, part))
                left -= part
                if not left:
                    rest = [(doc, start + part, length - part)] if part < length else []
                    waiting = rest + waiting[at + 1 :]
                    break
            tokens -= count
            return taken

        for batch in batches:
            names_, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for part in in_batches(texts, BATCH_CHARS):
                for i, ids in zip(part, encode([texts[i] for i in part])):
                    docs[seen] = (names_[i], ids + end)
                    waiting.append((seen, 0, len(ids) // 4 + 1))
                    tokens += len(ids) // 4 + 1
                    seen += 1
                    while tokens >= block * size:
                        yield rows(balanced(take(block * size), block, size, quadratic))
                        docs = {doc: docs[doc] for doc, _, _ in waiting}
        if tokens >= size:
            count = tokens // size
            yield rows(balanced(take(count * size), count, size, quadratic))
        while tokens:  # powers of two from the largest down
            yield rows([take(1 << (tokens.bit_length() - 1))])

    return step


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 2,
    size: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
    block: int = BLOCK,
    quadratic: float = QUADRATIC,
) -> DataFrame:
    """``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``: a row for each piece.

    A document is the token ids of its text and then ``end_id``; ``ids`` holds a
    piece's ids as little-endian 32-bit numbers.  Each id is in exactly one piece.
    A sequence has ``size`` tokens, or fewer by a power of two.  A null or blank
    text gives a document of ``end_id`` alone.  Each row of ``docs`` is a document
    of its own, whether its id is null or repeats.  Other columns are not read.
    The same files, read in the same parts, give the same sequences.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_arrow(
        rows,
        _packed(vocabulary, end_id, size, block, quadratic),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
