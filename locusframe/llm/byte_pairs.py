"""Byte-pair encoding: texts to token ids and back, from a byte-level vocabulary file.

A text is cut into words as the vocabulary's tokenizer cuts it, and the bytes
of each word are merged by rank: a priority queue holds the possible merges, the
symbols form a doubly linked list, and entries whose symbols have changed in the
meantime are skipped.  Running text repeats its words, so a worker remembers what
it has merged.  Decoding joins the vocabulary's byte strings.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusframe.llm.common import map_arrow, read_table
from locusframe.llm.tokens import in_batches, vocabulary_path

#: Characters encoded before their ids leave the worker.
BATCH_CHARS = 4_000_000
#: Characters of a text that are cut into pieces at a time.
_WINDOW = 1_000_000
#: Pieces that a worker remembers before it starts afresh, and the longest one it remembers.
_REMEMBERED = 1_000_000
_LONG = 100

#: Unicode white space.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Visible characters with the space before them; of a run of white space all but the last; the last.
_PIECE = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
#: The split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A private character, which no table counts as a letter.
_NO_LETTER = "\ue000"


@lru_cache(maxsize=1)
def _late_letters() -> frozenset[str]:
    """Letters and digits that Unicode has assigned since the tokenizers' tables; they count as signs."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn")


def _words(piece: str) -> list[str]:
    if piece.isascii() or _late_letters().isdisjoint(piece):
        return _WORD.findall(piece)
    plain = "".join(_NO_LETTER if c in _late_letters() else c for c in piece)
    return [piece[slice(*m.span())] for m in _WORD.finditer(plain)]


def pieces(text: str, window: int = _WINDOW) -> Iterator[list[str]]:
    """The text in pieces between which no token reaches, in lists of about ``window`` characters."""
    at, size = 0, window
    while at + size < len(text):
        found = _PIECE.findall(text, at, at + size)
        unsure = found.pop()  # it may go on behind the window
        if found:
            yield found
            at, size = at + size - len(unsure), window
        else:
            size *= 2
    yield _PIECE.findall(text, at)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself where it is visible."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted({*range(256)} - {*visible})
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs(dict):
    """Ids of each piece of text as little-endian 32-bit numbers, worked out when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, letters = content["model"]["vocab"], byte_alphabet()
        single = {b: ids[c] for c, b in letters.items()}
        self.single = [single[b] for b in range(256)]
        self.ranks, self.made = {}, []
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left], ids[right]] = rank
            self.made.append(ids[left + right])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if longest_first else "(?!)()")
        strings = {i: bytes(map(letters.__getitem__, t)) for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.strings = pa.array([strings.get(i, b"") for i in range(max(strings) + 1)], pa.binary())

    def merged(self, word: bytes) -> list[int]:
        """Ids of a word: the pair of lowest rank is merged first, of equal ones the leftmost."""
        symbols, rank_of = [self.single[b] for b in word], self.ranks.get
        # An entry is a rank and, in the lower 32 bits, the place of the left symbol.
        queue = [r << 32 | at for at, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank_of(pair)) is not None]
        heapify(queue)
        end = len(symbols)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        while queue:
            rank, at = divmod(heappop(queue), 1 << 32)
            if (right := after[at]) == end or rank_of((symbols[at], symbols[right])) != rank:
                continue  # stale: one of the two has been merged with another
            new = self.made[rank]
            symbols[at], symbols[right] = new, -1
            after[at] = following = after[right]
            if following < end:
                before[following] = at
                if (r := rank_of((new, symbols[following]))) is not None:
                    heappush(queue, r << 32 | at)
            if (start := before[at]) >= 0 and (r := rank_of((symbols[start], new))) is not None:
                heappush(queue, r << 32 | start)
        return [s for s in symbols if s >= 0]

    def __missing__(self, piece: str) -> bytes:
        words = _words(piece)
        if len(words) == 1:
            ids = np.array(self.merged(piece.encode()), "<u4").tobytes()
        else:
            ids = b"".join([self[word] for word in words])
        if len(piece) <= _LONG:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; special strings in it become their own ids."""
        if len(self) > _REMEMBERED:
            self.clear()
        out = []
        for i, part in enumerate(self.marks.split(text)):
            if i % 2:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            else:
                out += [b"".join(map(self.__getitem__, found)) for found in pieces(part)]
        return b"".join(out)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of ids as ``encode`` gives them; bytes that are no UTF-8 become replacement characters."""
        ids = ids.cast(pa.binary()).fill_null(b"")
        sizes = pc.binary_length(ids).to_numpy(zero_copy_only=False) // 4
        numbers = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, self.strings.take(pa.array(numbers))), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())


@lru_cache(maxsize=4)
def byte_pairs(path: str) -> BytePairs:
    """This worker's encoder; it keeps what it has learned for later tasks."""
    return BytePairs(path)


def _encoded(path: str):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(path)
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            for part in in_batches(texts, BATCH_CHARS):
                ids = pa.array([coder.encode(texts[i]) for i in part], pa.binary())
                yield pa.record_batch([batch.column(0).slice(part.start, len(part)), ids], ["doc_id", "ids"])

    return step


def _decoded(path: str):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(path)
        for batch in batches:
            for part in in_batches(batch.column(1).fill_null(b"").to_pylist(), BATCH_CHARS):
                rows = batch.slice(part.start, len(part))
                yield pa.record_batch([*rows.columns, coder.decode(rows.column(1))], ["doc_id", "ids", "text"])

    return step


def encode_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for every row: token ids of the whole text as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is the path of a byte-level BPE file that every executor has.
    Special strings inside a text become their own ids; nothing is added or cut
    off.  A null text is empty and has no ids; null and repeated document ids
    stay as they are.  Other columns are not read.  A worker holds one text and
    the symbols of its longest unbroken word at a time.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_arrow(rows, _encoded(vocabulary), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(doc_id, ids, text)``: the text that the ids of each row stand for, special strings included.

    Null ids give an empty text.  Bytes that are no UTF-8, as ids cut from the
    middle of a character leave them, become replacement characters.
    """
    rows = encoded.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(ids).alias("ids"))
    return map_arrow(rows, _decoded(vocabulary), "doc_id long, ids binary, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with hashes of its ids and of the text they decode to."""
    vocabulary = vocabulary_path("byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
