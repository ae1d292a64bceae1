"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint has 64 bits; a bit is 1 when more than half of the hashes of the
text's word shingles have it.  Two documents are linked when at most ``radius``
bits differ, and a group is everything that links reach.

Search: the 64 bits are cut into ``radius + 2`` blocks.  If at most ``radius``
bits differ, two blocks or more are equal, so documents meet in the bucket of
some pair of blocks and no link is lost.  Equal fingerprints are one row here,
however many documents share them.

Comparison: a task holds its buckets one after another as bit planes, plane
``b`` being bit ``b`` of every fingerprint.  Shifting the planes by ``d`` rows
lines up each fingerprint with the one ``d`` rows further, and bitwise adders
count the differing bits of 64 pairs at a time.  Counting stops when every pair
of a block of rows is over the radius.  A bucket too large for one task is
dealt out in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusframe.llm.common import binary_values, map_arrow, read_table, stored
from locusframe.llm.linking import join_labels, with_components

#: Shingles whose hash bits are counted at a time; bounds the memory of a long text.
_SLICE = 1 << 16
#: Fingerprints of one bucket that a task compares with one another at most.
TILE = 16384


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: 64 majority votes over the XXH64 hashes of its shingles."""
    words = text.lower().split()  # bytes.lower changes A-Z alone
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    joined = map(b" ".join, zip(*(words[i : i + count] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for at in range(0, count, _SLICE):
        part = hashes[at : at + _SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in binary_values(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return step


def _ones(rows: np.ndarray) -> np.ndarray:
    """Pack a row of booleans into 64-bit words."""
    return np.packbits(np.pad(rows, (0, -len(rows) % 64)), bitorder="little").view("<u8")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 planes; bit ``i`` of plane ``b`` is bit ``b`` of fingerprint ``i``."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.pad(bits, ((0, -len(prints) % 64), (0, 0)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _moved(planes: np.ndarray, by: int) -> np.ndarray:
    """Planes in which row ``i`` is row ``i + by`` of the given ones."""
    words, bits = divmod(by, 64)
    out = planes[..., words:]
    if bits:
        high = np.zeros_like(out)
        high[..., :-1] = out[..., 1:] << np.uint64(64 - bits)
        out = (out >> np.uint64(bits)) | high
    return out


def close_rows(planes: np.ndarray, by: int, radius: int, wanted: np.ndarray) -> np.ndarray:
    """Of the rows in ``wanted`` (packed), those within ``radius`` bits of the row ``by`` further."""
    other = _moved(planes, by)
    size = other.shape[1]
    width = int(radius).bit_length()
    live = np.flatnonzero(wanted[:size])  # blocks of 64 pairs that are still open
    counts = np.zeros((width, len(live)), np.uint64)
    over = ~wanted[live]
    for start in range(0, 64, 8):
        differ = planes[start : start + 8, live] ^ other[start : start + 8, live]
        # Carry-save: three planes of one weight become a sum and a carry of the next weight.
        a, b, c, d, e, f, g, h = differ
        full = lambda x, y, z: (x ^ y ^ z, (x & y) | (z & (x ^ y)))
        s1, c1 = full(a, b, c)
        s2, c2 = full(d, e, f)
        s3, c3 = full(g, h, s1)
        one, c4 = s2 ^ s3, s2 & s3
        t1, d1 = full(c1, c2, c3)
        two, d2 = t1 ^ c4, t1 & c4
        four, eight = d1 ^ d2, d1 & d2
        carry = np.zeros_like(one)
        for level, bit in enumerate((one, two, four, eight)):
            if level < width:
                counts[level], carry = full(counts[level], bit, carry)
            else:
                over |= bit | carry
                carry = np.zeros_like(carry)
        for level in range(4, width):
            counts[level], carry = counts[level] ^ carry, counts[level] & carry
        over |= carry
        # A sum over the radius: compare the counter with the radius bit by bit from the top.
        above, equal = np.zeros_like(over), ~np.zeros_like(over)
        for level in reversed(range(width)):
            if radius >> level & 1:
                equal &= counts[level]
            else:
                above |= equal & counts[level]
                equal &= ~counts[level]
        over |= above
        still = over != ~np.uint64(0)
        if not still.all():
            live, over, counts = live[still], over[still], counts[:, still]
            if not len(live):
                return np.zeros(0, np.int64)
    rows = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(rows)
    return live[at] * 64 + bit


def link_buckets(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows, and for each a row of its own bucket that links within ``radius`` reach.

    ``buckets`` is sorted; rows are compared only where it is equal.
    """
    labels = np.arange(len(prints))
    sizes = np.unique(buckets, return_counts=True)[1]
    rest = np.repeat(sizes, sizes)  # rows in the bucket of each row
    rows, by = np.arange(len(prints)), 1
    while True:
        keep = rest[rows] > by
        if not keep.any():
            break
        if keep.sum() < 0.8 * len(rows) or by == 1:  # buckets that are done leave the planes
            rows = rows[keep]
            planes, own = bit_planes(prints[rows]), buckets[rows]
        wanted = _ones(np.concatenate([own[:-by] == own[by:], np.zeros(by, bool)]))
        near = close_rows(planes, by, radius, wanted)
        labels = join_labels(labels, rows[near], rows[near + by])
        by += 1
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return linked, labels[linked]


def _links(radius: int):
    """Links of whole buckets: a partition's rows come sorted by bucket."""

    def of(table: pa.Table) -> pa.RecordBatch:
        bucket, prints, ids = (table.column(i).to_numpy() for i in range(3))
        a, b = link_buckets(bucket, prints.view(np.uint64), radius)
        return pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], ["src", "dst"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.column(0).to_numpy()
            cut = int(np.searchsorted(last, last[-1]))  # the last bucket may go on in the next batch
            if held and (cut or held[-1].column(0)[-1] != batch.column(0)[0]):
                yield of(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield of(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield of(pa.Table.from_batches(held))

    return step


def _in_tiles(rows: DataFrame, tile: int) -> DataFrame:
    """Give buckets of over ``tile`` rows several tiles, so that any two rows meet in one."""
    large = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > tile)
    parts = F.coalesce(F.ceil(2 * F.col("n") / tile), F.lit(1)).cast("int")
    dealt = rows.join(large, "bucket", "left").withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("print"), "parts").cast("int"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part"))
    )
    dealt = dealt.withColumn("other", F.explode(others))
    return dealt.select(
        F.when(F.col("parts") == 1, F.col("bucket"))
        .otherwise(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
        .alias("bucket"),
        "print",
        "node",
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text", tile: int = TILE
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``radius`` bits
    reach, the document's own included.  Other columns are not read.  A null or
    blank text has fingerprint 0 and is linked like any other.  Rows that repeat
    an id give a row each.  A row with a null id keeps a null id and, with no id
    to offer, takes its component from the others; alone it has none.
    """
    if not 1 <= radius <= 15:
        raise ValueError("radius must be from 1 to 15")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    prints = stored(map_arrow(docs, _fingerprints(shingle), "doc_id long, print long"), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node")).filter("node is not null")
    nodes = stored(nodes, "distinct-fingerprints")

    edges = np.linspace(0, 64, radius + 3).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    pairs = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(a | b)))) for i, (a, b) in enumerate(combinations(masks, 2))]
    buckets = _in_tiles(nodes.select(F.explode(F.array(*pairs)).alias("bucket"), "print", "node"), tile)
    links = map_arrow(buckets.repartition("bucket").sortWithinPartitions("bucket"), _links(radius), "src long, dst long")

    groups = with_components(nodes, links, "node").select("print", "component_id")
    return prints.join(groups, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each near-duplicate group keeps its smallest id.

    All columns stay as they are.  Of rows that share that id one stays, and so
    does every row without an id.
    """
    groups = near_duplicates(docs, shingle, radius, doc_id, text)
    firsts = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))
    order = Window.partitionBy("id").orderBy("text_hash")
    kept = rows.join(firsts, "id", "left_semi").withColumn("copy", F.row_number().over(order)).filter("copy = 1")
    return kept.select("row.*").unionByName(docs.filter(F.col(doc_id).isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, radius=4)
