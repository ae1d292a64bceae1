"""Column expressions over alignment records: flags, CIGAR strings and tags.

All of these are native Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAM flag bits used by the jobs.
FLAG_PAIRED = 0x1
FLAG_UNMAPPED = 0x4
FLAG_REVERSE = 0x10
FLAG_SECONDARY = 0x100
FLAG_DUPLICATE = 0x400
FLAG_SUPPLEMENTARY = 0x800
FLAG_NOT_PRIMARY = FLAG_SECONDARY | FLAG_SUPPLEMENTARY

# CIGAR operations that consume reference bases; I, S, H and P do not.
REFERENCE_OPS = "MDN=X"
# A whole CIGAR string: one or more length-operation pairs.
CIGAR_PATTERN = r"^([0-9]+[MIDNSHP=X])+$"
# A tag value that is an integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_set(flag: Column | str, bit: int) -> Column:
    return (_col(flag).bitwiseAND(F.lit(bit))) != 0


def unmapped_bit_clear(flag: Column | str = "flag") -> Column:
    """True when flag bit 4 (segment unmapped) is clear."""
    return _col(flag).bitwiseAND(F.lit(FLAG_UNMAPPED)) == 0


def is_primary(flag: Column | str = "flag") -> Column:
    """True when the record is neither secondary (256) nor supplementary (2048)."""
    return _col(flag).bitwiseAND(F.lit(FLAG_NOT_PRIMARY)) == 0


def is_mapped(
    flag: Column | str = "flag",
    contig: Column | str = "contig",
    ref_start: Column | str = "ref_start",
    cigar: Column | str = "cigar",
) -> Column:
    """A placed, aligned record: bit 4 clear and contig, start and CIGAR present."""
    return (
        unmapped_bit_clear(flag)
        & _col(contig).isNotNull()
        & _col(ref_start).isNotNull()
        & _col(cigar).isNotNull()
    )


def is_valid_cigar(cigar: Column | str = "cigar") -> Column:
    return _col(cigar).rlike(CIGAR_PATTERN)


def reference_length(cigar: Column | str = "cigar") -> Column:
    """Sum of the lengths of the CIGAR operations M, D, N, = and X."""
    lengths = F.regexp_extract_all(_col(cigar), F.lit(f"([0-9]+)[{REFERENCE_OPS}]"), 1)
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def alignment_end(ref_start: Column | str = "ref_start", cigar: Column | str = "cigar") -> Column:
    """Exclusive 0-based reference end; null when start or CIGAR is null."""
    return F.when(
        _col(ref_start).isNotNull() & _col(cigar).isNotNull(),
        _col(ref_start) + reference_length(cigar),
    )


def reference_blocks(ref_start: Column | str = "ref_start", cigar: Column | str = "cigar") -> Column:
    """The reference blocks of a spliced alignment, split at each ``N``.

    M, D, = and X extend the current block; S, H, I and P add nothing; N closes
    it and skips the intron.  Returns ``array<struct<start:bigint,end:bigint>>``
    of non-empty half-open blocks in reference order.
    """
    ops = F.regexp_extract_all(_col(cigar), F.lit("([0-9]+[MIDNSHP=X])"), 1)
    start = _col(ref_start).cast("bigint")
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    init = F.struct(start.alias("pos"), start.alias("block_start"), empty.alias("blocks"))

    def close(acc: Column) -> Column:
        block = F.struct(acc["block_start"].alias("start"), acc["pos"].alias("end"))
        return F.when(acc["pos"] > acc["block_start"], F.concat(acc["blocks"], F.array(block))).otherwise(
            acc["blocks"]
        )

    def step(acc: Column, op: Column) -> Column:
        kind = F.regexp_extract(op, r"([MIDNSHP=X])$", 1)
        length = F.regexp_extract(op, r"^([0-9]+)", 1).cast("bigint")
        extended = F.struct(
            (acc["pos"] + length).alias("pos"), acc["block_start"].alias("block_start"), acc["blocks"].alias("blocks")
        )
        skipped = F.struct(
            (acc["pos"] + length).alias("pos"), (acc["pos"] + length).alias("block_start"), close(acc).alias("blocks")
        )
        return (
            F.when(kind.isin("M", "D", "=", "X"), extended)
            .when(kind == "N", skipped)
            .otherwise(acc)
        )

    return F.when(start.isNotNull() & _col(cigar).isNotNull(), F.aggregate(ops, init, step, close))


def tag_value(tags: Column | str = "tags", name: str = "NH") -> Column:
    """Text value of the first tag named exactly ``name``; null when absent."""
    first = F.try_element_at(F.filter(_col(tags), lambda t: t["tag"] == F.lit(name)), F.lit(1))
    return first["value"]


def integer_value(text: Column) -> Column:
    """``text`` as a bigint when it is an integer, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def hit_count(tags: Column | str = "tags") -> Column:
    """The NH tag (number of reported hits) as an int, null when absent or not an integer."""
    return integer_value(tag_value(tags, "NH")).try_cast("int")


def is_multimapped(tags: Column | str = "tags") -> Column:
    """True when the first NH tag is an integer above 1; a missing tag is false."""
    return F.coalesce(hit_count(tags) > 1, F.lit(False))


def render_tags(tags: Column | str = "tags") -> Column:
    """Tags as ``TAG:TYPE:VALUE`` joined by tabs, in record order, values unchanged."""
    parts = F.transform(
        _col(tags),
        lambda t: F.concat(
            F.coalesce(t["tag"], F.lit("")),
            F.lit(":"),
            F.coalesce(t["type"], F.lit("")),
            F.lit(":"),
            F.coalesce(t["value"], F.lit("")),
        ),
    )
    return F.array_join(parts, "\t")
