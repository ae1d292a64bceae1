"""Expression of loci with each multi-mapped read shared among the loci it hits.

Reads that hit the same loci are one row with a count, so what is shared again and
again grows with the distinct sets of loci and not with the depth.  Reads that hit
one locus only never move and are added up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusframe.functions.alignment import FLAG_SUPPLEMENTARY, flag_set
from locusframe.operators.loci import DEFAULT_MAX_GAP, mapped_alignments, position_loci, with_locus
from locusframe.operators.quantify import locus_exons, transcript_shapes
from locusframe.session import cut_lineage

# Flag bits that tell a read's mates apart.
MATE_BITS = 0xC0
# Rounds of sharing between lineage cuts.
_CUT_EVERY = 5


def read_sets(tagged: DataFrame) -> DataFrame:
    """``loci, n``: every distinct set of loci and how many reads hit exactly these.

    A read is a name with its mate bits; supplementary rows are pieces of a read
    that lies elsewhere and don't count.
    """
    reads = tagged.filter(~flag_set("flag", FLAG_SUPPLEMENTARY)).select("qname", F.col("flag").bitwiseAND(F.lit(MATE_BITS)).alias("mate"), "locus_id")
    sets = reads.distinct().groupBy("qname", "mate").agg(F.array_sort(F.collect_list("locus_id")).alias("loci"))
    return sets.groupBy("loci").agg(F.count(F.lit(1)).alias("n"))


def shared_reads(sets: DataFrame, lengths: DataFrame, rounds: int = 50) -> DataFrame:
    """``locus_id, n_unique, n_reads``: reads of each locus after ``rounds`` of sharing.

    Reads are shared equally at first, then each time in proportion to the rates of
    their loci, which are reads over ``lengths(locus_id, length)``; equally where all
    rates are 0.
    """
    unique = sets.filter(F.size("loci") == 1).select(F.col("loci")[0].alias("locus_id"), F.col("n").alias("n_unique"))
    several = sets.filter(F.size("loci") > 1).select(F.xxhash64("loci").alias("set"), "loci", "n", F.explode("loci").alias("locus_id"))
    members = several.join(unique, "locus_id", "left").join(lengths, "locus_id").select(
        "set", "loci", "locus_id", "length", "n", F.coalesce("n_unique", F.lit(0)).alias("n_unique"), (F.col("n") / F.size("loci")).alias("equal")
    )
    members = cut_lineage(members)

    def rates(shares: DataFrame) -> DataFrame:
        sums = shares.groupBy("locus_id", "length", "n_unique").agg(F.sum("share").alias("shared"))
        rate = F.when(F.col("length") > 0, (F.col("n_unique") + F.col("shared")) / F.col("length")).otherwise(F.lit(0.0))
        return sums.select("locus_id", "shared", rate.alias("rate"))

    now = rates(members.withColumn("share", F.col("equal")))
    whole = F.sum("rate").over(Window.partitionBy("set", "loci"))
    for done in range(1, rounds + 1):
        share = F.when(whole > 0, F.col("n") * F.col("rate") / whole).otherwise(F.col("equal"))
        now = rates(members.join(now.select("locus_id", "rate"), "locus_id").withColumn("share", share))
        if done % _CUT_EVERY == 0:
            now = cut_lineage(now)
    found = unique.join(now.select("locus_id", "shared"), "locus_id", "full_outer")
    n_unique = F.coalesce("n_unique", F.lit(0)).cast("bigint")
    return found.select("locus_id", n_unique.alias("n_unique"), (n_unique + F.coalesce("shared", F.lit(0.0))).alias("n_reads"))


def multimap_expression(alignments: DataFrame, contigs: DataFrame | None = None, max_gap: int = DEFAULT_MAX_GAP, rounds: int = 50) -> DataFrame:
    """Per locus: bounds, ``length``, ``n_unique``, ``n_reads``, ``fpkm`` and ``tpm`` with shared reads.

    ``n_unique`` counts the reads that hit this locus only.  ``n_reads`` adds up to
    the number of reads over all loci, and loci that no reads link don't affect
    each other's.
    """
    position_map, loci = position_loci(alignments, contigs, max_gap)
    loci = cut_lineage(loci)
    tagged = with_locus(mapped_alignments(alignments), loci, position_map)
    shapes = transcript_shapes(locus_exons(tagged)).select("locus_id", "length")
    table = loci.select("locus_id", "contig", "locus_start", "locus_end").join(shapes, "locus_id", "left")
    table = cut_lineage(table.withColumn("length", F.coalesce("length", F.lit(0)).cast("bigint")))
    sets = cut_lineage(read_sets(tagged))
    reads = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()

    rows = table.join(shared_reads(sets, table.select("locus_id", "length"), rounds), "locus_id", "left").select(
        *table.columns, F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"), F.coalesce("n_reads", F.lit(0.0)).alias("n_reads")
    )
    bases = F.col("length").cast("double") * reads
    rows = cut_lineage(rows.withColumn("fpkm", F.when(bases > 0, 1e9 * F.col("n_reads") / bases).otherwise(F.lit(0.0))))
    total = rows.agg(F.coalesce(F.sum("fpkm"), F.lit(0.0))).scalar()
    return rows.withColumn("tpm", F.when(total > 0, 1e6 * F.col("fpkm") / total).otherwise(F.lit(0.0)))
