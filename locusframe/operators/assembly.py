"""Assembling the isoforms of every locus from its reads, and how much of each there is.

The introns that a spliced read skips form a chain.  A chain that is no part of a
longer one is an isoform; shorter ones are reads that saw a piece of it.  Reads are
grouped by chain before anything is compared, so depth doesn't matter, and chains
meet through their first intron and not all with all.

A read supports every isoform that it fits, and is shared among them by their rates
(see :func:`locusframe.operators.multimap.shared_reads`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusframe.functions.alignment import is_primary
from locusframe.operators.intervals import overlap_pairs
from locusframe.operators.junctions import introns
from locusframe.operators.loci import DEFAULT_MAX_GAP, mapped_alignments, position_loci, with_locus
from locusframe.operators.multimap import shared_reads
from locusframe.session import cut_lineage


def intron_chains(tagged: DataFrame) -> DataFrame:
    """``locus_id, contig, chain, start, end, n`` of spliced primary reads: one row for each distinct chain of a locus."""
    reads = tagged.filter(is_primary()).withColumn("chain", introns()).filter(F.size("chain") > 0)
    return reads.groupBy("locus_id", "contig", "chain").agg(F.min("ref_start").alias("start"), F.max("ref_end").alias("end"), F.count(F.lit(1)).alias("n"))


def chain_parts(chains: DataFrame, isoforms: DataFrame, key: str) -> DataFrame:
    """``(locus_id, chain, key)``: each chain with ``key`` of every row of ``isoforms`` in which it is a run of introns."""
    longer = isoforms.select("locus_id", F.col("chain").alias("_longer"), F.col(key), F.posexplode("chain").alias("_at", "_first"))
    found = chains.withColumn("_first", F.col("chain")[0]).join(longer, ["locus_id", "_first"])
    return found.filter(F.slice("_longer", F.col("_at") + 1, F.size("chain")) == F.col("chain")).select("locus_id", "chain", key)


def _exons(start: Column, chain: Column, end: Column) -> Column:
    """Exons between the introns of a chain, as ``array<struct<start, end>>``."""
    starts = F.concat(F.array(start), F.transform(chain, lambda i: i["end"]))
    ends = F.concat(F.transform(chain, lambda i: i["start"]), F.array(end))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end")))


def assemble_transcripts(alignments: DataFrame, contigs: DataFrame | None = None, max_gap: int = DEFAULT_MAX_GAP, rounds: int = 20) -> DataFrame:
    """``transcript_id, locus_id, contig, start, end, exons, n_reads, fpkm, tpm`` of the isoforms of all loci.

    Positions are 0-based and half-open.  An isoform reaches as far as the reads with
    exactly its introns.  Unspliced reads go to the isoforms with an exon that they
    overlap; those of a locus that meet none make one transcript without introns.
    Reads are mapped primary rows, each counted once, and ``n_reads`` adds up to
    their number.  ``transcript_id`` is the locus id and a number from 1, by exons.
    """
    position_map, loci = position_loci(alignments, contigs, max_gap)
    tagged = with_locus(mapped_alignments(alignments), cut_lineage(loci), position_map)
    chains = cut_lineage(intron_chains(tagged))
    sized = chains.withColumn("_size", F.size("chain"))
    inner = chain_parts(chains, sized, "_size").filter(F.col("_size") > F.size("chain")).select("locus_id", "chain").distinct()
    isoforms = chains.join(inner, ["locus_id", "chain"], "left_anti").withColumn("exons", _exons(F.col("start"), F.col("chain"), F.col("end")))

    plain = tagged.filter(is_primary() & (F.size(introns()) == 0)).groupBy("locus_id", "contig", "ref_start", "ref_end").agg(F.count(F.lit(1)).alias("n"))
    plain = cut_lineage(plain)
    isoforms = cut_lineage(isoforms.withColumn("key", F.xxhash64("locus_id", "chain")))
    spans = isoforms.select("key", "contig", F.explode("exons").alias("_exon")).select(
        "key", "contig", F.col("_exon.start").alias("region_start"), F.col("_exon.end").alias("region_end")
    )
    place = ["locus_id", "contig", "ref_start", "ref_end"]
    fitting = overlap_pairs(plain, spans, region_cols=("key",)).groupBy(*place, "n").agg(F.array_sort(F.collect_set("key")).alias("loci"))
    alone = plain.join(fitting, place, "left_anti").groupBy("locus_id", "contig").agg(
        F.min("ref_start").alias("start"), F.max("ref_end").alias("end"), F.sum("n").alias("n")
    )
    alone = alone.withColumn("exons", F.array(F.struct("start", "end"))).withColumn("key", F.xxhash64("locus_id", "contig"))

    columns = ["key", "locus_id", "contig", "start", "end", "exons"]
    transcripts = isoforms.select(*columns).unionByName(alone.select(*columns))
    length = F.aggregate("exons", F.lit(0).cast("bigint"), lambda total, e: total + e["end"] - e["start"])
    transcripts = cut_lineage(transcripts.withColumn("length", length))

    spliced = chain_parts(chains, isoforms, "key").groupBy("locus_id", "chain").agg(F.array_sort(F.collect_set("key")).alias("loci"))
    sets = spliced.join(chains, ["locus_id", "chain"]).select("loci", "n").unionByName(fitting.select("loci", "n"))
    sets = sets.unionByName(alone.select(F.array("key").alias("loci"), "n")).groupBy("loci").agg(F.sum("n").alias("n"))
    counts = shared_reads(cut_lineage(sets), transcripts.select(F.col("key").alias("locus_id"), "length"), rounds)
    rows = cut_lineage(transcripts.join(counts.select(F.col("locus_id").alias("key"), "n_reads"), "key"))

    total = rows.agg(F.coalesce(F.sum("n_reads"), F.lit(0.0))).scalar()
    per_base = F.when(F.col("length") > 0, F.col("n_reads") / F.col("length")).otherwise(F.lit(0.0))
    rate = rows.agg(F.coalesce(F.sum(per_base), F.lit(0.0))).scalar()
    number = F.row_number().over(Window.partitionBy("locus_id").orderBy("exons"))
    return rows.select(
        F.concat_ws(".", F.concat(F.lit("L"), "locus_id"), number.cast("string")).alias("transcript_id"),
        "locus_id",
        "contig",
        "start",
        "end",
        "exons",
        "n_reads",
        F.when(total > 0, 1e9 * per_base / total).otherwise(F.lit(0.0)).alias("fpkm"),
        F.when(rate > 0, 1e6 * per_base / rate).otherwise(F.lit(0.0)).alias("tpm"),
    )
