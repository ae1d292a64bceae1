"""Loci: maximal runs of alignments on a contig with no gap above ``max_gap``.

An alignment opens a new locus when it is the first on its contig or when its
``ref_start`` minus the largest ``ref_end`` of all alignments with a smaller
start exceeds ``max_gap``.  A gap equal to ``max_gap`` does not split, and
alignments with equal starts always share a locus.

Equivalently, loci are the union of the closed intervals
``[ref_start, ref_end + max_gap]``; interval union can be computed on any split
of the intervals and merged again, which is what makes the job scale:

1. **Positions.**  Reads are aggregated to one row per ``(contig, ref_start)``
   with the largest end and the counts.  Partial aggregation runs before the
   shuffle, so a hot position costs one row, and the table is bounded by the
   genome length whatever the read depth.
2. **Tiles.**  Positions are merged by a window over ``(contig, tile)``, where a
   tile is ``tile_size`` bases: each window task holds at most ``tile_size``
   rows.  Each tile yields partial runs.
3. **Contigs.**  Partial runs are merged per contig by the same rule.  Their
   number is at most the number of loci plus tiles, again bounded by the
   genome and not by the number of reads.

Locus ids are dense from 0 in contig header order (``contig_order``; contigs
missing from the header after, by name), then by start.  Reads find their
locus through a size-checked broadcast of the loci cut into bins (see
:func:`with_locus`), or else an equi-join on ``(contig, ref_start)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusframe.functions.alignment import alignment_end, is_mapped, is_primary
from locusframe.session import cut_lineage

DEFAULT_MAX_GAP = 100
DEFAULT_TILE_SIZE = 1_000_000


def check_max_gap(max_gap: int) -> None:
    if max_gap is None or int(max_gap) != max_gap or max_gap < 0:
        raise ValueError(f"max_gap must be an integer of 0 or more, got {max_gap!r}")


def mapped_alignments(alignments: DataFrame) -> DataFrame:
    """Placed, aligned rows (flag bit 4 clear; contig, start and CIGAR present) with ``ref_end``."""
    return alignments.filter(is_mapped()).withColumn("ref_end", alignment_end())


def position_table(mapped: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per ``(keys, contig, ref_start)``: largest end and alignment counts."""
    return mapped.groupBy(*keys, "contig", "ref_start").agg(
        F.max("ref_end").alias("max_end"),
        F.count(F.lit(1)).alias("n_alignments"),
        F.count_if(is_primary()).alias("n_primary"),
    )


def _gap(max_gap: int | None) -> Column:
    return F.col("max_gap") if max_gap is None else F.lit(int(max_gap))


def merge_positions(
    positions: DataFrame,
    max_gap: int | None,
    tile_size: int = DEFAULT_TILE_SIZE,
    keys: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Merge position rows into loci.

    Returns ``(tiled, runs)``.  ``tiled`` has one row per position with its tile
    and partial-run start; ``runs`` has one row per partial run with
    ``locus_start`` and ``_local_index`` (0-based locus number on the contig).
    With ``max_gap=None`` the gap is read from a ``max_gap`` column, which must
    then be one of ``keys``.
    """
    if tile_size < 1:
        raise ValueError("tile_size must be at least 1")
    gap = _gap(max_gap)
    tiled = positions.withColumn("_tile", F.floor(F.col("ref_start") / F.lit(tile_size)).cast("bigint"))
    in_tile = Window.partitionBy(*keys, "contig", "_tile").orderBy("ref_start")
    before = F.max("max_end").over(in_tile.rowsBetween(Window.unboundedPreceding, -1))
    tiled = tiled.withColumn("_opens", before.isNull() | ((F.col("ref_start") - before) > gap))
    tiled = tiled.withColumn(
        "_run_start",
        F.max(F.when(F.col("_opens"), F.col("ref_start"))).over(
            in_tile.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )

    runs = tiled.groupBy(*keys, "contig", "_tile", "_run_start").agg(
        F.max("max_end").alias("_run_end"),
        F.sum("n_alignments").alias("n_alignments"),
        F.sum("n_primary").alias("n_primary"),
    )
    in_contig = Window.partitionBy(*keys, "contig").orderBy("_run_start")
    before_run = F.max("_run_end").over(in_contig.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("_opens", before_run.isNull() | ((F.col("_run_start") - before_run) > gap))
    grow = in_contig.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.withColumn(
        "locus_start", F.max(F.when(F.col("_opens"), F.col("_run_start"))).over(grow)
    ).withColumn("_local_index", F.sum(F.col("_opens").cast("bigint")).over(grow) - F.lit(1))
    return tiled, runs


def contig_offsets(
    per_contig: DataFrame, contigs: DataFrame | None, keys: Sequence[str] = ()
) -> DataFrame:
    """First locus id of each contig: loci of all earlier contigs in header order.

    ``per_contig`` has one row per ``(keys, contig)`` with ``_n`` loci.  Contigs
    missing from the header come after the known ones, by name.
    """
    if contigs is not None:
        order = contigs.select("contig", F.col("contig_order").alias("_order"))
        per_contig = per_contig.join(order, "contig", "left")
    else:
        per_contig = per_contig.withColumn("_order", F.lit(None).cast("int"))
    # One row per contig: this window is bounded by the size of the header.
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_order").asc_nulls_last(), F.col("contig"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_contig.select(*keys, "contig", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))


def _numbered_runs(runs: DataFrame, contigs: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    # Runs feed both the per-contig offsets and the numbered rows; materialise
    # them (one row per partial run, bounded by loci plus tiles) so the scan
    # and shuffles of the reads behind them run once.
    runs = cut_lineage(runs)
    per_contig = runs.groupBy(*keys, "contig").agg((F.max("_local_index") + 1).alias("_n"))
    offsets = contig_offsets(per_contig, contigs, keys)
    return runs.join(offsets, [*keys, "contig"]).withColumn(
        "locus_id", F.col("_offset") + F.col("_local_index")
    )


def loci_from_runs(numbered_runs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return numbered_runs.groupBy(*keys, "locus_id", "contig", "locus_start").agg(
        F.max("_run_end").alias("locus_end"),
        F.sum("n_alignments").cast("bigint").alias("n_alignments"),
        F.sum("n_primary").cast("bigint").alias("n_primary"),
    )


def summarize_loci(
    alignments: DataFrame,
    contigs: DataFrame | None = None,
    max_gap: int = DEFAULT_MAX_GAP,
    tile_size: int = DEFAULT_TILE_SIZE,
) -> DataFrame:
    """One row per locus: ``locus_id, contig, locus_start, locus_end, n_alignments, n_primary``.

    ``n_alignments`` counts mapped rows (repeated records each time) and
    ``n_primary`` those with ``flag & 0x900 == 0``; a locus without a primary
    alignment is kept with 0.
    """
    check_max_gap(max_gap)
    positions = position_table(mapped_alignments(alignments))
    _, runs = merge_positions(positions, max_gap, tile_size)
    loci = loci_from_runs(_numbered_runs(runs, contigs, ()))
    return loci.select("locus_id", "contig", "locus_start", "locus_end", "n_alignments", "n_primary")


def position_loci(
    alignments: DataFrame,
    contigs: DataFrame | None = None,
    max_gap: int = DEFAULT_MAX_GAP,
    tile_size: int = DEFAULT_TILE_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """``(position_map, loci)``: ``position_map`` maps each mapped ``(contig, ref_start)``
    to its ``locus_id``; ``loci`` is as in :func:`summarize_loci`."""
    check_max_gap(max_gap)
    positions = position_table(mapped_alignments(alignments))
    # The position map is only needed when loci are too many to broadcast
    # (see ``with_locus``); it stays lazy, and only that case reads the
    # positions a second time.
    tiled, runs = merge_positions(positions, max_gap, tile_size)
    numbered = _numbered_runs(runs, contigs, ())
    position_map = tiled.select("contig", "_tile", "_run_start", "ref_start").join(
        numbered.select("contig", "_tile", "_run_start", "locus_id"), ["contig", "_tile", "_run_start"]
    ).select("contig", "ref_start", "locus_id")
    loci = loci_from_runs(numbered).select(
        "locus_id", "contig", "locus_start", "locus_end", "n_alignments", "n_primary"
    )
    return position_map, loci


# Loci are found by the bin of a row's start: bins of this many bases.
LOOKUP_BIN = 1 << 20
# Most (locus, bin) rows broadcast for the lookup; above it rows join the position map.
MAX_BROADCAST_LOCUS_BINS = 1_000_000


def with_locus(
    rows: DataFrame, loci: DataFrame, position_map: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """``rows`` (mapped, with ``contig`` and ``ref_start``) plus ``locus_id`` and the columns of ``labels``.

    Loci are disjoint closed intervals ``[locus_start, locus_end]`` per contig
    (neighbours are more than ``max_gap`` apart) and every mapped row starts
    inside its own locus.  Loci are bounded by the genome, not by the reads,
    so when the loci cut into ``LOOKUP_BIN`` bins number at most
    ``MAX_BROADCAST_LOCUS_BINS`` (checked with one small job), they are
    broadcast and each row finds its locus by a hash join on
    ``(contig, bin of ref_start)`` plus the range test: the rows are not
    shuffled.  Otherwise rows join the position map on ``(contig, ref_start)``.
    """
    table = loci.select(F.col("contig").alias("_lcontig"), "locus_start", "locus_end", "locus_id")
    if labels is not None:
        table = table.join(labels, "locus_id")
    bins = table.withColumn(
        "_lbin",
        F.explode(
            F.sequence(
                F.floor(F.col("locus_start") / F.lit(LOOKUP_BIN)).cast("bigint"),
                F.floor(F.col("locus_end") / F.lit(LOOKUP_BIN)).cast("bigint"),
            )
        ),
    )
    if bins.limit(MAX_BROADCAST_LOCUS_BINS + 1).count() <= MAX_BROADCAST_LOCUS_BINS:
        keyed = rows.withColumn("_rbin", F.floor(F.col("ref_start") / F.lit(LOOKUP_BIN)).cast("bigint"))
        b = F.broadcast(bins)
        cond = (
            (keyed["contig"] == b["_lcontig"])
            & (keyed["_rbin"] == b["_lbin"])
            & (keyed["ref_start"] >= b["locus_start"])
            & (keyed["ref_start"] <= b["locus_end"])
        )
        return keyed.join(b, cond).drop("_rbin", "_lbin", "_lcontig", "locus_start", "locus_end")
    mapped_to = position_map if labels is None else position_map.join(labels, "locus_id")
    return rows.join(mapped_to, ["contig", "ref_start"])


def assign_loci(
    alignments: DataFrame,
    contigs: DataFrame | None = None,
    max_gap: int = DEFAULT_MAX_GAP,
    tile_size: int = DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Every mapped row with its ``ref_end`` and ``locus_id`` (all input columns kept).

    Primary, secondary, supplementary and duplicate rows all take part;
    repeated records give repeated rows; unmapped rows are absent.
    """
    position_map, loci = position_loci(alignments, contigs, max_gap, tile_size)
    return with_locus(mapped_alignments(alignments), loci, position_map)


def gap_sweep(
    alignments: DataFrame,
    gaps: Sequence[int] = (0, 50, 100, 500, 1000),
    tile_size: int = DEFAULT_TILE_SIZE,
) -> DataFrame:
    """For each gap: ``n_loci``, ``max_alignments`` (most rows in a locus) and ``max_span``.

    All gaps run in one plan: the position table is built once and fanned out
    over the (short, fixed) list of gaps.
    """
    for g in gaps:
        check_max_gap(g)
    positions = position_table(mapped_alignments(alignments))
    fanned = positions.withColumn("max_gap", F.explode(F.array(*[F.lit(int(g)) for g in gaps])))
    _, runs = merge_positions(fanned, None, tile_size, keys=("max_gap",))
    loci = runs.groupBy("max_gap", "contig", "locus_start").agg(
        F.max("_run_end").alias("locus_end"), F.sum("n_alignments").alias("n_alignments")
    )
    found = loci.groupBy("max_gap").agg(
        F.count(F.lit(1)).alias("n_loci"),
        F.max("n_alignments").cast("bigint").alias("max_alignments"),
        F.max(F.col("locus_end") - F.col("locus_start")).alias("max_span"),
    )
    # Every requested gap gets a row, with zeros when there are no mapped rows.
    spark = alignments.sparkSession
    wanted = spark.createDataFrame([(int(g),) for g in gaps], "max_gap int")
    return (
        wanted.join(found, "max_gap", "left")
        .select(
            "max_gap",
            F.coalesce("n_loci", F.lit(0)).cast("bigint").alias("n_loci"),
            F.coalesce("max_alignments", F.lit(0)).cast("bigint").alias("max_alignments"),
            F.coalesce("max_span", F.lit(0)).cast("bigint").alias("max_span"),
        )
    )


def number_loci(locus_nodes: DataFrame, contigs: DataFrame | None = None) -> DataFrame:
    """Dense ``new_id`` from 0 in genome order: contig_order, locus_start, locus_end, locus_id.

    Loci on contigs missing from the header come after, by contig name.
    """
    from locusframe.operators.ordering import number_rows

    nodes = locus_nodes.select("locus_id", "contig", "locus_start", "locus_end")
    if contigs is not None:
        nodes = nodes.join(contigs.select("contig", F.col("contig_order").alias("_order")), "contig", "left")
    else:
        nodes = nodes.withColumn("_order", F.lit(None).cast("int"))
    order = [
        F.col("_order").asc_nulls_last(),
        F.col("contig").asc_nulls_last(),
        F.col("locus_start").asc_nulls_last(),
        F.col("locus_end").asc_nulls_last(),
        F.col("locus_id").asc_nulls_last(),
    ]
    return number_rows(nodes, order, rank_col="new_id", first=0).select("locus_id", "new_id")


# Reference SQL (DuckDB) for the summary with max_gap = 100, using one window per contig.
MAPPED_ALIGNMENTS_SQL = """
SELECT *,
       ref_start + coalesce(list_sum(list_transform(
           regexp_extract_all(cigar, '([0-9]+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS ref_end
FROM alignments
WHERE flag & 4 = 0 AND contig IS NOT NULL AND ref_start IS NOT NULL AND cigar IS NOT NULL
"""

LOCUS_SUMMARY_SQL = f"""
WITH mapped AS ({MAPPED_ALIGNMENTS_SQL}),
pos AS (
  SELECT contig, ref_start, max(ref_end) AS e, count(*) AS n, count_if(flag & 2304 = 0) AS np
  FROM mapped GROUP BY contig, ref_start),
prev AS (
  SELECT *, max(e) OVER (PARTITION BY contig ORDER BY ref_start
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM pos),
grp AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ref_start - before > 100 THEN 1 ELSE 0 END)
              OVER (PARTITION BY contig ORDER BY ref_start ROWS UNBOUNDED PRECEDING) AS g FROM prev),
loci AS (
  SELECT contig, g, min(ref_start) AS locus_start, max(e) AS locus_end,
         CAST(sum(n) AS BIGINT) AS n_alignments, CAST(sum(np) AS BIGINT) AS n_primary
  FROM grp GROUP BY contig, g)
SELECT CAST(row_number() OVER (ORDER BY c.contig_order NULLS LAST, l.contig, l.locus_start) - 1 AS BIGINT)
         AS locus_id,
       l.contig, l.locus_start, l.locus_end, l.n_alignments, l.n_primary
FROM loci l LEFT JOIN contigs c ON c.contig = l.contig
"""

# Each mapped row with its locus, joining the summary back on position.
LOCUS_ASSIGNMENT_SQL = f"""
WITH mapped AS ({MAPPED_ALIGNMENTS_SQL}),
summary AS ({LOCUS_SUMMARY_SQL})
SELECT m.qname, m.flag, m.contig, m.ref_start, m.ref_end, m.cigar, s.locus_id
FROM mapped m JOIN summary s
  ON s.contig = m.contig AND m.ref_start BETWEEN s.locus_start AND s.locus_end
"""

LOCUS_NUMBERING_SQL = """
SELECT n.locus_id,
       CAST(row_number() OVER (ORDER BY c.contig_order NULLS LAST, n.contig, n.locus_start,
                                        n.locus_end, n.locus_id) - 1 AS BIGINT) AS new_id
FROM locus_nodes n LEFT JOIN contigs c ON c.contig = n.contig
"""


def _summary_for_gap(gap: int) -> str:
    return LOCUS_SUMMARY_SQL.replace("ref_start - before > 100", f"ref_start - before > {int(gap)}")


# Reference SQL (DuckDB) of the gap sweep: the summary once per gap.
LOCUS_GAP_SWEEP_SQL = "\nUNION ALL\n".join(
    f"""SELECT {g} AS max_gap, CAST(count(*) AS BIGINT) AS n_loci,
       CAST(coalesce(max(n_alignments), 0) AS BIGINT) AS max_alignments,
       CAST(coalesce(max(locus_end - locus_start), 0) AS BIGINT) AS max_span
FROM ({_summary_for_gap(g)})"""
    for g in (0, 50, 100, 500, 1000)
)
