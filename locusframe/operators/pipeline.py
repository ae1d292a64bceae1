"""The sharding pipeline: alignments to loci, components, shards and labels.

``label_reads`` runs the whole chain once and returns every intermediate
table, so jobs that need several of them share one plan:

1. loci (and, lazily, a map from each mapped ``(contig, ref_start)`` to its
   locus);
2. star edges from multi-mapped read names (only those rows look up their
   locus);
3. connected components of the locus graph;
4. component weights (primary counts) and their balanced shards;
5. per-locus labels, attached to every mapped read.

Reads find their locus with :func:`locusframe.operators.loci.with_locus`:
a size-checked broadcast of the loci cut into bins, so the reads are not
shuffled; only when the loci are too many does it fall back to an
equi-join on ``(contig, ref_start)``, where a hot position is a skewed key
on the read side only, which adaptive execution splits.  Per-locus tables
are checkpointed because several later stages read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusframe.functions.alignment import is_multimapped
from locusframe.operators.graph import connected_components, multimapped_memberships, star_edges
from locusframe.operators.loci import (
    DEFAULT_MAX_GAP,
    DEFAULT_TILE_SIZE,
    check_max_gap,
    mapped_alignments,
    position_loci,
    with_locus,
)
from locusframe.operators.sharding import (
    DEFAULT_HEAD,
    DEFAULT_SHARDS,
    balanced_shards,
    check_shards,
    locus_labels,
    shard_sizes,
)
from locusframe.session import cut_lineage


@dataclass
class LabelledReads:
    """Every table of one sharding run."""

    mapped: DataFrame
    position_map: DataFrame
    loci: DataFrame
    edges: DataFrame
    components: DataFrame
    weights: DataFrame
    shards: DataFrame
    labels: DataFrame
    labelled: DataFrame
    num_shards: int

    def sizes(self) -> DataFrame:
        """Primary mapped alignments per shard ``0..k-1``."""
        return shard_sizes(self.loci, self.labels, self.num_shards)


def component_weights(components: DataFrame, loci: DataFrame) -> DataFrame:
    """``component_id, weight, n_loci``: primary counts summed over each component's loci."""
    return (
        components.join(loci.select("locus_id", "n_primary"), "locus_id")
        .groupBy("component_id")
        .agg(F.sum("n_primary").cast("bigint").alias("weight"), F.count(F.lit(1)).alias("n_loci"))
    )


def locus_graph(
    alignments: DataFrame,
    contigs: DataFrame | None,
    max_gap: int = DEFAULT_MAX_GAP,
    tile_size: int = DEFAULT_TILE_SIZE,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """``(mapped, position_map, loci, star edges)`` for the alignments."""
    check_max_gap(max_gap)
    mapped = mapped_alignments(alignments)
    position_map, loci = position_loci(alignments, contigs, max_gap, tile_size)
    loci = cut_lineage(loci)
    multi = mapped.filter(is_multimapped()).select("qname", "contig", "ref_start", "tags")
    edges = star_edges(with_locus(multi, loci, position_map))
    return mapped, position_map, loci, edges


def multimapped_tagged(alignments: DataFrame, position_map: DataFrame, loci: DataFrame) -> DataFrame:
    """Mapped multi-mapped rows with their ``locus_id`` (the only rows that make edges)."""
    multi = mapped_alignments(alignments).filter(is_multimapped()).select("qname", "contig", "ref_start", "tags")
    return with_locus(multi, loci, position_map)


def label_reads(
    alignments: DataFrame,
    contigs: DataFrame | None,
    max_gap: int = DEFAULT_MAX_GAP,
    num_shards: int = DEFAULT_SHARDS,
    head: int = DEFAULT_HEAD,
    tile_size: int = DEFAULT_TILE_SIZE,
) -> LabelledReads:
    """Run loci, graph, components and sharding; label every mapped row."""
    check_max_gap(max_gap)
    check_shards(num_shards)
    mapped, position_map, loci, edges = locus_graph(alignments, contigs, max_gap, tile_size)
    components = cut_lineage(connected_components(loci, edges))
    weights = cut_lineage(component_weights(components, loci))
    shards = cut_lineage(balanced_shards(weights, num_shards, head))
    labels = locus_labels(components, shards)
    labelled = with_locus(mapped, loci, position_map, labels)
    return LabelledReads(
        mapped=mapped,
        position_map=position_map,
        loci=loci,
        edges=edges,
        components=components,
        weights=weights,
        shards=shards,
        labels=labels,
        labelled=labelled,
        num_shards=int(num_shards),
    )


def locus_memberships(alignments: DataFrame, contigs: DataFrame | None, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Distinct ``(qname, locus_id)`` of multi-mapped mapped rows."""
    check_max_gap(max_gap)
    position_map, loci = position_loci(alignments, contigs, max_gap)
    return multimapped_memberships(multimapped_tagged(alignments, position_map, loci))


def _pipeline_sql() -> str:
    """DuckDB CTEs ``mapped, summary, tagged, members, links, comp, weights, shards, labels``."""
    from locusframe.operators.graph import GRAPH_COMPONENTS_SQL
    from locusframe.operators.loci import LOCUS_SUMMARY_SQL, MAPPED_ALIGNMENTS_SQL
    from locusframe.operators.records import NH_SQL
    from locusframe.operators.sharding import BALANCED_SHARDS_SQL

    components = GRAPH_COMPONENTS_SQL.replace("locus_nodes", "summary").replace("locus_links", "links")
    shards = BALANCED_SHARDS_SQL.replace("FROM component_weights", "FROM weights")
    return f"""
WITH RECURSIVE
mapped AS ({MAPPED_ALIGNMENTS_SQL}),
summary AS ({LOCUS_SUMMARY_SQL}),
tagged AS (
  SELECT m.*, {NH_SQL.replace('tags', 'm.tags')} AS nh, s.locus_id
  FROM mapped m JOIN summary s ON s.contig = m.contig AND m.ref_start BETWEEN s.locus_start AND s.locus_end),
members AS (SELECT DISTINCT qname, locus_id FROM tagged WHERE coalesce(nh > 1, false)),
links AS (
  SELECT m.locus_id AS src, x.mn AS dst
  FROM members m JOIN (SELECT qname, min(locus_id) AS mn FROM members GROUP BY qname) x USING (qname)
  WHERE m.locus_id <> x.mn),
comp AS ({components}),
weights AS (
  SELECT c.component_id, CAST(sum(s.n_primary) AS BIGINT) AS weight, CAST(count(*) AS BIGINT) AS n_loci
  FROM comp c JOIN summary s USING (locus_id) GROUP BY c.component_id),
shards AS ({shards}),
labels AS (SELECT c.locus_id, c.component_id, sh.shard_id FROM comp c JOIN shards sh USING (component_id))
"""


# Reference SQL (DuckDB) of the pipeline queries, with max_gap = 100, k = 10, head = 1024.
PIPELINE_SQL = _pipeline_sql()
MULTIMAP_LOCUS_SETS_SQL = PIPELINE_SQL + """
SELECT qname, list_sort(list(DISTINCT locus_id)) AS locus_ids, CAST(count(DISTINCT locus_id) AS INTEGER) AS n_loci
FROM tagged WHERE coalesce(nh > 1, false) GROUP BY qname
"""
LOCUS_EDGES_SQL = PIPELINE_SQL + """
SELECT DISTINCT a.locus_id AS src, b.locus_id AS dst
FROM members a JOIN members b ON a.qname = b.qname AND a.locus_id < b.locus_id
"""
MULTIMAP_HIT_HISTOGRAM_SQL = PIPELINE_SQL + """
SELECT CAST(n AS INTEGER) AS n_loci, CAST(count(*) AS BIGINT) AS n_names, CAST(count(*) * n * (n - 1) / 2 AS BIGINT) AS n_edges
FROM (SELECT qname, count(*) AS n FROM members GROUP BY qname) GROUP BY n
"""
LOCUS_COMPONENTS_SQL = PIPELINE_SQL + "SELECT locus_id, component_id FROM comp"
COMPONENT_WEIGHT_TOTALS_SQL = PIPELINE_SQL + "SELECT component_id, weight, n_loci FROM weights"
SHARD_ASSIGNMENT_SQL = PIPELINE_SQL + "SELECT component_id, shard_id FROM shards"
LABEL_ALIGNMENTS_SQL = PIPELINE_SQL + """
SELECT t.qname, t.flag, t.contig, t.ref_start, t.cigar, t.locus_id, l.component_id, l.shard_id
FROM tagged t JOIN labels l USING (locus_id)
"""
ALIGNMENT_SHARD_SIZES_SQL = PIPELINE_SQL + """
SELECT CAST(r.i AS INTEGER) AS shard_id, CAST(count(p.shard_id) AS BIGINT) AS size
FROM range(10) r(i)
LEFT JOIN (SELECT l.shard_id FROM tagged t JOIN labels l USING (locus_id) WHERE t.flag & 2304 = 0) p
  ON p.shard_id = r.i
GROUP BY r.i
"""
SHARD_PARTITIONING_SQL = PIPELINE_SQL + """
SELECT l.shard_id,
       CAST(row_number() OVER (PARTITION BY l.shard_id ORDER BY c.contig_order NULLS LAST, t.contig, t.ref_start,
                                t.qname, t.flag, t.cigar) AS BIGINT) AS pos,
       t.qname, t.flag, t.contig, t.ref_start, t.cigar
FROM tagged t JOIN labels l USING (locus_id) LEFT JOIN contigs c ON c.contig = t.contig
"""


def _sharded_sam_sql() -> str:
    from locusframe.sources.sam_text import SAM_RECORD_SQL

    return PIPELINE_SQL + f""",
hdr AS (
  SELECT 1 AS n, '@HD' || chr(9) || 'VN:1.6' || chr(9) || 'SO:coordinate' AS line
  UNION ALL
  SELECT 1 + row_number() OVER (ORDER BY contig_order, contig),
         '@SQ' || chr(9) || 'SN:' || contig || chr(9) || 'LN:' || CAST(length AS VARCHAR)
  FROM contigs),
recs AS (
  SELECT shard_id,
         row_number() OVER (PARTITION BY shard_id ORDER BY contig_order NULLS LAST, contig, ref_start, qname, flag,
                            cigar, line) AS r,
         line
  FROM (SELECT t.contig, t.ref_start, t.qname, t.flag, t.cigar, l.shard_id, c.contig_order,
               {SAM_RECORD_SQL.replace("qname,", "t.qname,").replace("(flag", "(t.flag").replace("contig,", "t.contig,")
                 .replace("(contig", "(t.contig").replace("= contig", "= t.contig").replace("ref_start", "t.ref_start")
                 .replace("(cigar", "(t.cigar")} AS line
        FROM tagged t JOIN labels l USING (locus_id) LEFT JOIN contigs c ON c.contig = t.contig))
SELECT CAST(s.i AS INTEGER) AS shard_id, CAST(h.n AS BIGINT) AS line_no, h.line FROM range(10) s(i), hdr h
UNION ALL
SELECT CAST(shard_id AS INTEGER), CAST(r + (SELECT count(*) FROM hdr) AS BIGINT), line FROM recs
"""


SHARDED_SAM_EXPORT_SQL = _sharded_sam_sql()
