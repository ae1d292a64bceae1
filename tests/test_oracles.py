"""Every named job against its reference SQL in DuckDB, over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duck
from locusframe.operators import bridges as B
from locusframe.operators import coverage as V
from locusframe.operators import graph as G
from locusframe.operators import pipeline as P
from locusframe.operators import quantify as Q
from locusframe.operators import transcripts as T
from locusframe.plans import graph as pg
from locusframe.plans import loci as pl
from locusframe.sources.sam_merge import SAM_MERGE_SQL

# Jobs that run connected components: checked on the small folder and the odd one.
GRAPH = [
    (pg.graph_components, G.GRAPH_COMPONENTS_SQL),
    (pg.graph_component_weights, G.GRAPH_COMPONENT_WEIGHTS_SQL),
    (pg.component_size_histogram, G.COMPONENT_SIZE_HISTOGRAM_SQL),
    (pg.graph_shard_assignment, G.GRAPH_SHARD_ASSIGNMENT_SQL),
    (pg.component_depth, G.COMPONENT_DEPTH_SQL),
    (pg.component_bridges, B.COMPONENT_BRIDGES_SQL),
    (pl.locus_components, P.LOCUS_COMPONENTS_SQL),
    (pl.component_weight_totals, P.COMPONENT_WEIGHT_TOTALS_SQL),
    (pl.shard_assignment, P.SHARD_ASSIGNMENT_SQL),
    (pl.label_alignments, P.LABEL_ALIGNMENTS_SQL),
    (pl.split_pair_report, V.SPLIT_PAIRS_SQL),
    (pl.locus_coverage_profile, V.COVERAGE_PROFILE_SQL),
    (pl.alignment_shard_sizes, P.ALIGNMENT_SHARD_SIZES_SQL),
    (pl.shard_partitioning, P.SHARD_PARTITIONING_SQL),
    (pl.sharded_sam_export, P.SHARDED_SAM_EXPORT_SQL),
    (pl.locus_quantification, Q.LOCUS_QUANTIFICATION_SQL),
    (pl.locus_expression, Q.LOCUS_EXPRESSION_SQL),
]


@pytest.mark.parametrize("job,sql", GRAPH, ids=[j.__name__ for j, _ in GRAPH])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_graph_job_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d, sql))
