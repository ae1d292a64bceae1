"""Writing new expression values into GTF text leaves all other text as it was."""

from __future__ import annotations

from pyspark.sql import functions as F

from locusframe.functions.gtf import rewrite_expression
from locusframe.operators.expression import merge_gtfs
from locusframe.schemas import GTF_LINES

LINES = {
    'c\tx\ttranscript\t1\t9\t.\t+\t.\tgene_id "g"; FPKM "2"; TPM "3";': 'c\tx\ttranscript\t1\t9\t.\t+\t.\tgene_id "g"; FPKM "1.500000"; TPM "0.250000";',
    'FPKM  "2"; TPM\t "3"; ref_FPKM "7"': 'FPKM  "1.500000"; TPM\t "0.250000"; ref_FPKM "7"',
    'gene_id "g";FPKM "2"; cov "4"': 'gene_id "g";FPKM "1.500000"; cov "4"',
    'exon_number "1"; cov "4"': 'exon_number "1"; cov "4"',
}


def test_only_the_values_change(spark):
    rows = spark.createDataFrame([(k,) for k in LINES], "line string")
    got = rows.select("line", rewrite_expression("line", F.lit(1.5), F.lit(0.25)).alias("new")).collect()
    assert {r.line: r.new for r in got} == LINES


def test_values_that_are_no_numbers_stay(spark):
    lines = ['a "1"; FPKM "nan"; TPM "10"', 'FPKM "-"; TPM ""', 'FPKM "4"; TPM "inf"']
    table = spark.createDataFrame([(0, i, line) for i, line in enumerate(lines)], GTF_LINES)
    sizes = spark.createDataFrame([(0, 5)], "shard_id bigint, size bigint")
    got = {r.line_no: r.line for r in merge_gtfs(table, sizes).collect()}
    assert got == {0: 'a "1"; FPKM "nan"; TPM "10.000000"', 1: 'FPKM "-"; TPM ""', 2: 'FPKM "4.000000"; TPM "inf"'}
