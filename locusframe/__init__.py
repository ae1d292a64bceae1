"""locusframe: RNA-seq alignment analytics as Spark DataFrame jobs.

The package cuts a set of aligned reads into genomic loci, links loci that
share multi-mapped reads, finds the connected components of that graph,
spreads whole components over balanced shards, quantifies each shard (with a
built-in model or an external assembler) and merges the per-shard expression
values back into whole-sample FPKM and TPM.

Every operator is a plain function from DataFrames to DataFrames so that
Catalyst sees one declarative plan:

* ``locusframe.functions`` - column expressions (flags, CIGAR, tags, GTF text).
* ``locusframe.sources``   - SAM, BAM and GTF readers and writers.
* ``locusframe.operators`` - loci, graph, sharding, intervals, expression.
* ``locusframe.plans``     - named jobs that read a folder of tables.
* ``locusframe.streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
