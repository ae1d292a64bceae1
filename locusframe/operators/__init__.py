"""DataFrame operators: loci, locus graph, sharding, intervals, expression and reports."""
