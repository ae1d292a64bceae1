"""Named jobs: each reads the tables of a data folder and returns one DataFrame.

Every job is a function ``(spark, data_dir) -> DataFrame`` with the default
parameters of the pipeline (``max_gap = 100``, ``k = 10`` shards, a greedy
head of 1,024 components).  Jobs that write output (tables, SAM or GTF
text) write it under the session's checkpoint folder and return what they
wrote, read back.
"""
