"""Preparing text corpora for training language models: duplicates, packing, counting,
toxicity, scoring, search, mixing and personal data.

Each module holds one operator, which takes DataFrames, and one ready-made job
``(spark, data_dir)`` that applies it to the tables of a folder.
"""
