"""Structured Streaming jobs: restartable ingest, incremental loci and GTF merge."""
