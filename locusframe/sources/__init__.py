"""Readers and writers: SAM text, BAM binary, GTF text and the alignment store."""
