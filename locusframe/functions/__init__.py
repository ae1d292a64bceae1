"""Column expressions: alignment flags, CIGAR and tags, GTF attributes, text repairs."""
