"""Text repairs for SAM lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing spaces, tabs and carriage returns, and inner runs of blanks.
EDGE_BLANKS_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+$"
INNER_BLANKS_PATTERN = r"[ \t]+"


def normalize_delimiters(line: Column | str = "line") -> Column:
    """Trim a line and turn every run of spaces or tabs into one tab.

    Opt-in repair for SAM text written with blanks instead of tabs; it also
    splits tag values that contain spaces.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, EDGE_BLANKS_PATTERN, ""), INNER_BLANKS_PATTERN, "\t")
