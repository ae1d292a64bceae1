"""Column expressions over GTF text lines.

A GTF line has nine tab-separated fields; the ninth holds ``key "value";``
attributes.  Expression values live in the attributes keyed exactly ``FPKM``
and ``TPM``; a longer key such as ``ref_FPKM`` never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent-form number, as written by assemblers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Leading or trailing white space (space, tab, CR, LF, VT, FF).
OUTER_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attribute_pattern(key: str) -> str:
    """Regex for ``key "value"`` where the key starts the field or follows a blank or ``;``.

    Group 1 is the prefix and group 2 the quoted value.
    """
    return rf'(^|[\s;]){key}\s+"([^"]*)"'


def strip(line: Column | str) -> Column:
    """Remove leading and trailing white space, as ``str.strip`` does."""
    return F.regexp_replace(_col(line), OUTER_SPACE_PATTERN, "")


def is_blank(line: Column | str) -> Column:
    return strip(line) == ""


def starts_with_hash(line: Column | str) -> Column:
    return _col(line).startswith("#")


def is_content_line(line: Column | str = "line") -> Column:
    """Not blank after stripping, and the first character is not ``#``."""
    return ~is_blank(line) & ~starts_with_hash(line)


def parse_number(text: Column) -> Column:
    """A double when ``text`` is a decimal or exponent-form number, else null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def attribute_text(line: Column | str, key: str) -> Column:
    """Quoted value of the first attribute keyed exactly ``key``; null when absent."""
    pattern = attribute_pattern(key)
    return F.when(
        _col(line).rlike(pattern), F.regexp_extract(_col(line), pattern, 2)
    )


def has_attribute(line: Column | str, key: str) -> Column:
    return F.coalesce(_col(line).rlike(attribute_pattern(key)), F.lit(False))


def fpkm(line: Column | str = "line") -> Column:
    return parse_number(attribute_text(line, "FPKM"))


def tpm(line: Column | str = "line") -> Column:
    return parse_number(attribute_text(line, "TPM"))


def format_six(value: Column) -> Column:
    """Fixed notation with six decimals, rounding half to even (0.0078125 -> 0.007812); null stays null."""
    return F.when(value.isNotNull(), F.format_string("%.6f", F.bround(value, 6)))


def replace_attribute(line: Column, key: str, value: Column) -> Column:
    """Put ``value`` (already text) into the quotes of the ``key`` attribute and leave the rest as it is.

    Lines without the attribute, or with a null value, are returned unchanged.
    """
    pattern = rf'((?:^|[\s;]){key}\s+")[^"]*"'
    replaced = F.regexp_replace(line, F.lit(pattern), F.concat(F.lit("$1"), value, F.lit('"')))
    return F.when(value.isNotNull(), replaced).otherwise(line)


def rewrite_expression(line: Column | str, new_fpkm: Column, new_tpm: Column) -> Column:
    """Strip the line and write the new FPKM and TPM with six decimals."""
    stripped = strip(line)
    with_fpkm = replace_attribute(stripped, "FPKM", format_six(new_fpkm))
    return replace_attribute(with_fpkm, "TPM", format_six(new_tpm))


def field(line: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) tab-separated field of a line, null when missing."""
    return F.try_element_at(F.split(_col(line), "\t"), F.lit(index + 1))


def attributes(text: Column | str) -> Column:
    """Ordered ``key "value";`` items as ``array<struct<key,value>>``; repeated keys kept."""
    items = F.regexp_extract_all(_col(text), F.lit(r'([^\s;"]+)\s+"([^"]*)"'), 0)
    return F.transform(
        items,
        lambda item: F.struct(
            F.regexp_extract(item, r'^([^\s;"]+)', 1).alias("key"),
            F.regexp_extract(item, r'"([^"]*)"$', 1).alias("value"),
        ),
    )
