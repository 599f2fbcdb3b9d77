"""String expressions used to render signals and articles as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"
ELLIPSIS = "…"

# Line boundaries, as Python's str.splitlines knows them: CR LF first, then the
# single characters LF, CR, VT, FF, FS, GS, RS, NEL, LINE SEPARATOR and
# PARAGRAPH SEPARATOR.
LINE_BREAK_PATTERN = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"

# A trailing run of Unicode white space (non-breaking space included), dots,
# hyphens, en dashes and em dashes.
TRAILING_MARKS_PATTERN = "(?U)[\\s.\\-\u2013\u2014]+\\z"


def is_blank(c: Column) -> Column:
    """Null or the empty string; white space counts as content."""
    return c.isNull() | (c == F.lit(""))


def non_empty(c: Column) -> Column:
    """The value, or null when it is the empty string."""
    return F.when(c != F.lit(""), c)


def first_non_empty(*cols: Column) -> Column:
    return F.coalesce(*[non_empty(c) for c in cols])


def fixed_decimals(x: Column, digits: int) -> Column:
    """``x`` with ``digits`` decimals, half up on its shortest decimal form; 'n/a' when null."""
    return F.when(x.isNull(), F.lit(NOT_AVAILABLE)).otherwise(
        F.format_string(f"%.{digits}f", x)
    )


def signed_percent(x: Column) -> Column:
    """A fraction as a signed percentage with two decimals, such as '+0.60%'; 'n/a' when null."""
    return F.when(x.isNull(), F.lit(NOT_AVAILABLE)).otherwise(
        F.format_string("%+.2f%%", x * F.lit(100.0))
    )


def capitalize_first(s: Column) -> Column:
    """Upper-case only the first character; the rest stays as it is."""
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 2147483647))


def strip_trailing_marks(s: Column) -> Column:
    return F.regexp_replace(s, TRAILING_MARKS_PATTERN, "")


def cut(text: Column, limit: int) -> Column:
    """The first ``limit`` characters followed by an ellipsis, or the whole text when it fits."""
    return F.when(
        F.length(text) > F.lit(limit),
        F.concat(F.substring(text, 1, limit), F.lit(ELLIPSIS)),
    ).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split at line boundaries; a final boundary adds no empty line."""
    parts = F.split(text, LINE_BREAK_PATTERN, -1)
    return F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def indent_lines(text: Column, prefix: str = "    ") -> Column:
    """Prefix every line of ``text`` and join the lines with LF."""
    return F.array_join(
        F.transform(split_lines(text), lambda line: F.concat(F.lit(prefix), line)), "\n"
    )
