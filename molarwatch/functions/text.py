"""Text normalisation shared by duplicate detection, validation and previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII white space, the four information
# separators U+001C-U+001F, NEL, NBSP, OGHAM SPACE MARK, U+2000-U+200A, LINE and PARAGRAPH
# SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalise_text(c) -> Column:
    """Lower-case, collapse every white-space run to one space and trim; null becomes ''."""
    collapsed = F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), f"{WHITESPACE_CLASS}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def preview(c, n: int) -> Column:
    """First ``n`` characters of a text; null stays null."""
    return F.substring(_col(c), 1, n)


def is_blank(c) -> Column:
    """True when the text is null or empty after stripping white space."""
    return _col(c).isNull() | (F.length(strip_unicode(c)) == 0)
