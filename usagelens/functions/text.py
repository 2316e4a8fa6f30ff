"""Text rules of the entry form, as Spark column expressions.

Spark's ``trim`` removes only the ASCII space, while the form strips every Unicode white-space
character, so these helpers pass the full character set to ``trim`` explicitly. All of them stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters removed at both ends of form text: the Unicode White_Space property
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F, U+3000) plus the four separators U+001C-U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """The text with white space removed at both ends; NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty after stripping white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def fold(c: Column | str) -> Column:
    """Stripped and Unicode lower-cased text, the comparison form of names."""
    return F.lower(strip_ws(c))


def same_person(actor: Column | str, name: Column | str) -> Column:
    """Ownership test: both present and non-blank, equal ignoring case and outer white space.

    Never NULL: a missing side gives false.
    """
    a, n = _col(actor), _col(name)
    return F.coalesce(~is_blank(a) & ~is_blank(n) & (fold(a) == fold(n)), F.lit(False))


def first_selection(c: Column | str) -> Column:
    """First item of a form selection list, or '' when the list is empty or NULL."""
    return F.coalesce(F.get(_col(c), 0), F.lit(""))
