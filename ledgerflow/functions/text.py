"""Text clean-up expressions shared by every job.

Spark's ``trim`` removes only the ASCII space, while bank text carries tabs,
no-break spaces and other Unicode blanks around names and categories. These
helpers strip the same set of characters that Python's ``str.strip()`` treats
as white space, so a name typed with a trailing tab matches the same name
without it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point for which Python's str.isspace() is true: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators,
# space, next line, no-break space, Ogham space mark, the en/em space family
# U+2000 to U+200A, line separator, paragraph separator, narrow no-break space,
# medium mathematical space and the ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove all leading and trailing white space, keeping inner text as is."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_category(c: Column | str) -> Column:
    """Lower-case a category and strip its outer white space (budget keys)."""
    return strip_outer(F.lower(_col(c)))


def is_blank_or_null(c: Column | str) -> Column:
    """True for null or the empty string; a single space is a value."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))
