"""Amount parsing and formatting.

Statement cells, manual entries and exported documents carry amounts as free
text. The ledger stores whole rupees, so every reader applies one grammar and
truncates toward zero. Formatting produces the three displays the reports use:
plain integers, rupee totals and rupee figures with paise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_outer

# An optional sign, digits with at most one dot (digits may be missing on one
# side of it), and an optional exponent. ASCII digits only.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Typed budget amounts: digits with at most one dot, nothing else.
BUDGET_AMOUNT_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# One digit more than any 64-bit amount has.
BEYOND_RANGE = 20

RUPEE = "₹"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """Free text to whole rupees (bigint), truncated toward zero.

    Plain decimals keep their integer digits exactly, so large values do not
    pass through a double, with an exponent or without. Text
    outside the grammar, or a value outside the 64-bit range, gives null.
    """
    text = strip_outer(_col(c))
    ok = text.rlike(AMOUNT_PATTERN)
    has_exp = text.rlike("[eE]")
    # Integer part of a plain decimal: '-12.9' -> '-12', '.5' -> '', '+5.' -> '+5'.
    int_part = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    int_digits = F.when(int_part.rlike("[0-9]"), int_part).otherwise(F.lit("0"))
    plain = int_digits.try_cast("bigint")
    # With an exponent the dot moves within the digits, so that nothing is rounded on the way.
    # Digits count from the first that isn't zero: no text is too long to read.
    fraction = F.regexp_extract(text, r"\.([0-9]*)", 1)
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    beyond = F.when(exponent.startswith("-"), -(1 << 40)).otherwise(1 << 40)
    whole = F.regexp_replace(int_part, "[+-]", "")
    digits = F.concat(whole, fraction)
    leading = F.length(F.regexp_extract(digits, "^(0*)", 1))
    ahead = F.length(whole) - leading + F.coalesce(exponent.try_cast("bigint"), beyond)
    ahead = F.greatest(F.lit(0), F.least(F.lit(BEYOND_RANGE), ahead)).cast("int")
    significant = F.regexp_replace(digits, "^0+", "")
    moved = F.when(digits.rlike("[1-9]"), F.rpad(significant, ahead, F.lit("0"))).otherwise(F.lit("0"))
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    scientific = F.concat(sign, F.when(moved == "", F.lit("0")).otherwise(moved)).try_cast("bigint")
    return F.when(ok & ~has_exp, plain).when(ok & has_exp, scientific)


def is_budget_amount_text(c: Column | str) -> Column:
    """True when typed budget text is digits with at most one dot."""
    return F.coalesce(_col(c).rlike(BUDGET_AMOUNT_PATTERN), F.lit(False))


def format_plain(c: Column | str) -> Column:
    """Integer as text, the empty string for null."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def format_rupees(c: Column | str, decimals: int = 0) -> Column:
    """'₹1,234' (decimals=0) or '₹1,234.00' (decimals=2); null stays null.

    ``format_number`` groups by thousands with a fixed US locale, so the
    output does not depend on the machine's locale; the minus sign follows
    the rupee symbol.
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.lit(RUPEE), F.format_number(c, decimals)))
