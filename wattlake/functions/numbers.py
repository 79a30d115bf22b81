"""Strict text-to-number and text-to-boolean conversions.

Each conversion first checks the text against a pattern, so Spark's lenient
casts (``'1d'`` as a double, ``'yes'`` as a boolean) never apply, and a cell
that does not fit gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional sign and digits (64-bit range checked by the cast).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number: optional sign, digits, optional '.' and digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Boolean spellings accepted for true and for false.
TRUE_TOKENS = ["True", "true", "TRUE"]
FALSE_TOKENS = ["False", "false", "FALSE"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c: Column | str) -> Column:
    """Whole-number text to bigint; NULL when it does not fit the pattern or 64 bits."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """Decimal-number text to double; NULL when it does not fit the pattern."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def to_boolean(c: Column | str) -> Column:
    """True/False text (three spellings each) to boolean; anything else NULL."""
    c = _col(c)
    return F.when(c.isin(*TRUE_TOKENS), F.lit(True)).when(c.isin(*FALSE_TOKENS), F.lit(False))


def is_long_text(c: Column | str) -> Column:
    """True when the text is a whole number that fits in 64 bits."""
    return to_long(c).isNotNull()


def is_double_text(c: Column | str) -> Column:
    """True when the text is a decimal number."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_boolean_text(c: Column | str) -> Column:
    """True when the text is one of the boolean spellings."""
    return _col(c).isin(*TRUE_TOKENS, *FALSE_TOKENS)
