"""String normalisation shared by symbol lists, trades and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\v\f\r"


def stripped(c: Column) -> Column:
    """Text without surrounding white space of any kind."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def norm_symbol(c: Column) -> Column:
    """Trimmed, upper-cased text; blank becomes NULL."""
    t = F.upper(stripped(c))
    return F.when(F.length(t) > 0, t)


def norm_code(c: Column) -> Column:
    """Trimmed, upper-cased code such as a trade side (blank kept blank)."""
    return F.upper(stripped(c))


def blank(c: Column) -> Column:
    """True when NULL or only white space."""
    return c.isNull() | (F.length(stripped(c)) == 0)
