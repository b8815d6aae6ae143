"""Share capital: decimal-comma text to ``decimal(16,2)``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from registro.functions.text import SPACE_RUN

MONEY_TYPE = "decimal(16,2)"

# After every ',' becomes '.', a readable amount is an optional sign and digits
# with at most one '.', ignoring surrounding white space.
_READABLE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def parse_money(text: Column) -> Column:
    """Parse decimal-comma text as money; unreadable or overflowing text is NULL.

    ``'1500,00'`` is 1500.00 and a third decimal rounds half up.  Thousands
    separators are not understood, so ``'1.000,00'`` is NULL, as are ``'N/D'``
    and ``''``.  Built from JVM expressions only, so it stays in generated code.
    """
    dotted = F.regexp_replace(F.translate(text, ",", "."), rf"^{SPACE_RUN}|{SPACE_RUN}$", "")
    return F.when(dotted.rlike(_READABLE), dotted.try_cast(MONEY_TYPE))


def exact_mean(amount: Column) -> Column:
    """Mean of a ``decimal(16,2)`` over non-NULL values, rounded half up to cents.

    An all-NULL group gives NULL.
    """
    return exact_mean_of(F.sum(amount), F.count(amount))


def exact_mean_of(total: Column, count: Column) -> Column:
    """``total / count``, rounded half up to cents; NULL when the count is zero.

    Decimal division keeps only some places, and rounding those again can move a
    value across a half cent, so this counts whole cents."""
    cents = (F.abs(total) * 100).cast("decimal(37,0)")
    count = F.when(count > 0, count)
    rounded = F.call_function("div", 2 * cents + count, 2 * count)
    return (F.signum(total).cast("int") * rounded * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)
