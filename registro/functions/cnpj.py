"""CNPJ check digits (modulus 11), computed with column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus-11 weights of the first and second check digit, over the 8 root
# digits and 4 site-number digits (the second also weighs the first digit).
FIRST_DIGIT_WEIGHTS = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
SECOND_DIGIT_WEIGHTS = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]


def _digit(value: Column, position: int, width: int) -> Column:
    """Digit ``position`` (0 = most significant) of ``value`` written with
    ``width`` digits, zero-padded."""
    return F.call_function("div", value, F.lit(10 ** (width - 1 - position))) % 10


def _check(total: Column) -> Column:
    """11 less the remainder, with 0 for remainders 0 and 1.  Written so that ``total``
    stands in it once: the second digit's total holds the first digit's."""
    return (11 - total % 11) % 11 % 10


def expected_check_digits(cnpj_basico: Column, cnpj_ordem: Column, cnpj_dv: Column | None = None) -> Column:
    """The two check digits as a number (10 * d1 + d2), or NULL when the root
    has more than 8 digits, the site number more than 4, or any part is negative."""
    digits = [_digit(cnpj_basico, i, 8) for i in range(8)] + [_digit(cnpj_ordem, i, 4) for i in range(4)]
    d1 = _check(sum((d * w for d, w in zip(digits, FIRST_DIGIT_WEIGHTS)), F.lit(0)))
    d2 = _check(sum((d * w for d, w in zip(digits + [d1], SECOND_DIGIT_WEIGHTS)), F.lit(0)))
    valid = cnpj_basico.between(0, 99_999_999) & cnpj_ordem.between(0, 9_999)
    if cnpj_dv is not None:
        valid = valid & (cnpj_dv >= 0)
    return F.when(valid, (d1 * 10 + d2).cast("bigint"))
