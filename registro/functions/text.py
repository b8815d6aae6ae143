"""Text normalisation: accent folding, case, white space."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _folding_table() -> tuple[str, str]:
    """Precomposed Latin letters and the base letter each decomposes to.

    Built by rule from Unicode decomposition over the Latin-1 supplement and
    the Latin extended blocks, so ``translate`` can strip accents on the JVM.
    """
    src, dst = [], []
    for block in (range(0x00C0, 0x0250), range(0x1E00, 0x1F00)):
        for cp in block:
            ch = chr(cp)
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _folding_table()

# White space as the register writes it, the no-break space included.
SPACE_RUN = r"[\s\u00a0\u2007\u202f\u3000]+"


def fold_accents(text: Column) -> Column:
    """Remove diacritics: precomposed letters map to their base letter and
    stray combining marks are dropped."""
    return F.regexp_replace(F.translate(text, _FOLD_FROM, _FOLD_TO), r"\p{M}+", "")


def squash_spaces(text: Column) -> Column:
    """Trim and turn every run of white space into one space."""
    return F.trim(F.regexp_replace(text, SPACE_RUN, " "))


def normalise(text: Column) -> Column:
    """Accent-, case- and spacing-insensitive form used for searching."""
    return squash_spaces(F.lower(fold_accents(text)))


def normalise_literal(term: str) -> str:
    """The same normalisation applied to a search term on the driver."""
    decomposed = unicodedata.normalize("NFD", term)
    stripped = "".join(c for c in decomposed if not unicodedata.combining(c))
    return " ".join(stripped.lower().split())


def contains_any(text: Column, keywords: list[str]) -> Column:
    """True when ``text`` contains one of the keywords as a substring."""
    if not keywords:
        raise ValueError("at least one keyword is needed")
    cond = None
    for kw in keywords:
        c = text.contains(kw)
        cond = c if cond is None else (cond | c)
    return cond


def zero_pad(number: Column, width: int) -> Column:
    """An integer written in decimal, left-padded with zeros to ``width``
    characters; longer values are kept whole, never cut."""
    text = number.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))
