"""Text normalization as Spark column expressions.

Everything here compiles to built-in JVM expressions (``trim``, ``lower``,
``translate``, ``regexp_replace``), so it stays inside whole-stage code
generation and never ships rows to Python.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precomposed characters are looked up in the Basic Multilingual Plane.
_PLANE = range(0x00C0, 0x10000)


def _accent_table() -> tuple[str, str]:
    """Map every precomposed letter to its base letter.

    The table is derived from Unicode canonical decomposition (NFD): a
    character qualifies when it decomposes into one base character followed
    by nonspacing marks only (Latin, Greek, Cyrillic and other accented
    letters). Letters such as 'ß' or 'ø' have no canonical decomposition and
    stay as they are, exactly as NFD leaves them.
    """
    src, dst = [], []
    for cp in _PLANE:
        if 0xD800 <= cp <= 0xDFFF:
            continue
        decomposed = unicodedata.normalize("NFD", chr(cp))
        if len(decomposed) < 2 or unicodedata.category(decomposed[0]) == "Mn":
            continue
        if all(unicodedata.category(m) == "Mn" for m in decomposed[1:]):
            src.append(chr(cp))
            dst.append(decomposed[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def strip_accents(c: Column) -> Column:
    """Remove accents as NFD does: fold precomposed letters, drop combining marks.

    Precomposed letters ('ç') are mapped to their base letter and any
    combining marks already present in decomposed text ('c' + U+0327) are
    dropped, so both Unicode forms give the same result.
    """
    return F.regexp_replace(F.translate(c, _ACCENTED, _BASE), r"\p{Mn}+", "")


def normalize_label(c: Column) -> Column:
    """Comparable form of a free-text label: trimmed, lower case, no accents.

    NULL, or text that is empty after trimming, gives NULL.
    """
    folded = strip_accents(F.lower(F.trim(c)))
    return F.when(folded != "", folded)


def normalize_place(c: Column) -> Column:
    """Place names compared without regard to case or blanks; accents kept."""
    return F.lower(F.regexp_replace(F.trim(c), " +", " "))


def category_class(category: Column) -> Column:
    """Bucket a ride category into 'negocio', 'pessoal', 'other' or 'none'."""
    label = normalize_label(category)
    return (
        F.when(label.isNull(), F.lit("none"))
        .when(label.isin("negocio", "pessoal"), label)
        .otherwise(F.lit("other"))
    )


def normalize_location(c: Column) -> Column:
    """Sensor location for grouping: trimmed, lower case, accents removed."""
    return strip_accents(F.lower(F.trim(c)))
