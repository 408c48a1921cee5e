"""Text cleaning and name match keys."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with marks and their plain forms, position by position: all that Unicode
# takes apart into an ASCII letter and marks, and those with a stroke, which it leaves whole.
_PARTS = {chr(code): unicodedata.normalize("NFD", chr(code))[0] for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))}
_PARTS = {letter: plain for letter, plain in _PARTS.items() if plain.isascii()} | dict(zip("øØłŁđĐħĦŧŦı", "oOlLdDhHtTi"))
ACCENTED, PLAIN = "".join(_PARTS), "".join(_PARTS.values())

# Trade and legal words dropped from the strong company-name key.
LEGAL_WORDS = ("ltda", "me", "eireli", "sa", "epp", "loja", "store", "oficial")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c: str | Column) -> Column:
    """Accented Latin letters to plain ones; any leftover combining mark removed."""
    return F.regexp_replace(F.translate(col(c), ACCENTED, PLAIN), r"\p{M}+", "")


def squish(c: str | Column) -> Column:
    """Trim every kind of whitespace at both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, NULL when nothing is left."""
    return F.nullif(squish(c), F.lit(""))


def fold(c: str | Column) -> Column:
    """Lower-cased, accent-free, trimmed text (may be empty)."""
    return squish(F.lower(strip_accents(c)))


def light_key(c: str | Column) -> Column:
    """Light match key: lower case, no accents, trimmed; blank is NULL."""
    return F.nullif(fold(c), F.lit(""))


def strong_key(c: str | Column, words: Iterable[str] = LEGAL_WORDS) -> Column:
    """Strong match key: the light key without punctuation and without the
    given whole words, spaces collapsed; blank is NULL."""
    k = F.regexp_replace(fold(c), r"[^a-z0-9 ]", " ")
    pattern = r"\b(" + "|".join(words) + r")\b"
    k = F.regexp_replace(k, pattern, " ")
    k = F.regexp_replace(k, r"\s+", " ")
    return F.nullif(squish(k), F.lit(""))


def upper_clean(c: str | Column) -> Column:
    """Trimmed upper-case text for status codes."""
    return F.upper(squish(c))


def contains_folded(c: str | Column, needle: str) -> Column:
    """Case- and accent-blind substring test; NULL text never matches."""
    return F.coalesce(F.contains(fold(c), F.lower(strip_accents(F.lit(needle)))), F.lit(False))
