"""Column expressions for text rules that differ from Spark's defaults.

Database text comparisons ignore case and trailing spaces, LIKE patterns use
``%`` and ``_``, names are quoted with brackets, binary ids are shown as ``0x``
hex, and the classic ``Mon dd yyyy hh:miAM`` time style pads with spaces. All of
these are built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c) -> Column:
    """Key for comparisons that ignore case and trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


@lru_cache(maxsize=1)
def _accented() -> tuple[str, str]:
    """Every character whose canonical decomposition is one other character and combining marks, and that other one."""
    found = []
    for c in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.decomposition(c) and unicodedata.category(c)[0] != "M":
            plain = "".join(x for x in unicodedata.normalize("NFD", c) if unicodedata.category(x)[0] != "M")
            if len(plain) == 1 and plain != c:
                found.append((c, plain))
    return "".join(c for c, _ in found), "".join(p for _, p in found)


def without_accents(c) -> Column:
    """The text without accents, which are the combining marks of its canonical decomposition.

    So é becomes e, whether written as one character or as two, while ø stays. Korean
    syllables stay as they are written.
    """
    return F.regexp_replace(F.translate(_col(c), *_accented()), r"\p{M}+", "")


def like_ci(c, pattern: str) -> Column:
    """LIKE with ``%`` and ``_`` wildcards, ignoring case, over the whole text.

    Spark's ``ilike`` already treats line breaks as ordinary characters, so a
    pattern matches across the lines of a statement. A backslash stands for
    itself, as in file paths.
    """
    return _col(c).ilike(pattern.replace("\\", "\\\\"))


def quote_name(c) -> Column:
    """Bracket-quote an identifier, doubling any closing bracket inside it."""
    return F.concat(F.lit("["), F.replace(_col(c), F.lit("]"), F.lit("]]")), F.lit("]"))


def binary_hex(c) -> Column:
    """Binary value as ``0x`` plus two upper-case hex digits per byte; null stays null."""
    b = _col(c)
    return F.when(b.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("0x"), F.upper(F.hex(b))))


def classic_datetime(c) -> Column:
    """Format a timestamp as ``Mon dd yyyy hh:miAM`` with space-padded day and hour."""
    t = _col(c)
    return F.concat(
        F.date_format(t, "MMM "),
        F.lpad(F.dayofmonth(t).cast("string"), 2, " "),
        F.date_format(t, " yyyy "),
        F.lpad(F.date_format(t, "h"), 2, " "),
        F.date_format(t, ":mma"),
    )


def iso_seconds(c) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def wall_clock(value) -> Column:
    """A zone-less timestamp literal from a datetime, date or text, untouched by any time zone.

    ``lit(datetime)`` goes through the Python process's zone and the session's
    zone; building the literal from its text keeps the wall-clock value as given.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else str(value)
    return F.lit(text).cast("timestamp_ntz")
