"""Text normalisation as native column expressions.

``fold_key`` compares text the way the unique rules and name lookups need:
outer white space removed, case folded and accents removed (canonical
decomposition, then combining marks dropped). The folding table is generated
from the Unicode database by that rule, so it runs as one ``translate`` inside
generated code instead of a Python function per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_mark(ch: str) -> bool:
    return unicodedata.category(ch).startswith("M")


@lru_cache(maxsize=1)
def folding_table() -> tuple[str, str, str, dict[str, str]]:
    """(from, to, dropped, expanded): characters that fold to one letter once case
    and marks are gone map to it, combining marks are dropped, and characters
    such as sharp s fold to several letters. Hangul syllables stay composed."""
    src, dst, drop, several = [], [], [], {}
    for code in range(0x41, 0x30000):
        if 0xD800 <= code <= 0xDFFF or 0xAC00 <= code <= 0xD7A3:
            continue
        ch = chr(code)
        if _is_mark(ch):
            drop.append(ch)
            continue
        folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", ch).casefold())
        base = "".join(c for c in folded if not _is_mark(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
        elif len(base) > 1:
            several[ch] = base
    return "".join(src), "".join(dst), "".join(drop), several


def fold(col: Column) -> Column:
    """Case folded, accented letters replaced by their base letter, combining marks removed."""
    src, dst, drop, several = folding_table()
    for ch, letters in several.items():
        col = F.replace(col, F.lit(ch), F.lit(letters))
    # translate() deletes characters of ``from`` that have no counterpart in ``to``.
    return F.translate(col, src + drop, dst)


def strip_space(col: Column | str) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold_key(col: Column | str) -> Column:
    """Comparison key: outer white space removed, accents removed, case folded."""
    return fold(strip_space(col))


def norm_enum(col: Column | str) -> Column:
    """Enumerated value as compared against its domain: trimmed and lower-cased."""
    return F.lower(strip_space(col))


def digits_only(col: Column | str) -> Column:
    """Only the digits of the text (phone numbers compare on these)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^0-9]", "")
