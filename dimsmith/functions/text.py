"""Text normalisation for names, e-mails, SKUs and store areas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every space-delimited word and
    lower-case the rest. Hyphens do not start a word (``ab-12`` -> ``Ab-12``)."""
    return F.initcap(_col(c))


def lower_email(c: Column | str) -> Column:
    """Lower-case an e-mail without trimming it: stray spaces stay significant."""
    return F.lower(_col(c))


def composite_id(*parts: Column | str, sep: str = "-") -> Column:
    """Join key parts with ``sep``; NULL when any part is NULL (unlike concat_ws)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)


def strip_suffix(c: Column | str, sep: str = "-") -> Column:
    """Text before the first ``sep``, untrimmed; the whole text when absent."""
    return F.substring_index(_col(c), sep, 1)


def split_once(c: Column | str, sep: str = " ") -> Column:
    """Split at the first ``sep`` into an array of at most two parts."""
    return F.split(_col(c), sep, 2)
