"""A compact fingerprint of several text columns, for deduplicating rows without shuffling the text.

Each value is written as its length, a colon and the text (NULL as ``-:``),
so distinct tuples give distinct strings; the 16-byte MD5 of that string
stands in for the texts.  Two different tuples collide with probability
about 2^-128 per pair, far below any other failure rate of a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _length_prefixed(col: Column) -> Column:
    return F.concat(F.coalesce(F.length(col).cast("string"), F.lit("-")), F.lit(":"), F.coalesce(col, F.lit("")))


def text_fingerprint(*columns: str) -> Column:
    """16-byte fingerprint of the values of ``columns`` (NULL distinct from empty)."""
    return F.unhex(F.md5(F.concat(*[_length_prefixed(F.col(c)) for c in columns])))
