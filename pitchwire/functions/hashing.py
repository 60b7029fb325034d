"""Hash buckets for term-frequency features.

A token's bucket is ``h mod width`` made non-negative, where ``h`` is the
32-bit signed hash ``h = 31*h + u`` folded over the token's UTF-16 code units
from 0 -- the hash of ``java.lang.String``. Spark computes it directly with
``reflect``, so buckets agree with models trained on the JVM's string hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_KIND = "java-string-hash"
DEFAULT_WIDTH = 1000


def string_hash(token: Column) -> Column:
    """The 32-bit signed string hash of ``token`` as an int column."""
    return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), token).cast("int")


def bucket(token: Column, width: int = DEFAULT_WIDTH) -> Column:
    return F.pmod(string_hash(token), F.lit(width))
