"""Repeatable uniform numbers that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def uniform(seed, *key_parts) -> Column:
    """u(seed, key) = (h + 0.5) / 2^32, h the first 8 hex digits of md5('seed:key').

    ``key_parts`` are joined by ':' after ``seed``; each may be a Column or a
    literal. The value depends only on the text, so any partitioning of the
    data gives the same number for the same row.
    """
    parts = [seed, *key_parts]
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(":"))
        cols.append(p.cast("string") if isinstance(p, Column) else F.lit(str(p)))
    text = F.concat(*cols)
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_32)
