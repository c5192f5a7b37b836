"""Seeded hashes used for reproducible sampling and splitting.

Every pseudo-random choice is a function of the seed, a salt naming the step
and the row key, so results never depend on partitioning or task order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, salt: str, *parts: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<salt>:' + parts joined by ':'``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = [F.lit(f"{seed}:{salt}:")]
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(c.cast("string"))
    return F.md5(F.concat(*pieces))


def hash60(hex_digest: Column) -> Column:
    """The first 15 hex digits of a digest as a non-negative bigint."""
    return F.conv(F.substring(hex_digest, 1, 15), 16, 10).cast("bigint")


def hash_bucket(hex_digest: Column, digits: int = 3) -> Column:
    """Leading hex digits of a digest: an order-preserving bucket."""
    return F.substring(hex_digest, 1, digits)
