"""Repeatable pseudo-random draws from a key.

A draw depends only on the seed and the key, never on row order, partitioning
or the number of executors, so splits and samples can be recomputed anywhere.
The draw is the first eight hex digits of the MD5 of the UTF-8 text
``<prefix><seed>:<key>``, read as an unsigned 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash32(key: Column, seed: int | str, prefix: str = "") -> Column:
    """Unsigned 32-bit draw in [0, 2^32) as a bigint."""
    text = F.concat(F.lit(f"{prefix}{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_draw(key: Column, seed: int | str, prefix: str = "") -> Column:
    """Draw in [0, 1): ``hash32 / 2^32`` as a double."""
    return hash32(key, seed, prefix).cast("double") / F.lit(TWO_POW_32)


def part_of(u: Column, weights: list[float], names: list[str]) -> Column:
    """Name of the part whose cumulative normalised weight first exceeds ``u``."""
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same, non-zero length")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < bound, name) if expr is None else expr.when(u < bound, name)
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)
