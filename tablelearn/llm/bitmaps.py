"""Fixed-size bitmaps that keep rows without a partner out of a shuffle.

A bitmap has ``BITS`` bits whatever the number of keys, so it can go to every
executor.  It never misses a key it was built from; others pass by chance, more
of them the more keys there are, and the join that follows drops them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Bitmap of a column of 64-bit hashes."""
    place = F.col(column).bitwiseAND(BITS - 1)
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    rows = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the bitmap."""
    place = keys.view(np.uint64) & np.uint64(BITS - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
