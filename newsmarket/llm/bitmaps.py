"""A fixed-size bitmap of keys, to skip rows that can't meet a partner before they are shuffled.

The bitmap has the same number of bytes whatever the data holds, so it can be
sent to every task.  A key that is in the data is always found; others are
found now and then, so a join or a count must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 32_768  # of one row of bitmap_construct_agg


def key_bitmap(df: DataFrame, key: str, bits: int = 27) -> np.ndarray:
    """``2**bits`` bits as bytes, with a bit set for each value of the long column ``key``."""
    place: Column = F.pmod(F.col(key), F.lit(1 << bits)) + 1
    rows = (df.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bytes")).toArrow().to_pandas())
    found = np.zeros((1 << bits) // 8, np.uint8)
    width = _BUCKET_BITS // 8
    for bucket, data in zip(rows["bucket"], rows["bytes"]):
        start = (bucket - 1) * width
        part = np.frombuffer(data, np.uint8)[: len(found) - start]
        found[start : start + len(part)] = part
    return found


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys may be in the bitmap."""
    place = keys.astype(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
