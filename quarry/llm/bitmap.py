"""A bitmap of fixed size that marks hashes: tasks can tell most rows apart without a join.

Every marked hash is found again.  Others may be found too, the more the more are
marked, so what is found still has to be settled by a join or an aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The first bits of a hash are its place in the bitmap (8 MB).
BITS = 26


class Bitmap:
    def __init__(self, bits: bytes):
        self.bits = np.frombuffer(bits, np.uint8)

    def marks(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash, an unsigned number of 64 bits, may be marked."""
        at = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def marked(frame: DataFrame, name: str) -> Bitmap:
    """The bitmap of the hashes in column ``name``; Spark makes it in parts of 4 KB."""
    place = F.shiftrightunsigned(name, 64 - BITS) + 1
    parts = frame.groupBy(F.bitmap_bucket_number(place).alias("part"))
    bits = bytearray(1 << (BITS - 3))
    for part, found in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        bits[(part - 1) * len(found) : part * len(found)] = found
    return Bitmap(bytes(bits))
