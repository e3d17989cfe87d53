"""A bitmap of bounded size that tells most keys outside a set from those inside."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in a filter, half a megabyte at least and sixteen at most; in between, so many for each key.
LEAST_BITS, MOST_BITS, KEY_BITS = 1 << 22, 1 << 27, 10


def key_filter(keys: DataFrame, column: str) -> bytes:
    """The filter of a column of long keys. Keys that it lets through by chance are for a join to remove."""
    size = LEAST_BITS
    while size < min(MOST_BITS, KEY_BITS * keys.count()):
        size *= 2
    place = F.pmod(F.col(column), F.lit(size)) + 1  # Spark's bitmaps count from one
    parts = (keys.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros((size // 32768, 4096), np.uint8)
    for row in parts:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.tobytes()


def passes(bits: bytes, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (64-bit, as unsigned numbers) the filter lets through."""
    place = keys % np.uint64(8 * len(bits))
    held = np.frombuffer(bits, np.uint8)[(place >> np.uint64(3)).astype(np.int64)]
    return (held >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def passing_rows(bits: bytes, column: str):
    """For mapInArrow: the rows whose key the filter lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(bits, batch.column(column).to_numpy().view(np.uint64))))

    return run
