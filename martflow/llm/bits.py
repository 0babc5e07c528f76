"""Sets of numbers as bits of fixed number, to tell all tasks at once.

A set bit says that a number may be in the set, an unset one that it isn't.  However
many numbers there are, what goes to the tasks has a bound.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.words import mixed

# 16 MB at most, less while few are set.  More bits leave fewer needless candidates in very large corpora.
BITS = 27


def bit_numbers(numbers: np.ndarray) -> np.ndarray:
    """Which bit stands for each number."""
    return (mixed(numbers) >> np.uint64(64 - BITS)).astype(np.int64)


def bits_of(numbers: DataFrame) -> DataFrame:
    """The `bit` of each whole number in a table's only column; nulls have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            real = batch.column(0).drop_null().to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(bit_numbers(real))], ["bit"])

    return numbers.mapInArrow(run, "bit long")


def broadcast_bits(places: DataFrame) -> Broadcast:
    """Sends a set bit for each row of `bit` (from `bits_of`) to all tasks."""
    bit = F.col("bit") + 1  # buckets begin with 1, so do their bits
    rows = places.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(1 << (BITS - 3), np.uint8)
    for bucket, bits in rows.toLocalIterator():
        out[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return places.sparkSession.sparkContext.broadcast(zlib.compress(out.tobytes(), 1))


def received(sent: Broadcast) -> np.ndarray:
    """The bits as sent by `broadcast_bits`, for `are_set`."""
    return np.frombuffer(zlib.decompress(sent.value), np.uint8)


def are_set(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number's bit is set."""
    bit = bit_numbers(numbers)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
