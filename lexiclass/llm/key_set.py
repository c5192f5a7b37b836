"""Sets of 64-bit keys as bit tables, for tasks that must skip keys seen too rarely."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES_PER_KEY = 16
LARGEST = 31   # 2^31 places are 256 MB
SLICE = 15     # 2^15 places are built and sent as one row


class KeySet:
    """Says of a key that it is surely absent or probably present.

    The table has 16 places for each key, up to 2^31 places. Beyond that more
    absent keys look present, so callers use it to save work and never to decide.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(8 * len(self.table) - 1)
        return (self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables: dict[int, np.ndarray] = {}
    for batch in batches:
        place = batch["place"].to_numpy()
        for number in np.unique(place >> SLICE):
            marks = tables.setdefault(int(number), np.zeros(1 << SLICE, bool))
            marks[place[place >> SLICE == number] & ((1 << SLICE) - 1)] = True
    rows = [np.packbits(marks, bitorder="little").tobytes() for marks in tables.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(tables), pa.int64()), pa.array(rows, pa.binary())], ["slice", "bits"])


def key_set(keys: DataFrame, column: str = "key") -> KeySet:
    """The set of the keys in ``column``. Only the finished table reaches the driver."""
    size = min(LARGEST, max(SLICE, (keys.count() * PLACES_PER_KEY).bit_length()))
    places = keys.select(F.col(column).bitwiseAND((1 << size) - 1).alias("place"))
    parts = max(1, 1 << (size - SLICE - 6)) if size > SLICE + 6 else 1
    slices = (places.repartition(parts, F.shiftright("place", SLICE))
              .mapInArrow(_slices, "slice long, bits binary").toArrow())
    table = np.zeros(1 << (size - 3), np.uint8)
    for number, bits in zip(slices["slice"].to_pylist(), slices["bits"].to_pylist(), strict=True):
        start = number << (SLICE - 3)
        table[start: start + len(bits)] = np.frombuffer(bits, np.uint8)
    return KeySet(table)
