"""Hashes of word sequences, and tables of how common they are."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.key_set import KeySet, key_set
from lexiclass.llm.storage import stored

# Odd multipliers, one per place in a short sequence.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                   0xFF51AFD7ED558CCD, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
# The second place of a key in a table starts at this bit.
SECOND = 31


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return keys ^ (keys >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word. Spark gives all Python workers of an application the same hash seed."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words make one run, none make none.

    Words lie between ASCII white space and differ in more than the case of A to Z.
    """
    words = word_hashes(text.encode("utf-8", "surrogatepass").lower().split())
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    keys = np.zeros(runs, np.uint64)
    for place in range(min(size, len(words))):
        keys += mixed(words[place: place + runs] + PLACES[place]) * PLACES[place]
    return np.unique(mixed(keys))


@dataclass
class Commonness:
    """For each limit, the keys that occur at least that often.

    A few other keys look more common than they are, in every document alike.
    """

    tables: list[KeySet]

    def tier(self, keys: np.ndarray) -> np.ndarray:
        """0 for keys below the first limit, and one more for each limit that is reached."""
        return sum((table.holds(keys) & table.holds(keys >> np.uint64(SECOND))).astype(np.int8) for table in self.tables)


def commonness(counts: DataFrame, limits: tuple[int, ...]) -> Commonness:
    """The keys of ``key, n`` rows by how often they occur; tables grow with the number of keys in them."""
    common = stored(counts.where(F.col("n") >= limits[0]), "common-keys")
    # Two places per key, from different bits of it: a key passes by chance once in 250 cases.
    places = F.explode(F.array("key", F.shiftrightunsigned("key", SECOND))).alias("key")
    return Commonness([key_set(common.where(F.col("n") >= limit).select(places)) for limit in limits])
