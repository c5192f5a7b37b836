"""Near copies by Jaccard similarity of word n-grams.

Two documents link when the share of common n-grams reaches a threshold. Such
documents must share one of their first n-grams in any order that all documents
use alike. The order puts rare n-grams first, so most documents meet no other:

1. n-grams in a fixed part of the hash range are counted over all documents;
   documents with too many that occur once can have no partner and drop out;
2. all n-grams of the others are counted, and each document keeps the prefix of
   its n-grams, without those that occur once;
3. documents that meet in a prefix are compared once, after filters on length,
   on places in the order and on a sketch of all n-grams.

Only connected components are asked for. So a group of copies is first compared
with one member, and later only across the components found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.components import connected_components
from lexiclass.llm.keys import Commonness, commonness, shingles
from lexiclass.llm.storage import by_size, stored, texts

BATCH_CHARS = 4_000_000
COMMON = (2, 16, 256)
# Pairs per prefix entry up to which the remaining ones are listed at once; doubled with each round. Most fail
# the filters inside the join, so listing them costs less than another round.
PAIRS_PER_ENTRY = 64

Threshold = tuple[int, int]


def counted_part(threshold: Threshold) -> np.uint64:
    """End of the hash range in which n-grams are counted first: a margin over the share that prefixes need."""
    share = min(Fraction(1), Fraction(8, 5) * (1 - Fraction(*threshold)) + Fraction(1, 100))
    return np.uint64(min(2 ** 64 - 1, int(share * 2 ** 64)))


def prefix_length(n: int, threshold: Threshold) -> int:
    """Documents of ``n`` n-grams that link share one of so many first n-grams."""
    over, under = threshold
    return n - -(-over * n // under) + 1


def ordered_prefix(keys: np.ndarray, common: Commonness, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """The prefix of a sorted n-gram set without n-grams that occur once, and their places in the order."""
    tiers = common.tier(keys)
    order = np.argsort(tiers, kind="stable")[: prefix_length(len(keys), threshold)]
    places = np.flatnonzero(tiers[order] > 0)
    return keys[order[places]], places


def sketch(keys: np.ndarray) -> np.ndarray:
    """One bit or more per n-gram, each flipped by the n-grams that fall on it."""
    bits = max(64, 1 << (len(keys) - 1).bit_length())
    flips = np.bincount((keys & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little")


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """Two sets with these sketches differ in so many n-grams at least."""
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[: len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def count_keys(docs: DataFrame, size: int, threshold: Threshold) -> DataFrame:
    """``key, n``: in how many documents each n-gram of the counted range occurs."""
    end = counted_part(threshold)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(batches, BATCH_CHARS):
            parts = [keys[: np.searchsorted(keys, end, "right")] for keys in (shingles(t, size) for t in frame["text"])]
            yield pd.DataFrame({"key": np.concatenate(parts).view(np.int64)})

    return docs.select("text").mapInPandas(emit, "key long").groupBy("key").agg(F.count("*").alias("n"))


def profiles(docs: DataFrame, size: int, threshold: Threshold, common: Commonness) -> DataFrame:
    """Per document its number of n-grams and, where it can have a partner, the set of them with its name and sketch."""
    end = counted_part(threshold)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(batches, BATCH_CHARS):
            rows = []
            for text in frame["text"]:
                keys = shingles(text, size)
                alone = np.count_nonzero(common.tier(keys[: np.searchsorted(keys, end, "right")]) == 0)
                if not len(keys) or alone >= prefix_length(len(keys), threshold):
                    rows.append((len(keys), None, None, None))
                    continue
                name = int(np.bitwise_xor.reduce(keys * (keys | np.uint64(1)))) ^ int(keys.sum(dtype=np.uint64))
                rows.append((len(keys), np.uint64(name).astype(np.int64), sketch(keys).tobytes(), keys.tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "sketch", "keys"]).astype({"set_id": "Int64"})
            yield out.assign(doc_id=frame["doc_id"].array)

    return docs.mapInPandas(describe, "doc_id long, n_shingles long, set_id long, sketch binary, keys binary")


def prefix_entries(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """``key, place, set_id, n``: the prefix of every set, in the order of how common n-grams are among the sets."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"key": np.frombuffer(b"".join(frame["keys"]), np.int64)})

    common = commonness(sets.select("keys").mapInPandas(spread, "key long").groupBy("key").agg(F.count("*").alias("n")), COMMON)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = [ordered_prefix(np.frombuffer(keys, np.uint64), common, threshold) for keys in frame["keys"]]
            sizes = [len(prefix) for prefix, _ in found]
            yield pd.DataFrame({
                "key": np.concatenate([prefix for prefix, _ in found]).view(np.int64),
                "place": np.concatenate([places for _, places in found]).astype(np.int32),
                "set_id": np.repeat(frame["set_id"].to_numpy(np.int64), sizes),
                "n": np.repeat(frame["n_shingles"].to_numpy(np.int64), sizes)})

    return sets.select("set_id", "n_shingles", "keys").mapInPandas(emit, "key long, place int, set_id long, n long")


def verified(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """The pairs ``a, b`` of set ids whose similarity reaches the threshold."""
    over, under = threshold

    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
        least = [least_difference(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)) for x, y in zip(left, right)]
        return (under + over) * pd.Series(least, dtype="int64") <= (under - over) * sizes

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(under * both >= over * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    def with_both(rows: DataFrame, column: str) -> DataFrame:
        one = sets.select(F.col("set_id").alias("a"), F.col(column).alias("left"), F.col("n_shingles").alias("left_n"))
        other = sets.select(F.col("set_id").alias("b"), F.col(column).alias("right"), F.col("n_shingles").alias("right_n"))
        return rows.join(one, "a").join(other, "b")

    close = stored(with_both(pairs, "sketch").where(near("left", "right", F.col("left_n") + F.col("right_n"))).select("a", "b"), "close-pairs")
    return stored(with_both(close, "keys").where(similar("left", "right")).select("a", "b"), "similar-pairs")


def may_link(x: str, y: str, threshold: Threshold) -> Column:
    """Length and position filters on two entries of one n-gram, whose columns start with ``x`` and ``y``."""
    over, under = threshold
    n, place, other_n, other_place = (F.col(name) for name in (f"{x}n", f"{x}place", f"{y}n", f"{y}place"))
    # Overlap that the pair needs: over / (over + under) of both sizes.
    most = F.least(place, other_place) + F.least(n - place, other_n - other_place)
    return (under * F.least(n, other_n) >= over * F.greatest(n, other_n)) & ((over + under) * most >= over * (n + other_n))


def pairs_with_first(entries: DataFrame, turn: int, threshold: Threshold) -> DataFrame:
    """Pairs of each set with one set per n-gram of its prefix, the same for all; ``turn`` changes which."""
    order = F.xxhash64(F.lit(turn), "set_id")
    first = entries.groupBy("key").agg(
        F.count("*").alias("size"), *[F.min_by(c, order).alias(f"first_{c}") for c in ("set_id", "component", "n", "place")])
    met = entries.join(first.where("size > 1"), "key").where("component <> first_component").where(may_link("", "first_", threshold))
    return met.select(F.least("set_id", "first_set_id").alias("a"), F.greatest("set_id", "first_set_id").alias("b")).distinct()


def all_pairs(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Pairs of sets that meet in a prefix and are not connected yet."""
    x, y = (entries.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("set_id", "component", "n", "place")]) for side in "xy")
    met = x.join(y, "key").where("x_set_id < y_set_id and x_component <> y_component").where(may_link("x_", "y_", threshold))
    return met.select(F.col("x_set_id").alias("a"), F.col("y_set_id").alias("b")).distinct()


def set_components(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """``node, component`` for all sets that similarity connects with others."""
    entries = stored(prefix_entries(sets, threshold), "prefix-entries")
    found = verified(pairs_with_first(entries.withColumn("component", F.col("set_id")), 0, threshold), sets, threshold)
    links, merged, turn = found, connected_components(found), 0
    while True:
        turn += 1
        now = stored(entries.join(merged, F.col("set_id") == F.col("node"), "left")
                     .withColumn("component", F.coalesce("component", "set_id")).drop("node"), "prefix-entries")
        groups = (now.groupBy("key", "component").agg(F.count("*").alias("size"))
                  .groupBy("key").agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.col("size")).alias("inner")))
        groups = stored(groups.where("size * size > inner"), "prefix-groups")
        entry_count, pair_count = groups.agg(F.sum("size"), F.sum((F.col("size") * F.col("size") - F.col("inner")) / 2)).first()
        if not entry_count:
            return merged
        # Only n-grams that still meet more than one component matter from here on.
        now = stored(now.join(groups.select("key"), "key", "left_semi"), "prefix-entries")
        last = pair_count <= PAIRS_PER_ENTRY * 2 ** turn * entry_count or found.isEmpty()
        found = verified(all_pairs(now, threshold) if last else pairs_with_first(now, turn, threshold), sets, threshold)
        if not found.isEmpty():
            links = links.unionByName(found)
            merged = connected_components(links)
        if last:
            return merged
        entries = now.drop("component")


def similar_documents(docs: DataFrame, size: int = 5, threshold: Threshold = (4, 5)) -> DataFrame:
    """``doc_id, n_shingles, component_id``: each document with the least id it is connected to.

    ``threshold`` is a fraction, compared exactly. Documents with fewer words
    than ``size`` have their whole word sequence as the only n-gram. Null, empty
    and blank texts have no n-grams and link with nothing; equal texts always
    link. Rows that repeat an id repeat its result. An empty table gives an
    empty result. Columns other than ``doc_id`` and ``text`` are not read.
    """
    docs = texts(docs)
    described = stored(profiles(docs, size, threshold, commonness(count_keys(docs, size, threshold), COMMON[:1])), "ngram-profiles")
    # Documents with equal sets act as one from here on.
    paired = described.where("set_id is not null")
    least = stored(paired.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "set-members")
    sets = stored(paired.join(least, ["set_id", "doc_id"]).dropDuplicates(["set_id"]), "ngram-sets")
    nodes = set_components(sets, threshold)
    named = nodes.join(least, F.col("node") == F.col("set_id"))
    ids = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = named.join(ids, "component").select("set_id", "component_id")
    classes = least.join(joined, "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = described.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return paired.select("doc_id", "n_shingles", "set_id").join(classes, "set_id").drop("set_id").unionByName(alone)


def without_near_copies(docs: DataFrame, size: int = 5, threshold: Threshold = (4, 5)) -> DataFrame:
    """The document with the least id of each group, with all its columns."""
    found = similar_documents(docs, size, threshold).where("doc_id <> component_id").select(F.col("doc_id").alias("__copy_id"))
    return docs.join(found.hint("shuffle_hash"), docs["doc_id"] == F.col("__copy_id"), "left_anti")
