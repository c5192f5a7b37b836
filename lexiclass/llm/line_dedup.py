"""Near-duplicate lines by deletion neighbourhoods.

Two lines are near copies when removing at most one word from each, at the same
place, leaves the same words: they are equal, or one word was inserted, removed
or replaced. Lines emit the hashes of what is left after each removal; lines that
share one are near copies, and of those the earliest is kept.

Most lines have no partner. One changed word leaves the first or the last half of
the shorter line as it was, so a first pass looks for lines that share a half.
Only those emit variants, and only of the words outside the shared half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.keys import Commonness, commonness, mixed, word_hashes
from lexiclass.llm.storage import by_size, stored, texts

BATCH_CHARS = 1_000_000
# Odd multipliers of two independent sequence hashes.
BASE, CHECK_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return factors.cumprod()


class SequenceHash:
    """Hashes of word sequences with a stretch removed, for many lines at once."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int):
        sizes = ends - starts
        longest = int(sizes.max(initial=0)) + 1
        place = np.arange(len(words)) - np.repeat(starts, sizes)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(base, longest)[place], dtype=np.uint64)])
        self.back = powers(pow(base, -1, 2 ** 64), longest)

    def without(self, start: np.ndarray, end: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` to ``end`` without those from ``left`` to ``right``."""
        sums = self.sums
        return sums[left] - sums[start] + (sums[end] - sums[right]) * self.back[right - left]


@dataclass
class Lines:
    """The lines of some texts that are not blank, as stretches of one array of word hashes."""

    text: np.ndarray
    number: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts

    def hashes(self, base: int) -> tuple[SequenceHash, np.ndarray]:
        """The sequence hash of all lines, and its value for each full line."""
        hashes = SequenceHash(self.words, self.starts, self.ends, base)
        return hashes, hashes.without(self.starts, self.ends, self.ends, self.ends)


def read_lines(own: list[str]) -> Lines:
    text, number, sizes, words = [], [], [], []
    for at, value in enumerate(own):
        for n, line in enumerate(value.encode("utf-8", "surrogatepass").lower().split(b"\n")):
            if parts := line.split():
                text.append(at)
                number.append(n)
                sizes.append(len(parts))
                words += parts
    sizes = np.array(sizes, np.int64)
    ends = np.cumsum(sizes)
    return Lines(np.array(text, np.int64), np.array(number, np.int64), ends - sizes, ends, mixed(word_hashes(words)))


def full_keys(full: np.ndarray) -> np.ndarray:
    return mixed(full + np.uint64(1))


def half_keys(lines: Lines, hashes: SequenceHash, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line the keys of its first and of its last ``half`` words."""
    first = hashes.without(lines.starts, lines.ends, lines.starts + half, lines.ends)
    last = hashes.without(lines.starts, lines.ends, lines.starts, lines.ends - half)
    return mixed(first + np.uint64(2)), mixed(last + np.uint64(3))


def shared_parts(docs: DataFrame, min_words: int) -> DataFrame:
    """``key, n``: full lines that occur at two places, and halves that two different lines have, with ``n`` 2."""
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(batches, BATCH_CHARS):
            lines = read_lines(frame["text"].tolist())
            hashes, full = lines.hashes(BASE)
            doc = frame["doc_id"].to_numpy(np.int64).view(np.uint64)[lines.text]
            place = mixed(mixed(doc) + lines.number.astype(np.uint64))
            long = lines.sizes >= min_words
            # A line of even length has a shorter half in common with lines of one word less.
            even = long & (lines.sizes % 2 == 0)
            own, less = (half_keys(lines, hashes, half) for half in (lines.sizes // 2, (lines.sizes - 1) // 2))
            yield pd.DataFrame({
                "key": np.concatenate([full_keys(full), *[k[long] for k in own], *[k[even] for k in less]]).view(np.int64),
                "owner": np.concatenate([place, full[long], full[long], full[even], full[even]]).view(np.int64)})

    keys = docs.mapInPandas(emit, "key long, owner long")
    return keys.groupBy("key").agg(F.min("owner").alias("least"), F.max("owner").alias("most")).where("least <> most").select(
        "key", F.lit(2).alias("n"))


def words_outside(lines: Lines, half: np.ndarray, first: np.ndarray, last: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``line, word`` for the words outside the shared half of each wanted line; all words where both are shared."""
    line = np.flatnonzero(wanted & (first | last))
    left = np.where(last, lines.starts, lines.starts + half)[line]
    sizes = np.where(first, lines.ends, lines.ends - half)[line] - left
    return np.repeat(line, sizes), np.repeat(left - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def line_variants(docs: DataFrame, min_words: int, shared: Commonness) -> DataFrame:
    """``doc_id, line, key, check, whole``: the hashes by which near copies meet.

    ``whole`` tells hashes of full lines and of lines with one word replaced,
    which match each other, from those with one word removed, which match full
    lines only. ``check`` is a second hash of the same words.
    """
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(batches, BATCH_CHARS):
            frame = frame.sort_values("doc_id", kind="stable")
            lines = read_lines(frame["text"].tolist())
            (one, full), (two, check) = (lines.hashes(b) for b in (BASE, CHECK_BASE))
            # Later copies of a line go in any case, so only its first place looks for near copies.
            earliest = np.zeros(len(full), bool)
            earliest[np.unique(full, return_index=True)[1]] = True

            def outside(half: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
                first, last = (shared.tier(k) > 0 for k in half_keys(lines, one, half))
                return words_outside(lines, half, first, last, earliest & (lines.sizes >= least))

            def without(line: np.ndarray, word: np.ndarray) -> list[np.ndarray]:
                return [h.without(lines.starts[line], lines.ends[line], word, word + 1) for h in (one, two)]

            replaced, at = outside(lines.sizes // 2, min_words)
            # What is left must not be shorter than lines with near copies are.
            removed, gone = outside((lines.sizes - 1) // 2, min_words + 1)
            rest, less = without(replaced, at), without(removed, gone)
            place = mixed((at - lines.starts[replaced] + 1).astype(np.uint64))
            partnered = (lines.sizes >= min_words) & np.any([shared.tier(k) > 0 for k in half_keys(lines, one, lines.sizes // 2)], axis=0)
            every = np.flatnonzero(partnered | (shared.tier(full_keys(full)) > 0))
            rows = np.concatenate([every, removed, replaced])
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].to_numpy()[lines.text[rows]], "line": lines.number[rows],
                "key": np.concatenate([full[every], less[0], mixed(rest[0] + place)]).view(np.int64),
                "check": np.concatenate([check[every], less[1], rest[1]]).view(np.int64),
                "whole": np.repeat([True, False, True], [len(every), len(removed), len(replaced)])})

    return docs.mapInPandas(emit, "doc_id long, line long, key long, check long, whole boolean")


def repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``doc_id, lines``: numbers of the lines that are near copies of an earlier one, from 0.

    Lines are ordered by document id and place. A line also goes if the earlier
    one goes itself. Lines under ``min_words`` words go only as exact copies;
    blank lines, null and empty texts are left alone. Documents that keep all
    their lines have no row. Letter case A to Z
    and the amount of white space do not matter. Of rows that repeat an id and
    a text none is earlier, so they keep their lines.
    """
    docs = texts(docs)
    shared = commonness(shared_parts(docs, min_words), (2,))
    variants = stored(line_variants(docs, min_words, shared), "line-variants")
    place = F.struct("doc_id", "line")
    groups = variants.groupBy("key", "check").agg(
        F.min(F.when(F.col("whole"), place)).alias("first_whole"), F.min(place).alias("first"), F.max(place).alias("last"))
    groups = groups.where("first < last and first_whole is not null").withColumnsRenamed({"key": "group_key", "check": "group_check"})
    met = variants.join(groups, (F.col("key") == F.col("group_key")) & (F.col("check") == F.col("group_check")))
    earlier = F.when(F.col("whole"), F.col("first")).otherwise(F.col("first_whole")) < place
    return met.where(earlier).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def line_report(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``doc_id, n_removed, removed`` for every document: which lines go, by number from 0."""
    found = repeated_lines(docs, min_words).withColumnRenamed("doc_id", "found_id")
    removed = F.coalesce("lines", F.array().cast("array<long>"))
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def without_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """The documents with their columns and the remaining lines; a document that loses all its text goes."""
    found = repeated_lines(docs, min_words)
    found = found.select(F.col("doc_id").alias("__found_id"), F.col("lines").alias("__lines"))
    kept = F.array_join(F.filter(F.split(docs["text"], "\n", -1), lambda line, n: ~F.array_contains("__lines", n.cast("long"))), "\n")
    joined = docs.join(found.hint("shuffle_hash"), docs["doc_id"] == F.col("__found_id"), "left")
    text = F.when(F.col("__lines").isNull(), docs["text"]).otherwise(kept)
    joined = joined.withColumn("__kept", text).where("__lines is null or __kept rlike '[^\\\\s]'")
    return joined.select(*[F.col("__kept").alias(c) if c == "text" else docs[c] for c in docs.columns])
