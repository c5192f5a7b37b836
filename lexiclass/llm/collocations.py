"""Phrases whose words occur together more often than their parts suggest, per language.

Counts come from suffix trees cut off at five words. The trees are too large for one
task, so the corpus is divided by how phrases begin: prefixes of two words are packed
into groups that fit a memory budget, and a prefix too frequent for that is divided by
its next word. Each group builds its part of the tree alone by sorting its suffixes;
the count of a phrase is the sum over the leaves below it.

Phrases can only be frequent if their words and word pairs are. Tasks therefore skip
words and pairs known to be rarer than the limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.llm.key_set import KeySet, key_set
from lexiclass.llm.keys import mixed, word_hashes
from lexiclass.llm.storage import stored

LONGEST = 5
CHUNK_CHARS = 8_000_000
BREAK = b"\xff"  # never part of UTF-8 text
SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
STEP = np.uint64(0x9E3779B97F4A7C15)
SLOTS = 16  # prefixes are packed by the first bits of their key
SUFFIX = [f"w{i}" for i in range(LONGEST)]


def _tokens(text: str) -> list[bytes]:
    """Words with A to Z lower-cased, and a break after every piece of text."""
    marked = text.encode("utf-8", "surrogatepass").lower().translate(SEPARATORS)
    return [*marked.replace(BREAK, b" \xff ").split(), BREAK]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[list[bytes]]]]:
    """Languages and tokens of the texts, about eight million characters at a time."""
    langs, tokens, chars = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            langs.append(lang)
            tokens.append(_tokens(text))
            chars += len(text)
            if chars >= CHUNK_CHARS:
                yield langs, tokens
                langs, tokens, chars = [], [], 0
    if langs:
        yield langs, tokens


def _keys(langs: list[str], tokens: list[list[bytes]]) -> np.ndarray:
    """One key per token, different in every language; 0 for breaks."""
    sizes = [len(words) for words in tokens]
    flat = [word for words in tokens for word in words]
    hashes = word_hashes(flat)
    salt = np.repeat(word_hashes([lang.encode("utf-8", "surrogatepass") + BREAK for lang in langs]), sizes)
    keys = np.maximum(mixed(hashes + mixed(salt)), np.uint64(1))
    keys[hashes == word_hashes([BREAK])[0]] = 0
    return keys


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, key, n``; the row of a language without a word has the number of all its words."""
    for langs, tokens in _chunks(batches):
        keys = _keys(langs, tokens)
        flat = np.array([word for words in tokens for word in words], object)
        lang = np.repeat(np.array(langs, object), [len(words) for words in tokens])
        found, first, n = np.unique(keys, return_index=True, return_counts=True)
        found, first, n = found[found > 0], first[found > 0], n[found > 0]
        totals: dict[str, int] = {}
        for name, words in zip(langs, tokens, strict=True):
            totals[name] = totals.get(name, 0) + len(words) - words.count(BREAK)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*lang[first], *totals], pa.string()),
             pa.array([*flat[first], *[None] * len(totals)], pa.binary()).cast(pa.string()),
             pa.array(np.r_[found.view(np.int64), np.zeros(len(totals), np.int64)]),
             pa.array(np.r_[n, np.array(list(totals.values()), np.int64)])], ["lang", "word", "key", "n"])


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(prefix * STEP + word)


def _pairs(keys: np.ndarray, words: KeySet) -> tuple[np.ndarray, np.ndarray]:
    """Places where a pair of words not known to be rare begins, and the keys of those pairs."""
    frequent = (keys > 0) & words.holds(keys)
    places = np.flatnonzero(frequent[:-1] & frequent[1:])
    return places, _longer(keys[places], keys[places + 1])


def _summed(keys: np.ndarray) -> pa.RecordBatch:
    found, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])


@dataclass
class Suffixes:
    """Every suffix of up to five words whose pairs are not known to be rare."""

    words: KeySet
    pairs: KeySet

    def read(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word keys with 0 after the end of a suffix, keys of its prefixes by size, and of the suffix itself."""
        places, pair_keys = _pairs(keys, self.words)
        linked = np.zeros(len(keys) + LONGEST, bool)
        linked[places[self.pairs.holds(pair_keys)]] = True
        starts = np.flatnonzero(linked)
        padded = np.r_[keys, np.zeros(LONGEST, np.uint64)]
        rows = np.zeros((LONGEST, len(starts)), np.uint64)
        rows[0], rows[1] = padded[starts], padded[starts + 1]
        prefixes = np.zeros((LONGEST + 1, len(starts)), np.uint64)
        prefixes[2] = _longer(rows[0], rows[1])
        whole, going = prefixes[2].copy(), np.ones(len(starts), bool)
        for size in range(3, LONGEST + 1):
            going &= linked[starts + size - 2]
            rows[size - 1] = np.where(going, padded[starts + size - 1], 0)
            prefixes[size] = np.where(going, _longer(prefixes[size - 1], rows[size - 1]), 0)
            whole[going] = prefixes[size][going]
        return rows, prefixes, whole


@dataclass
class Division:
    """Which group builds the tree below a prefix.

    ``divided`` holds the keys of prefixes that are too frequent for one group.
    There are at most a few for each budget's worth of words in the corpus.
    """

    divided: np.ndarray
    groups: np.ndarray

    def assign(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group of every suffix, and from how many words on all suffixes with its beginning are in that group."""
        chosen, size = prefixes[2].copy(), np.full(prefixes.shape[1], 2, np.int64)
        for longer in range(3, LONGEST + 1):
            more = np.isin(chosen, self.divided) & (size == longer - 1) & (prefixes[longer] > 0)
            chosen[more], size[more] = prefixes[longer][more], longer
        size += np.isin(chosen, self.divided)
        return self.groups[chosen >> np.uint64(64 - SLOTS)], size


def _divide(texts: DataFrame, suffixes: Suffixes, pairs: DataFrame, budget: int) -> Division:
    """Pack prefixes into groups of about ``budget`` suffixes; divide those above it by their next word."""
    totals, divided, counts = np.zeros(1 << SLOTS, np.int64), np.zeros(0, np.uint64), pairs
    for size in range(2, LONGEST + 1):
        slot = F.shiftrightunsigned("key", 64 - SLOTS).alias("slot")
        fits = (F.col("n") <= budget) | F.lit(size == LONGEST)
        light = counts.where(fits).groupBy(slot).agg(F.sum(F.least("n", F.lit(budget))).alias("n")).toArrow()
        totals[light["slot"].to_numpy()] += light["n"].to_numpy()
        heavy = counts.where(~fits).select("key").toArrow()["key"].to_numpy().view(np.uint64)
        if not len(heavy):
            break
        divided = np.union1d(divided, heavy)

        def extended(batches: Iterator[pa.RecordBatch], heavy=heavy, size=size) -> Iterator[pa.RecordBatch]:
            for chunk in _chunks(batches):
                prefixes = suffixes.read(_keys(*chunk))[1]
                yield _summed(prefixes[size + 1][np.isin(prefixes[size], heavy) & (prefixes[size + 1] > 0)])

        counts = stored(texts.mapInArrow(extended, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "prefixes")
    return Division(divided, np.cumsum(totals) // budget)


def _subtrees(min_count: int) -> Callable[[pa.Table], pa.Table]:
    def build(rows: pa.Table) -> pa.Table:
        """Sort the group's suffixes; phrases are runs of equal beginnings, counted by their leaves."""
        words = [rows[name].to_numpy() for name in SUFFIX]
        order = np.lexsort(words[::-1])
        words = [word[order] for word in words]
        leaves, whole_from = rows["n"].to_numpy()[order], rows["whole_from"].to_numpy()[order]
        new = np.r_[True, words[0][1:] != words[0][:-1]]
        phrases, counts = [], []
        for size in range(2, LONGEST + 1):
            last = words[size - 1]
            new = new | np.r_[True, last[1:] != last[:-1]]
            starts = np.flatnonzero(new)
            n = np.add.reduceat(leaves, starts)
            # Other groups hold the rest of the shorter phrases.
            whole = np.maximum.reduceat(whole_from, starts) <= size
            kept = (last[starts] != 0) & ((n >= min_count) | ~whole)
            phrases += np.stack([word[starts[kept]] for word in words[:size]], 1).tolist()
            counts += n[kept].tolist()
        return pa.table({"words": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array(counts, pa.int64())})
    return build


def frequent_phrases(docs: DataFrame, min_count: int = 100, budget: int = 500_000) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of two to five words that occur at least ``min_count`` times in a language.

    Returns ``lang, word, key, n``, where a null word stands for all words of the
    language, and ``words, n`` with the keys of each phrase's words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(texts.mapInArrow(_count_words, "lang string, word string, key long, n long")
                   .groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
                   .where((F.col("n") >= min_count) | F.col("word").isNull()), "words")
    known = key_set(words.where("word IS NOT NULL"))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield _summed(_pairs(_keys(*chunk), known)[1])

    pairs = stored(texts.mapInArrow(count_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                   .where(F.col("n") >= min_count), "pairs")
    suffixes = Suffixes(known, key_set(pairs))
    division = _divide(texts, suffixes, pairs, budget)

    def list_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            rows, prefixes, whole = suffixes.read(_keys(*chunk))
            group, size = division.assign(prefixes)
            _, first, n = np.unique(whole, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[first]), pa.array(size[first]), *[pa.array(row[first].view(np.int64)) for row in rows],
                 pa.array(n)], ["part", "whole_from", *SUFFIX, "n"])

    schema = ", ".join(f"{name} long" for name in ["part", "whole_from", *SUFFIX, "n"])
    phrases = (texts.mapInArrow(list_suffixes, schema).groupBy("part")
               .applyInArrow(_subtrees(min_count), "words array<long>, n long")
               .groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    return words, stored(phrases, "phrases")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, budget: int = 500_000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Words lie between spaces and tabs, phrases within pieces of text between
    punctuation marks and line ends; only A to Z are lower-cased. A phrase cut
    into two parts that occur ``l`` and ``r`` times among ``n`` words scores
    ``1000 * a * n / (l * r)``, rounded down, for its own count ``a``; its weakest
    cut counts. Phrases that occur only inside one longer phrase are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``. Documents without language
    form the language ``und``; null and empty texts have no words, and an empty
    table gives no rows. Only ``lang`` and ``text`` are read, so other columns do
    not matter.
    """
    words, phrases = frequent_phrases(docs, min_count, budget)
    known = words.where("word IS NOT NULL")
    parts = phrases.unionByName(known.select(F.array("key").alias("words"), "n"))
    # Counts never rise as a phrase grows, so looking one word further is enough.
    inside = (phrases.where(F.size("words") > 2)
              .select(F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
                      .alias("words"), F.col("n").alias("longer"))
              .groupBy("words").agg(F.max("longer").alias("longer")))
    own = phrases.join(inside, "words", "left").where("longer IS NULL OR longer < n").select("words", F.col("n").alias("a"))
    cuts = own.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = (cuts.withColumn("first", F.expr("slice(words, 1, k)")).withColumn("rest", F.expr("slice(words, k + 1, size(words))"))
            .join(parts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
            .join(parts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest"))
    totals = words.where("word IS NULL").select("lang", F.col("n").alias("total"))
    sizes = known.join(F.broadcast(totals), "lang").select(F.col("key").alias("start"), "lang", F.col("total").alias("n"))
    wide = "cast({} as decimal(19, 0))"
    score = F.expr(f"(1000BD * {wide.format('a')} * {wide.format('n')}) div ({wide.format('l')} * {wide.format('r')})")
    scored = (cuts.withColumn("start", F.col("words")[0]).join(sizes, "start").withColumn("score", score)
              .groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.col("score").desc(), F.col("a").desc()]
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    named = (best.select("*", F.posexplode("words").alias("place", "key")).join(known.select("key", "word"), "key")
             .groupBy("lang", "words", "a", "l", "r", "n", "score")
             .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("named"))
             .withColumn("phrase", F.array_join("named.word", " ")))
    last = Window.partitionBy("lang").orderBy(*order, F.col("phrase"))
    return (named.withColumn("rank", F.row_number().over(last).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
