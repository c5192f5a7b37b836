"""Removal of passages that an earlier document already has, word for word.

Every document is cut into blocks of half a passage, which serve as anchors: wherever
a passage repeats, the repetition holds one of these blocks whole, though at any place.
So every rolling window of that size is looked up among the blocks. Around the hits,
passages are extended word by word for as long as they stay equal to an earlier one;
this compares windows by hash, so that a passage shared by very many documents costs
each of them one lookup and never a comparison with every other.

Before that, a sample of short phrases is counted. A window with a phrase that occurs
only once cannot repeat, so most text never leaves its task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.key_set import KeySet, key_set
from lexiclass.llm.keys import mixed, word_hashes
from lexiclass.llm.storage import stored, texts

CHUNK_CHARS = 3_000_000
PHRASE = 8
SAMPLE = 12  # one phrase in twelve, chosen by its hash, is counted
BASE = 0x9E3779B97F4A7C15
BLOCKS = 40  # counts of blocks are kept above bit 40 of counts of documents


@dataclass
class Words:
    """The words of several documents in a row."""

    doc: np.ndarray       # document of each word
    place: np.ndarray     # place of each word in its document
    left: np.ndarray      # words from here to the end of the document
    sums: np.ndarray
    powers: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """A key for the ``size`` words from each place on; meaningless where fewer are left."""
        count = max(0, len(self.doc) - size + 1)
        inverse = np.cumprod(np.r_[np.uint64(1), np.full(max(count, 1) - 1, pow(BASE, -1, 1 << 64), np.uint64)])[:count]
        keys = np.zeros(len(self.doc), np.uint64)
        keys[:count] = mixed((self.sums[size:] - self.sums[:count]) * inverse)
        return keys


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Words of the texts, about three million characters at a time."""
    def join() -> Words:
        sizes = np.array([len(hashes) for hashes in found])
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1])
        powers = np.cumprod(np.r_[np.uint64(1), np.full(ends[-1], BASE, np.uint64)])[:-1]
        sums = np.r_[np.uint64(0), np.cumsum(np.concatenate(found) * powers, dtype=np.uint64)]
        return Words(np.repeat(np.array(ids), sizes), at - np.repeat(ends - sizes, sizes), np.repeat(ends, sizes) - at, sums, powers)

    ids, found, chars = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids.append(doc)
            found.append(word_hashes(text.encode("utf-8", "surrogatepass").split()))
            chars += len(text)
            if chars >= CHUNK_CHARS:
                yield join()
                ids, found, chars = [], [], 0
    if ids:
        yield join()


def _any_within(marks: np.ndarray, size: int) -> np.ndarray:
    """Whether one of the ``size`` marks from each place on is set."""
    sums = np.r_[0, np.cumsum(marks)]
    return sums[np.minimum(np.arange(len(marks)) + size, len(marks))] > sums[:-1]


def _distinct_per_document(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Places of the first of equal keys in each document."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    return order[np.r_[True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])][:len(order)]]


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values.view(np.int64)) for name, values in columns.items()})


@dataclass
class Passages:
    """Finds windows of ``length`` words that may repeat; ``phrases`` and ``anchors`` narrow them down."""

    length: int
    phrases: KeySet | None = None
    anchors: KeySet | None = None

    @property
    def block(self) -> int:
        """The longest block of which any window holds one whole."""
        return (self.length + 1) // 2

    @property
    def phrase(self) -> int:
        return min(PHRASE, self.block)

    def sampled(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        keys = words.windows(self.phrase)
        return keys, (words.left >= self.phrase) & (keys % np.uint64(SAMPLE) == 0)

    def repeatable(self, words: Words) -> np.ndarray:
        """Windows without a phrase that is known to occur only once."""
        keys, sampled = self.sampled(words)
        single = sampled & ~self.phrases.holds(keys)
        return (words.left >= self.length) & ~_any_within(single, self.length - self.phrase + 1)

    def probes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Rolling windows of one block within the repeatable windows, and their keys."""
        inside = _any_within(self.repeatable(words)[::-1], self.length - self.block + 1)[::-1]
        return np.flatnonzero(inside), words.windows(self.block)[inside]

    def anchored(self, words: Words) -> np.ndarray:
        """Places of repeatable windows that hold an anchor."""
        places, keys = self.probes(words)
        hits = np.zeros(len(words.doc), bool)
        hits[places[self.anchors.holds(keys)]] = True
        return np.flatnonzero(self.repeatable(words) & _any_within(hits, self.length - self.block + 1))


def _merge(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turn the starts of windows into the longest passages that they cover."""
        for batch in batches:
            first, last = [], []
            for starts in batch["starts"]:
                starts = np.sort(starts.values.to_numpy())
                gaps = np.flatnonzero(starts[1:] > starts[:-1] + length)
                first.append(starts[np.r_[0, gaps + 1]])
                last.append(starts[np.r_[gaps, len(starts) - 1]] + length)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(first, pa.list_(pa.int64())),
                                              pa.array(last, pa.list_(pa.int64()))], ["doc_id", "first", "last"])
    return merge


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Where documents repeat ``length`` words or more of a document with a smaller id.

    Returns ``doc_id, first, last`` for documents that do: arrays of the first word of
    each longest passage and of the word after its end, counted from 0.
    """
    source, plain = texts(docs), Passages(length)

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read(batches):
            keys, sampled = plain.sampled(words)
            found, n = np.unique(keys[sampled], return_counts=True)
            yield _rows(key=found, n=n)

    phrases = source.mapInArrow(count_phrases, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    repeatable = Passages(length, key_set(stored(phrases, "phrases")))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read(batches):
            places, keys = repeatable.probes(words)
            block = words.place[places] % repeatable.block == 0
            found, number = np.unique(keys, return_inverse=True)
            documents = np.bincount(number[_distinct_per_document(keys, words.doc[places])], minlength=len(found))
            yield _rows(key=found, n=documents + (np.bincount(number[block], minlength=len(found)) << BLOCKS))

    probed = source.mapInArrow(probe, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    anchors = probed.where((F.shiftright("n", BLOCKS) > 0) & (F.col("n").bitwiseAND((1 << BLOCKS) - 1) > 1))
    anchored = Passages(length, repeatable.phrases, key_set(stored(anchors.select("key"), "anchors")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read(batches):
            places = anchored.anchored(words)
            yield _rows(key=words.windows(length)[places], doc_id=words.doc[places], start=words.place[places])

    windows = source.mapInArrow(extend, "key long, doc_id long, start long")
    earliest = windows.groupBy("key").agg(F.min("doc_id").alias("earliest"))
    starts = (windows.join(earliest, "key").where("doc_id > earliest")
              .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))
    return starts.mapInArrow(_merge(length), "doc_id long, first array<long>, last array<long>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, words_in, removed = [], [], []
        for text, first, last in zip(*(batch[name].to_pylist() for name in ("text", "first", "last")), strict=True):
            words = text.encode("utf-8", "surrogatepass").split()
            words_in.append(len(words))
            for start, end in zip(reversed(first or []), reversed(last or []), strict=True):
                del words[start:end]
            removed.append(words_in[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words_in, pa.int64()),
                                          pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too.

    Words lie between ASCII white space. A word goes if it lies in ``length``
    consecutive words that also stand in an earlier document; all are judged on the
    texts as given. Repetitions within one document stay.

    Returns ``doc_id, text, n_words, n_removed``: the kept words joined by single
    spaces, the number of words before, and how many went. Null and empty texts have
    no words, shorter texts lose none, and an empty table gives no rows. ``doc_id``
    must be unique; columns other than ``doc_id`` and ``text`` do not matter.
    """
    found = stored(repeated_passages(docs, length), "passages")
    key = F.xxhash64("doc_id").alias("key")
    affected = key_set(found.select(key))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cut(batch.filter(pa.array(~affected.holds(batch["key"].to_numpy().view(np.uint64)))) for batch in batches)

    def these(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(affected.holds(batch["key"].to_numpy().view(np.uint64)))).select(["doc_id", "text"])

    # Only texts that lose words meet their passages in a join; the others stay where they are.
    source, result = texts(docs).select("*", key), "doc_id long, text string, n_words long, n_removed long"
    empty = F.lit(None).cast("array<long>")
    return (source.select("*", empty.alias("first"), empty.alias("last")).mapInArrow(others, result)
            .unionByName(source.mapInArrow(these, "doc_id long, text string").join(found, "doc_id", "left").mapInArrow(_cut, result)))
