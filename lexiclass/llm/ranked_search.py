"""Ranked lexical search of all documents for a set of query texts.

Documents are reduced to the terms that the queries use. Each task arranges its
documents in a frequent-pattern tree: terms are ordered from the most to the least
frequent, so that documents with the same common terms share a path. Every node
knows, for each of its branches, the highest frequency of each term and the smallest
length factor below it. These bound the score of any document of the branch, and a
query descends into the most promising branch first and leaves out those that cannot
reach its best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.llm.storage import stored, texts

ITEMS_AT_ONCE = 1000
ENTRIES_AT_ONCE = 4_000_000
LEAF = 512
SPLIT = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of digits, letters and anything beyond ASCII, with A to Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(SPLIT).split()


def _gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight: rises with ``tf``, falls with ``m``."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


@dataclass
class Entries:
    """Documents as rows of terms, sorted so that equal beginnings are neighbours."""

    ids: np.ndarray
    m: np.ndarray
    starts: np.ndarray
    term: np.ndarray
    tf: np.ndarray

    def at(self, row: int, depth: int) -> int:
        place = self.starts[row] + depth
        return int(self.term[place]) if place < self.starts[row + 1] else -1


@dataclass
class Node:
    """Branches below a shared path, or single documents in a leaf.

    ``gain`` is the most that ``term`` can add in ``branch`` for each unit of weight.
    """

    size: int
    branch: np.ndarray
    term: np.ndarray
    gain: np.ndarray
    below: list[Node] = field(default_factory=list)
    ids: np.ndarray | None = None

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """The most that a document of each branch can score; its score in a leaf."""
        weight = weights[self.term]
        used = np.flatnonzero(weight)
        # Scores stay far below 2^53, so sums of doubles are exact.
        return np.bincount(self.branch[used], weight[used] * self.gain[used], self.size).astype(np.int64)


def _node(entries: Entries, edges: np.ndarray) -> Node:
    """A node whose branches are the rows between ``edges``."""
    first, last = entries.starts[edges[0]], entries.starts[edges[-1]]
    sizes = entries.starts[edges[1:]] - entries.starts[edges[:-1]]
    branch, term, tf = np.repeat(np.arange(len(sizes)), sizes), entries.term[first:last], entries.tf[first:last]
    m = np.minimum.reduceat(entries.m, edges[:-1]) if edges[-1] == len(entries.m) else \
        np.minimum.reduceat(entries.m, edges)[:-1]
    if len(sizes) < edges[-1] - edges[0]:
        key = (branch << 32) + term
        order = np.argsort(key)
        key, tf = key[order], tf[order]
        heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        branch, term, tf = key[heads] >> 32, key[heads] & 0xFFFFFFFF, np.maximum.reduceat(tf, heads)
    return Node(len(sizes), branch, term, _gain(tf, m[branch]))


def build_tree(entries: Entries, low: int, high: int) -> Node:
    """The tree over rows ``low`` to ``high``; paths without a fork are one step."""
    if high - low <= LEAF:
        leaf = _node(entries, np.arange(low, high + 1))
        leaf.ids = entries.ids[low:high]
        return leaf
    depth = 0
    while entries.at(low, depth) == entries.at(high - 1, depth) >= 0:
        depth += 1
    place = entries.starts[low:high] + depth
    ended = place >= entries.starts[low + 1: high + 1]
    if ended.all():  # many documents with the same terms and different frequencies
        edges = np.r_[np.arange(low, high, LEAF), high]
    else:
        step = np.where(ended, -1, entries.term[np.minimum(place, len(entries.term) - 1)])
        edges = np.r_[low, low + 1 + np.flatnonzero(step[1:] != step[:-1]), high]
    node = _node(entries, edges)
    node.below = [build_tree(entries, a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
    return node


def search_tree(root: Node, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best documents, equal scores by id; ``weights`` holds 0 for terms not asked for."""
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting = [(0, root)]
    while waiting:
        most, node = waiting.pop()
        least = int(best[-1]) if len(best) == k else 1
        if node is not root and most < least:
            continue
        bounds = node.bounds(weights)
        good = np.flatnonzero(bounds >= least)
        if node.ids is None:
            waiting += [(int(bounds[i]), node.below[i]) for i in good[np.argsort(bounds[good], kind="stable")]]
        elif len(good):
            ids, scores = np.r_[best_ids, node.ids[good]], np.r_[best, bounds[good]]
            order = np.lexsort((ids, -scores))[:k]
            best_ids, best = ids[order], scores[order]
    return best_ids, best


def _entries(rows: list[tuple[int, int, np.ndarray, np.ndarray]], k: int) -> Entries:
    """Sort ``id, m, terms, frequencies``. Of documents equal in all but id only the first ``k`` can rank."""
    same: dict[tuple[bytes, bytes, int], list[int]] = {}
    for doc, m, term, tf in rows:
        same.setdefault((term.astype(">u4").tobytes(), tf.tobytes(), m), []).append(doc)
    kept = [(*key, doc) for key in sorted(same) for doc in sorted(same[key])[:k]]
    return Entries(np.array([row[3] for row in kept], np.int64), np.array([row[2] for row in kept], np.int64),
                   np.cumsum([0, *(len(row[0]) // 4 for row in kept)]),
                   np.frombuffer(b"".join(row[0] for row in kept), ">u4").astype(np.int64),
                   np.frombuffer(b"".join(row[1] for row in kept), np.int64))


def _search_block(docs: DataFrame, items: list[Counter], k: int) -> DataFrame:
    """``item, doc_id, score`` with the best documents of each task for each of the ``items``."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items)))}
    numbers = {term: i + 1 for term, i in vocabulary.items()}

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch["text"].to_pylist():
                words = terms(text)
                term, tf = np.unique(np.array([*filter(None, map(numbers.get, words))], np.int64), return_counts=True)
                lengths.append(len(words))
                found.append(term - 1)
                counts.append(tf)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int64())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "tf"])

    vectors = stored(docs.mapInArrow(restrict, "doc_id long, n long, terms array<long>, tf array<long>"), "vectors")
    with_terms, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[holding["term"].to_numpy()] = holding["count"].to_numpy()
    place = np.empty(len(df), np.int64)
    place[np.argsort(-df, kind="stable")] = np.arange(len(df))
    weight = [math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in df.tolist()]
    queries = [{int(place[vocabulary[term]]): times * weight[vocabulary[term]] for term, times in item.items()} for item in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            entries = _entries(rows, k)
            root = build_tree(entries, 0, len(entries.ids))
            found = []
            for query in queries:
                weights = np.zeros(len(place))
                weights[list(query)] = list(query.values())
                found.append(search_tree(root, weights, k))
            item = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
            return pa.RecordBatch.from_arrays([pa.array(item), pa.array(np.concatenate([ids for ids, _ in found])),
                                               pa.array(np.concatenate([scores for _, scores in found]))], ["item", "doc_id", "score"])

        rows, size = [], 0
        for batch in batches:
            for doc, n, term, tf in zip(*(batch[name].to_pylist() for name in ("doc_id", "n", "terms", "tf")), strict=True):
                ranked = place[term]
                order = np.argsort(ranked)
                rows.append((doc, 25 + 75 * n * with_terms // length, ranked[order], np.array(tf, np.int64)[order]))
                size += len(term)
                if size >= ENTRIES_AT_ONCE:
                    yield results(rows)
                    rows, size = [], 0
        if rows:
            yield results(rows)

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item, equal scores by document id.

    A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for ``N`` documents
    with terms, ``df`` of them with this one. Documents longer than the average are
    marked down. Terms repeated in an item count repeatedly.

    ``docs``: ``doc_id, text``; ``items``: ``item_id, text``; other columns do not
    matter. Returns ``item_id, rank, doc_id, score``. Null and empty texts have no
    terms: such documents are never found, and such items find nothing, as do all
    items when there are no documents. Rows of ``items`` that repeat id and text count
    once; different texts under one id are ranked as different items. Items are
    searched a thousand at a time.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = -(-asked.count() // ITEMS_AT_ONCE) or 1
    columns = ["item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"]
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        results = _search_block(texts(docs), [Counter(terms(row["text"])) for row in rows], k)
        best = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        ranked = results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(ranked.join(F.broadcast(names), "item").select(*columns))
    return reduce(DataFrame.unionByName, found)
