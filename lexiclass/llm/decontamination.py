"""Benchmark decontamination: find evaluation texts inside training documents.

Each batch of documents is a shard with its own FM-index over word numbers. All
windows of the benchmark are searched in it backward at once; their places are
located by sampled suffix positions and merged into spans to remove. A word that
no benchmark text uses cannot lie in an occurrence, so the index holds only the
stretches between such words that are long enough for a window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.fm_index import FMIndex
from lexiclass.llm.spans import digest
from lexiclass.llm.storage import by_size

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Letters to lower case; signs, spaces and controls to a space; other bytes stay.
BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
RESULT = "n_words long, n_hit long, n_items long, items_sha256 string, spans string, contaminated boolean"
# The benchmark travels to every task; a larger one is to be searched in parts.
MOST_BENCHMARK_CHARS = 200_000_000
SHARD_CHARS = 5_000_000


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(BYTES).split()


@dataclass
class Phrases:
    """Benchmark windows as word numbers, grouped by length, with the items that hold each."""

    numbers: dict[bytes, int]
    windows: dict[int, np.ndarray]
    items: dict[int, list[frozenset[str]]]


def phrases(items: list[tuple[object, str | None]], window: int) -> Phrases:
    """All windows of ``window`` words; a shorter item is one window, an item without words none."""
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        own = [numbers.setdefault(w, len(numbers) + 1) for w in words(text or "")]
        for at in range(max(1, len(own) - window + 1) if own else 0):
            found.setdefault(tuple(own[at: at + window]), set()).add(str(item))
    sizes = sorted({len(w) for w in found})
    groups = {size: [w for w in found if len(w) == size] for size in sizes}
    return Phrases(numbers, {k: np.array(v) for k, v in groups.items()}, {k: [frozenset(found[w]) for w in v] for k, v in groups.items()})


def stretches(numbers: np.ndarray, least: int) -> np.ndarray:
    """Places of non-zero runs of at least ``least`` numbers, each with the zero that ends it."""
    known = np.concatenate([[False], numbers > 0, [False]])
    edge = np.flatnonzero(known[1:] != known[:-1])
    starts, ends = edge[::2], edge[1::2]
    long = ends - starts >= least
    sizes = ends[long] - starts[long] + 1
    return np.repeat(starts[long] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def search_shard(texts: list[str], wanted: Phrases) -> list[tuple[int, np.ndarray, set[str]]]:
    """Per text: number of words, which words are hit, and the items found."""
    own = [np.fromiter(map(wanted.numbers.get, w, repeat(0)), np.int32, len(w)) for w in map(words, texts)]
    sizes = np.array([len(x) for x in own], np.int64)
    # A zero after each text keeps occurrences within it.
    begins = np.cumsum(sizes + 1) - sizes - 1
    joined = np.zeros(int((sizes + 1).sum()), np.int32)
    for begin, x in zip(begins, own):
        joined[begin: begin + len(x)] = x
    covered, items = np.zeros(len(joined), bool), [set() for _ in texts]
    places = stretches(joined, min(wanted.windows, default=1)) if wanted.windows else np.empty(0, np.int64)
    if len(places):
        index = FMIndex(joined[places])
        for size, windows in wanted.windows.items():
            low, high = index.search(windows)
            found = np.repeat(np.arange(len(windows)), high - low)
            offset = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            at = places[index.locate(low[found] + offset)]
            covered[(np.unique(at)[:, None] + np.arange(size)).ravel()] = True
            holders = np.searchsorted(begins, at, side="right") - 1
            for text, window in np.unique(np.stack([holders, found], axis=1), axis=0):
                items[text] |= wanted.items[size][window]
    return [(int(n), covered[b: b + n], i) for n, b, i in zip(sizes, begins, items)]


def removal_spans(text: str, hit: np.ndarray) -> str:
    """``start:end`` of the merged stretches of hit words, in code points."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
    if not len(edges):
        return ""
    places = [m.span() for m in WORD.finditer(text)]
    return ",".join(f"{places[a][0]}:{places[b - 1][1]}" for a, b in edges.reshape(-1, 2))


def overlap_with(text: Column, benchmark: DataFrame, window: int = 13, share: int = 20) -> Column:
    """What a text column shares with ``benchmark`` (``item_id, text``), as a struct.

    A text is contaminated when hit words make up at least one in ``share`` of its
    words. Null and empty texts have no words; an empty benchmark hits nothing;
    items with equal texts are all listed. Texts are judged one by one, so
    repeated rows get equal results.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > MOST_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {chars} characters; search it in parts of at most {MOST_BENCHMARK_CHARS}")
    wanted = phrases([(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").collect()], window)

    @F.pandas_udf(RESULT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            rows = []
            for shard in by_size([pd.DataFrame({"text": series.fillna("")})], SHARD_CHARS):
                own = shard["text"].tolist()
                for text, (n, hit, items) in zip(own, search_shard(own, wanted)):
                    n_hit = int(hit.sum())
                    rows.append((n, n_hit, len(items), digest(",".join(sorted(items))), removal_spans(text, hit), n_hit > 0 and share * n_hit >= n))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return judge(text)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, spans, contaminated`` for every document."""
    return docs.select("doc_id", overlap_with(F.col("text"), benchmark, window).alias("found")).select("doc_id", "found.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return docs.where(~overlap_with(docs["text"], benchmark, window)["contaminated"])
