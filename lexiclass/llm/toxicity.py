"""Toxicity by a classifier chain over words.

Categories are predicted one after another. Each has a linear model over the
words of a text and over the probabilities of the categories before it. While
training, those probabilities come from models that did not see the text, so a
later model learns how far the earlier ones can be trusted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.storage import stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 6)


def distinct_words(text: str) -> set[str]:
    """The words of a text, and the beginnings of the longer ones, which inflected forms share."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:size] + "-" for w in words if len(w) > size} for size in BEGINNINGS))


@dataclass
class Link:
    """One category's model: a weight per listed word, per earlier category, and a constant."""

    weights: np.ndarray
    constant: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.constant, -30, 30)))


@dataclass
class Chain:
    categories: tuple[str, ...]
    words: dict[str, int]
    links: list[Link]

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """``[texts, categories]``, each category seeing those before it."""
        features = np.zeros((len(texts), len(self.words) + len(self.links)), np.float32)
        for row, text in enumerate(texts):
            features[row, [self.words[w] for w in distinct_words(text) & self.words.keys()]] = 1
        out = features[:, len(self.words):]
        for at, link in enumerate(self.links):
            out[:, at] = link.probability(features[:, : len(self.words) + at])
        return out.astype(float)


def fit_link(features: np.ndarray, labels: np.ndarray, penalty: float = 0.0002, steps: int = 300) -> Link:
    """Logistic regression with an absolute penalty, which leaves chance words without weight."""
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-4, 1 - 1e-4))
    link = Link(np.zeros(features.shape[1], np.float32), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return link
    pace = 4.0 / max(1.0, float((features ** 2).sum(axis=1).mean()))
    ahead, constant, momentum = link.weights, link.constant, 1.0
    for _ in range(steps):
        wrong = Link(ahead, constant).probability(features) - labels
        moved = ahead - pace * (features.T @ wrong / len(labels))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - pace * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = (moved + (momentum - 1) / faster * (moved - link.weights)).astype(np.float32)
        constant -= pace * float(wrong.mean())
        link, momentum = Link(moved.astype(np.float32), constant), faster
    return link


def fit_links(features: np.ndarray, labels: np.ndarray, folds: int, seed: int) -> list[Link]:
    """The links of a chain; ``labels`` is ``[texts, categories]``."""
    fold = np.random.default_rng(seed).permutation(len(features)) % folds
    links = []
    for own in labels.T:
        links.append(fit_link(features, own))
        if len(links) == labels.shape[1]:
            break
        unseen = np.zeros((len(features), 1), np.float32)
        for part in range(folds):
            unseen[fold == part, 0] = fit_link(features[fold != part], own[fold != part]).probability(features[fold == part])
        features = np.hstack([features, unseen])
    return links


def train_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], sample: int = 8000,
                words_per_category: int = 300, folds: int = 5, seed: int = 11) -> Chain:
    """Fit a chain on at most ``sample`` labelled documents, drawn by hash.

    ``labels`` has ``doc_id`` and a 0/1 column per category, in chain order;
    rows with a null label are left out. The models see the words and beginnings whose
    frequency differs most between the two values of a category. Without
    labelled documents every probability is close to 0.
    """
    @F.pandas_udf("array<string>")
    def words_of(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda text: sorted(distinct_words(text)))

    marked = labels.select("doc_id", *[F.col(c).cast("double").alias(f"label_{n}") for n, c in enumerate(categories)]).dropna()
    drawn = marked.orderBy(F.xxhash64(F.lit(seed), "doc_id"), *marked.columns).limit(sample)
    own = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    own = stored(own.withColumn("words", words_of("text")).drop("text"), "labelled-words")
    names = [f"label_{n}" for n in range(len(categories))]
    total, *positive = own.agg(F.count("*"), *[F.coalesce(F.sum(n), F.lit(0.0)) for n in names]).first()
    counts = own.select(F.explode("words").alias("word"), *names).groupBy("word").agg(F.count("*").alias("n"), *[F.sum(n).alias(n) for n in names])
    words: dict[str, int] = {}
    for name, ones in zip(names, positive):
        if not 0 < ones < total:
            continue
        share = F.col("n") / total
        gap = F.abs(F.col(name) / ones - (F.col("n") - F.col(name)) / (total - ones))
        telling = counts.where(f"n >= 3 and n < {total}").orderBy(F.desc(gap / F.sqrt(share * (1 - share))), "word").limit(words_per_category)
        for row in telling.select("word").collect():
            words.setdefault(row["word"], len(words))
    listed = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    rows = own.select("doc_id", *names, F.array_intersect("words", listed).alias("words")).orderBy("doc_id", *names).collect()
    features = np.zeros((len(rows), len(words)), np.float32)
    for at, row in enumerate(rows):
        features[at, [words[w] for w in row["words"]]] = 1
    values = np.array([[row[n] for n in names] for row in rows], np.float32).reshape(-1, len(names))
    return Chain(categories, words, fit_links(features, values, folds, seed))


def category_probabilities(text: Column, chain: Chain) -> Column:
    """One probability per category as an array in chain order; null reads as the empty text."""
    @F.pandas_udf("array<double>")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series(list(chain.probabilities(texts.fillna("").tolist())))

    return judge(text)


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.4) -> DataFrame:
    """``doc_id``, a probability per category and ``rejected``, for every document and its whole text.

    The last category of the chain decides. Repeated rows are scored alike; an
    empty table gives an empty result.
    """
    scored = docs.select("doc_id", category_probabilities(F.col("text"), chain).alias("scores"))
    columns = [F.get("scores", F.lit(n)).alias(f"p_{c}") for n, c in enumerate(chain.categories)]
    return scored.select("doc_id", *columns, (F.get("scores", F.lit(len(columns) - 1)) >= threshold).alias("rejected"))


def without_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.4) -> DataFrame:
    """The documents whose last category stays below the threshold, with all their columns."""
    return docs.where(F.get(category_probabilities(docs["text"], chain), F.lit(len(chain.links) - 1)) < threshold)
