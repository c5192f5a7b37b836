"""URL filters: explicit rules first, then a judgement from the words of the address.

Names in hosts are often several words written together. A unigram model of the
words that addresses use splits them by the likeliest path, and multinomial
naive Bayes, trained on the addresses that hold a listed term against all others,
judges them by their host and path words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.storage import ascii_lower, stored


@dataclass(frozen=True)
class Rule:
    """Applies to a host with all its subdomains and to paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


# Words that mark unwanted sites; addresses with one are training examples for blocking.
UNWANTED_TERMS = ("adult", "bet", "casino", "gambling", "jackpot", "loan", "pills", "poker", "porn", "viagra", "xxx")
LONGEST_WORD = 24
TOKEN = re.compile(r"[^\W\d_]+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both are empty for null and for addresses without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (ascii_lower(F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def matched_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest fitting rule, null without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.name)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def split_name(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The cheapest split of a name into words; letters outside known words cost ``unknown`` each."""
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + unknown, end - 1)]
        for start in range(max(0, end - LONGEST_WORD), end):
            if (cost := costs.get(name[start:end])) is not None:
                options.append((best[start] + cost, start))
        cost, start = min(options)
        best.append(cost)
        back.append(start)
    words, end, loose = [], len(name), ""
    while end:
        start = back[end]
        if name[start:end] in costs:
            words += [loose] * bool(loose) + [name[start:end]]
            loose = ""
        else:
            loose = name[start:end] + loose
        end = start
    return (words + [loose] * bool(loose))[::-1]


def address_words(pages: DataFrame) -> DataFrame:
    """``word, n``: how many addresses use each word that stands alone in a host or path."""
    words = F.regexp_extract_all(F.concat_ws("/", "host", ascii_lower(F.col("path"))), F.lit(r"[\p{L}]+"), F.lit(0))
    return pages.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def host_costs(words: DataFrame, vocabulary: int) -> dict[str, float]:
    """Negative log probability of the most frequent words of at least two letters.

    Every word pays for its length too, so that a name that is itself in the
    table can still fall apart into much more frequent words.
    """
    kept = words.where((F.length("word") > 1) & (F.length("word") <= LONGEST_WORD))
    rows = kept.orderBy(F.desc("n"), "word").limit(vocabulary).collect()
    total = sum(r["n"] for r in rows) or 1
    return {r["word"]: math.log(total / r["n"]) for r in rows}


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], terms: tuple[str, ...] = UNWANTED_TERMS,
               vocabulary: int = 50_000) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    ``score`` is the log odds for blocking from naive Bayes; it decides where no
    rule fits. Names are split by the ``vocabulary`` most frequent words of all
    addresses. Every word counts for the score: as many of the most frequent are
    looked up in memory, and the others are joined to the table of counts. Null, empty and malformed addresses have an empty host
    and path and are judged by the class shares. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    pages = pages.select("*", rule.alias("rule"), verdict.alias("rule_verdict"))
    costs = host_costs(address_words(pages), vocabulary) | {term: 1.0 for term in terms}
    unknown = 2 + max(costs.values(), default=1.0)

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(maxsize=100_000)
        def host_words(host: str) -> list[str]:
            return [f"host:{w}" for name in TOKEN.findall(host) for w in split_name(name, costs, unknown)]

        for frame in batches:
            own = [host_words(h) + [f"path:{w}" for w in TOKEN.findall(p.lower())] for h, p in zip(frame["host"], frame["path"])]
            yield frame.assign(words=own)

    kinds = ", ".join(f"{name} {kind}" for name, kind in pages.dtypes)
    segmented = pages.mapInPandas(segment, f"{kinds}, words array<string>")
    worded = stored(segmented.withColumn("row", F.monotonically_increasing_id()), "address-words")
    unwanted = F.arrays_overlap("words", F.array(*[F.lit(f"host:{t}") for t in terms]))
    labelled = worded.select("words", F.when(unwanted, "block").otherwise("allow").alias("label"))
    classes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    counts = (labelled.select("label", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count_if(F.col("label") == "block").alias("block"), F.count_if(F.col("label") != "block").alias("allow")))
    sums = counts.agg(F.sum("block"), F.sum("allow"), F.count("*")).first()
    block_total, allow_total, size = (x or 0 for x in sums)
    prior = math.log((classes.get("block", 0) + 1) / (classes.get("allow", 0) + 1))
    rows = counts.orderBy(F.desc(F.col("block") + F.col("allow")), "word").limit(vocabulary).collect()
    odds = {r["word"]: math.log((r["block"] + 1) / (block_total + size)) - math.log((r["allow"] + 1) / (allow_total + size))
            for r in rows}

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            scores = [prior + sum(odds.get(w, 0.0) for w in words) for words in frame["words"]]
            yield frame.drop(columns="words").assign(score=scores)

    def infrequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = [(row, w) for row, words in zip(frame["row"], frame["words"]) for w in words if w not in odds]
            yield pd.DataFrame(found, columns=["row", "word"])

    scored = worded.mapInPandas(score, f"{kinds}, row long, score double")
    if size > len(odds):
        each = F.log((F.col("block") + 1) / (block_total + size)) - F.log((F.col("allow") + 1) / (allow_total + size))
        # Added in order of size, so that equal addresses get equal sums.
        total = F.aggregate(F.array_sort(F.collect_list("odds")), F.lit(0.0), lambda most, x: most + x)
        others = (worded.select("row", "words").mapInPandas(infrequent, "row long, word string")
                  .join(counts.select("word", each.alias("odds")), "word").groupBy("row").agg(total.alias("others")))
        scored = scored.join(others, "row", "left").withColumn("score", F.col("score") + F.coalesce("others", F.lit(0.0)))
    judged = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", judged).alias("verdict"), "score")
