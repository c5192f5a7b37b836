"""Profiling tables: per-class word clouds, collocations, length statistics.

These are the tables behind the charts of a corpus review (word clouds,
length density plots), computed as grouped Spark jobs so they work on corpora
of any size; drawing them is left to whatever reads the tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.functions.lexicon import ENGLISH_STOP_WORDS
from lexiclass.functions.text import CLOUD_WORD_PATTERN, word_count
from lexiclass.sources.tables import stored

# Kernel contributions beyond this many bandwidths underflow to 0.0 in double
# precision (exp(-800) is below the smallest double), so skipping them
# changes no density value.
KERNEL_REACH = 40.0


def _cloud_word(w: Column) -> Column:
    lowered = F.lower(w)
    return F.when(lowered.endswith("'s"), F.left(lowered, F.length(lowered) - 2)).otherwise(lowered)


def _keep_word(w: Column) -> Column:
    return ~w.rlike("^\\p{Nd}+$") & (F.length(w) > 0)


def cloud_words(text: Column) -> Column:
    """Word-cloud words of a text, lower-cased, trailing "'s" removed, pure
    numbers dropped (stop words are removed by the caller)."""
    raw = F.regexp_extract_all(text, F.lit(CLOUD_WORD_PATTERN), 0)
    return F.filter(F.transform(raw, _cloud_word), _keep_word)


def merge_plurals(counts: DataFrame, key: Sequence[str], word_col: str = "word") -> DataFrame:
    """Fold ``w + 's'`` into ``w`` when both occur (not for words ending in
    'ss'). Returns the merged counts and a ``std`` map from every word to
    the word it was counted under."""
    key = list(key)
    plural = F.col(word_col).endswith("s") & ~F.col(word_col).endswith("ss") & (F.length(word_col) > 1)
    cands = counts.where(plural).select(*key, F.col(word_col).alias("_plural"),
                                        F.expr(f"substring({word_col}, 1, length({word_col}) - 1)").alias("_base"),
                                        F.col("count").alias("_pc"))
    singles = counts.select(*key, F.col(word_col).alias("_base"))
    matched = cands.join(singles, [*key, "_base"], "left_semi")
    kept = counts.join(matched.select(*key, F.col("_plural").alias(word_col)), [*key, word_col], "left_anti")
    extra = matched.groupBy(*key, F.col("_base").alias(word_col)).agg(F.sum("_pc").alias("_extra"))
    merged = (kept.join(extra, [*key, word_col], "left")
              .select(*key, word_col, (F.col("count") + F.coalesce("_extra", F.lit(0))).cast("bigint").alias("count")))
    std = (counts.select(*key, word_col).join(matched.select(*key, F.col("_plural").alias(word_col), "_base"),
                                              [*key, word_col], "left")
           .select(*key, word_col, F.coalesce("_base", F.col(word_col)).alias("std")))
    return merged, std


def class_terms(labelled: DataFrame, top: int = 200, stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
                text_col: str = "text") -> DataFrame:
    """Top words per label with weights relative to the label's top count:
    ``label, word, count, weight, rank``."""
    raw = labelled.select("label", F.explode(F.regexp_extract_all(F.col(text_col), F.lit(CLOUD_WORD_PATTERN), 0))
                          .alias("raw"))
    words = raw.select("label", _cloud_word(F.col("raw")).alias("word"))
    counts = (words.where(_keep_word(F.col("word")) & ~F.col("word").isin(list(stop_words)))
              .groupBy("label", "word").agg(F.count(F.lit(1)).alias("count")))
    merged, _ = merge_plurals(counts, ["label"])
    order = Window.partitionBy("label").orderBy(F.col("count").desc(), F.col("word"))
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    best = F.max("count").over(Window.partitionBy("label"))
    return ranked.select("label", "word", "count", (F.col("count") / best).alias("weight"),
                         F.col("rank").cast("int"))


def collocation_score(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Log-likelihood ratio of a word pair over its table of observed and expected counts.

    ``2 * sum(observed * ln(observed / expected))`` over the four cells: with
    and without the first word, with and without the second. Empty cells add
    nothing.
    """
    both, first, second, total = (c.cast("double") for c in (both, first, second, total))
    score = F.lit(0.0)
    for observed, row, column in ((both, first, second), (first - both, first, total - second),
                                  (second - both, total - first, second),
                                  (total - first - second + both, total - first, total - second)):
        expected = row * column / total
        score = score + F.when((observed > 0) & (expected > 0), observed * F.log(observed / expected)).otherwise(0.0)
    return 2 * score


def class_collocations(labelled: DataFrame, threshold: float = 30.0,
                       stop_words: Sequence[str] = ENGLISH_STOP_WORDS, text_col: str = "text") -> DataFrame:
    """Adjacent word pairs per label whose log-likelihood ratio exceeds
    ``threshold``: ``label, phrase, word1, word2, count, word1_count,
    word2_count, n_words, llr, rank``.

    Pairs are formed inside a document before stop words are removed and
    kept only when neither word is a stop word; word counts are those of the
    plural-merged unigrams.
    """
    stops = list(stop_words)
    places = [c for c in ("doc_id", "part", "parts") if "part" in labelled.columns]
    words = labelled.select("label", *places, cloud_words(F.col(text_col)).alias("w"))
    # Every word with the next one: the same rows count words and pairs.
    following = F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0)))
    steps = stored(words.select("label", F.inline(F.arrays_zip(F.col("w").alias("word1"), following.alias("word2"))))
                   .groupBy("label", "word1", "word2").agg(F.count(F.lit(1)).alias("count")), "steps")
    counts = (steps.where(~F.col("word1").isin(stops))
              .groupBy("label", F.col("word1").alias("word")).agg(F.sum("count").alias("count")))
    totals = counts.groupBy("label").agg(F.sum("count").alias("n_words"))
    merged, std = merge_plurals(counts, ["label"])
    pairs = steps.where(F.col("word2").isNotNull())
    if places:
        ends = (words.where((F.col("parts") > 1) & (F.size("w") > 0))
                .select("label", "doc_id", "part", F.element_at("w", 1).alias("word2"), F.element_at("w", -1).alias("last")))
        before = F.lag("last").over(Window.partitionBy("doc_id").orderBy("part"))
        spanning = ends.select("label", before.alias("word1"), "word2", F.lit(1).cast("bigint").alias("count"))
        pairs = pairs.unionByName(spanning.where(F.col("word1").isNotNull()))
    bigrams = (pairs.where(~F.col("word1").isin(stops) & ~F.col("word2").isin(stops))
               .groupBy("label", "word1", "word2").agg(F.sum("count").alias("count")))
    word_counts = std.join(merged.withColumnRenamed("word", "std").withColumnRenamed("count", "c"), ["label", "std"])
    w1 = word_counts.select("label", F.col("word").alias("word1"), F.col("c").alias("word1_count"))
    w2 = word_counts.select("label", F.col("word").alias("word2"), F.col("c").alias("word2_count"))
    scored = (bigrams.join(w1, ["label", "word1"]).join(w2, ["label", "word2"]).join(F.broadcast(totals), "label")
              .withColumn("llr", collocation_score(F.col("count"), F.col("word1_count"),
                                                   F.col("word2_count"), F.col("n_words"))))
    strong = scored.where(F.col("llr") > threshold)
    order = Window.partitionBy("label").orderBy(F.col("llr").desc(), F.col("word1"), F.col("word2"))
    return strong.select("label", F.concat_ws(" ", "word1", "word2").alias("phrase"), "word1", "word2",
                         F.col("count").cast("bigint"), F.col("word1_count").cast("bigint"),
                         F.col("word2_count").cast("bigint"), F.col("n_words").cast("bigint"), "llr",
                         F.row_number().over(order).cast("int").alias("rank"))


def word_counts(labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc_id, label, n_words`` of documents, whole or in parts."""
    counts = labelled.select("doc_id", "label", word_count(F.col(text_col)).alias("n_words"))
    if "part" not in labelled.columns:
        return counts
    return counts.groupBy("doc_id", "label").agg(F.sum("n_words").alias("n_words"))


def length_summary(counts: DataFrame) -> DataFrame:
    return counts.groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"), F.min("n_words").alias("min_words"),
        F.max("n_words").alias("max_words"), F.avg("n_words").alias("mean_words"),
        F.stddev_samp("n_words").alias("stddev_words"))


def approx_quantiles(counts: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of ``n_words`` per label (rank error about
    n / accuracy)."""
    q = F.percentile_approx("n_words", list(probs), accuracy)
    names = [f"p{round(p * 100)}" for p in probs]
    per = counts.groupBy("label").agg(q.alias("_q"))
    return per.select("label", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def length_density(counts: DataFrame, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of ``n_words`` per label on an even grid.

    Bandwidth is Scott's rule, ``stddev * n^(-1/5)``; the grid runs from
    ``min - range/2`` to ``max + range/2``. Documents are first reduced to
    distinct lengths with multiplicities, and each length contributes only to
    the grid points within ``KERNEL_REACH`` bandwidths, which are all the
    points where its contribution is not exactly zero. Labels with one
    document or zero variance are skipped.
    """
    values = counts.groupBy("label", "n_words").agg(F.count(F.lit(1)).alias("m"))
    stats = (counts.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("n_words").alias("sd"),
                                        F.min("n_words").alias("lo_v"), F.max("n_words").alias("hi_v"))
             .where((F.col("n") > 1) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("lo", F.col("lo_v") - (F.col("hi_v") - F.col("lo_v")) / 2)
             .withColumn("step", 2 * (F.col("hi_v") - F.col("lo_v")) / F.lit(points - 1)))
    joined = values.join(F.broadcast(stats.select("label", "n", "h", "lo", "step")), "label")
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.ceil((F.col("n_words") - reach - F.col("lo")) / F.col("step")), F.lit(0))
    last = F.least(F.floor((F.col("n_words") + reach - F.col("lo")) / F.col("step")), F.lit(points - 1))
    spread = joined.where(first <= last).select(
        "label", "n", "h", "lo", "step", "n_words", "m",
        F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))
    x = F.col("lo") + F.col("point") * F.col("step")
    z = (x - F.col("n_words")) / F.col("h")
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    contrib = spread.select("label", "point", (F.col("m") * F.lit(norm) * F.exp(-0.5 * z * z)
                                               / (F.col("n") * F.col("h"))).alias("d"))
    dens = contrib.groupBy("label", "point").agg(F.sum("d").alias("density"))
    grid = stats.select("label", "lo", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    return (grid.join(dens, ["label", "point"], "left")
            .select("label", F.col("point").cast("int"), (F.col("lo") + F.col("point") * F.col("step")).alias("x"),
                    F.coalesce("density", F.lit(0.0)).alias("density")))


def approx_vocabulary_size(terms: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms per label."""
    return terms.groupBy("label").agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("distinct_terms"))
