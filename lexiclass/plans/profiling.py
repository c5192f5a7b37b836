"""Corpus profiling jobs over cleaned, labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiclass.operators import features as fe
from lexiclass.operators import profiling as pr
from lexiclass.plans import sql_fragments as sqlf
from lexiclass.plans.inputs import labelled_parts, materialize


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return pr.word_counts(labelled_parts(spark, folder))


def length_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pr.length_summary(pr.word_counts(labelled_parts(spark, folder)))


def length_density(spark: SparkSession, folder: str) -> DataFrame:
    counts = materialize(pr.word_counts(labelled_parts(spark, folder)))
    return pr.length_density(counts)


def approx_word_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return pr.approx_quantiles(pr.word_counts(labelled_parts(spark, folder)))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    texts = materialize(labelled_parts(spark, folder))
    return pr.approx_vocabulary_size(fe.term_occurrences(texts, id_cols=("doc_id", "label")))


def class_terms(spark: SparkSession, folder: str) -> DataFrame:
    return pr.class_terms(materialize(labelled_parts(spark, folder)))


def class_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return pr.class_collocations(materialize(labelled_parts(spark, folder)))


WORD_COUNT_SQL = "WITH " + sqlf.labelled_ctes() + f"""
SELECT doc_id, label, {sqlf.word_count_expr('text')} AS n_words FROM labelled
"""

LENGTH_SUMMARY_SQL = "WITH " + sqlf.labelled_ctes() + f""",
wc AS (SELECT label, {sqlf.word_count_expr('text')} AS n FROM labelled)
SELECT label, CAST(count(*) AS BIGINT) AS documents, min(n) AS min_words, max(n) AS max_words,
  avg(n) AS mean_words, stddev_samp(n) AS stddev_words
FROM wc GROUP BY label
"""

LENGTH_DENSITY_SQL = "WITH " + sqlf.labelled_ctes() + f""",
wc AS (SELECT label, {sqlf.word_count_expr('text')} AS n FROM labelled),
st AS (SELECT label, count(*) AS cnt, stddev_samp(n) AS sd, min(n) AS lo_v, max(n) AS hi_v FROM wc
       GROUP BY label HAVING count(*) > 1 AND stddev_samp(n) > 0),
g AS (SELECT label, cnt, sd * pow(cnt, -0.2) AS h, unnest(range(0, 1000)) AS point,
             lo_v - (hi_v - lo_v) / 2 AS lo, 2 * (hi_v - lo_v) / 999 AS step FROM st)
SELECT g.label, CAST(point AS INTEGER) AS point, lo + point * step AS x,
  sum(exp(-0.5 * pow((lo + point * step - n) / h, 2)) / sqrt(2 * pi())) / (cnt * h) AS density
FROM g JOIN wc USING (label) GROUP BY g.label, point, lo, step, cnt, h
"""

_WORD = sqlf.WORD
CLASS_TERMS_SQL = "WITH " + sqlf.labelled_ctes() + f""",
raw AS (SELECT label, lower(unnest(regexp_extract_all(text, '{_WORD}[\\p{{L}}\\p{{N}}_'']*'))) AS w FROM labelled),
trimmed AS (SELECT label, CASE WHEN suffix(w, '''s') THEN w[1:length(w) - 2] ELSE w END AS word FROM raw),
kept AS (SELECT label, word FROM trimmed
         WHERE NOT regexp_matches(word, '^\\p{{Nd}}+$') AND length(word) > 0
           AND NOT list_contains({sqlf.stop_words_list()}, word)),
c AS (SELECT label, word, count(*) AS cnt FROM kept GROUP BY ALL),
plural AS (SELECT p.label, p.word AS plural, s.word AS base, p.cnt FROM c p JOIN c s
           ON s.label = p.label AND s.word = p.word[1:length(p.word) - 1]
           WHERE suffix(p.word, 's') AND NOT suffix(p.word, 'ss') AND length(p.word) > 1),
merged AS (
  SELECT c.label, c.word, c.cnt + coalesce((SELECT sum(cnt) FROM plural q WHERE q.label = c.label AND q.base = c.word), 0) AS cnt
  FROM c WHERE NOT EXISTS (SELECT 1 FROM plural q WHERE q.label = c.label AND q.plural = c.word)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY cnt DESC, word) AS rank,
                  max(cnt) OVER (PARTITION BY label) AS top FROM merged)
SELECT label, word, CAST(cnt AS BIGINT) AS count, cnt / top AS weight, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 200
"""
