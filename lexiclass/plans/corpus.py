"""Jobs over delivered sentence rows: ingestion, checks, documents, labels.

Each ``*_SQL`` constant states the same result as plain SQL over the input
tables (registered as views under their names); the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.lexicon import MEDICAL_LEXICON
from lexiclass.functions.text import normalize_whitespace as normalize_ws
from lexiclass.functions.text import strip_terms
from lexiclass.operators import documents as docops
from lexiclass.operators import labeling
from lexiclass.plans import sql_fragments as sqlf
from lexiclass.plans.inputs import documents, labelled_documents, sentence_rows
from lexiclass.session import fresh_folder

SPLIT_FILE_NAMES = ("train.csv", "dev.csv", "test.csv")


def ingest_sentence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pool the rows of the three split files into one typed sentence table.

    Each file's rows are cast by column name and pooled; rows without an
    abstract id are written to a quarantine table with a reason. Fails when
    no file has any row. Returns the written pooled table.
    """
    from lexiclass.sources.tables import SENTENCE_COLUMNS, cast_by_name

    lines = sentence_rows(spark, folder)
    present = [r["source_file"] for r in
               lines.where(F.col("source_file").isin(*SPLIT_FILE_NAMES)).select("source_file").distinct().collect()]
    if not present:
        raise FileNotFoundError("none of train.csv, dev.csv, test.csv has any row")
    pooled = None
    for name in sorted(present):
        part = cast_by_name(lines.where(F.col("source_file") == name), SENTENCE_COLUMNS)
        pooled = part if pooled is None else pooled.unionByName(part)
    valid, quarantine = docops.validate_sentences(pooled)
    out = fresh_folder(spark, "ingest_sentence_files", folder)
    valid.write.parquet(f"{out}/sentences")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/sentences")


def sentence_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return docops.sentence_quality_report(sentence_rows(spark, folder))


SENTENCE_QUALITY_REPORT_SQL = r"""
WITH six AS (
  SELECT abstract_id, line_number, abstract_text, section, source_file, loaded_at, count(*) AS c
  FROM abstract_lines GROUP BY ALL),
five AS (
  SELECT abstract_id, line_number, abstract_text, section, source_file, sum(c) AS rows, count(*) AS loads
  FROM six GROUP BY abstract_id, line_number, abstract_text, section, source_file)
SELECT source_file,
  CAST(sum(rows) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN abstract_text IS NULL THEN rows ELSE 0 END) AS BIGINT) AS null_text,
  CAST(sum(CASE WHEN abstract_text IN ('nan', 'NA') THEN rows ELSE 0 END) AS BIGINT) AS missing_token,
  CAST(sum(CASE WHEN abstract_text IS NOT NULL AND regexp_matches(abstract_text,
      '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
      THEN rows ELSE 0 END) AS BIGINT) AS blank_text,
  CAST(sum(CASE WHEN line_number IS NULL THEN rows ELSE 0 END) AS BIGINT) AS null_line,
  CAST(sum(rows) - sum(loads) AS BIGINT) AS repeated_rows,
  CAST(sum(loads) - count(*) AS BIGINT) AS redelivered,
  CAST(count(DISTINCT abstract_id) AS BIGINT) AS abstracts
FROM five GROUP BY source_file
"""


def reconstruct_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents(spark, folder)


RECONSTRUCT_DOCUMENTS_SQL = r"""
SELECT abstract_id AS doc_id,
  string_agg(coalesce(abstract_text, 'nan'), ' '
             ORDER BY line_number ASC NULLS LAST, coalesce(abstract_text, 'nan')) AS text,
  CAST(count(*) AS BIGINT) AS n_lines
FROM abstract_lines WHERE abstract_id IS NOT NULL GROUP BY abstract_id
"""


def sort_lines(spark: SparkSession, folder: str) -> DataFrame:
    return docops.sort_lines(sentence_rows(spark, folder))


SORT_LINES_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY abstract_id, line_number ASC NULLS LAST,
         abstract_text ASC NULLS LAST, source_file ASC NULLS LAST) AS BIGINT) AS position,
  abstract_id, line_number, abstract_text, source_file
FROM abstract_lines
"""


def label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build, label and clean documents and write them as a table."""
    out = fresh_folder(spark, "label_documents", folder)
    labelled_documents(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def upsert_documents_late_lines(spark: SparkSession, folder: str,
                                cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """Merge sentences loaded after ``cutoff`` into the document table built
    before it; returns the inserted and updated documents."""
    lines = sentence_rows(spark, folder)
    limit = F.lit(dt.datetime.fromisoformat(cutoff).isoformat(sep=" ")).cast(lines.schema["loaded_at"].dataType)
    out = fresh_folder(spark, "upsert_documents", folder)
    old_docs = docops.reconstruct_documents(lines.where(F.col("loaded_at") < limit))
    old_docs.select("doc_id", "text").write.parquet(f"{out}/documents-v0")
    changes = docops.late_line_changes(lines, limit)
    changes.write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    merged = docops.apply_document_changes(spark.read.parquet(f"{out}/documents-v0"), changes)
    merged.write.parquet(f"{out}/documents-v1")
    return changes


UPSERT_DOCUMENTS_LATE_LINES_SQL = r"""
WITH old AS (
  SELECT abstract_id AS doc_id, string_agg(coalesce(abstract_text, 'nan'), ' '
           ORDER BY line_number ASC NULLS LAST, coalesce(abstract_text, 'nan')) AS text
  FROM abstract_lines WHERE loaded_at < TIMESTAMP '2026-03-01 00:00:00' GROUP BY abstract_id),
new AS (
  SELECT abstract_id AS doc_id, string_agg(coalesce(abstract_text, 'nan'), ' '
           ORDER BY line_number ASC NULLS LAST, coalesce(abstract_text, 'nan')) AS text
  FROM abstract_lines GROUP BY abstract_id)
SELECT new.doc_id, CASE WHEN old.doc_id IS NULL THEN 'insert' ELSE 'update' END AS action,
  old.text AS old_text, new.text AS new_text
FROM new LEFT JOIN old USING (doc_id)
WHERE old.doc_id IS NULL OR old.text <> new.text
"""


def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return docops.duplicate_lines(sentence_rows(spark, folder))


DUPLICATE_LINES_REPORT_SQL = r"""
SELECT abstract_id, line_number, abstract_text, source_file,
  CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT loaded_at) AS BIGINT) AS distinct_loads,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM abstract_lines GROUP BY abstract_id, line_number, abstract_text, source_file
HAVING count(*) > 1
"""


def abstracts_in_several_files(spark: SparkSession, folder: str) -> DataFrame:
    return docops.abstracts_in_several_files(sentence_rows(spark, folder))


ABSTRACTS_IN_SEVERAL_FILES_SQL = r"""
SELECT abstract_id, list_sort(list(DISTINCT source_file)) AS files, CAST(count(*) AS BIGINT) AS rows
FROM abstract_lines GROUP BY abstract_id HAVING count(DISTINCT source_file) >= 2
"""


def keyword_scores(spark: SparkSession, folder: str) -> DataFrame:
    scored = labeling.keyword_scores(documents(spark, folder), MEDICAL_LEXICON)
    return scored.select("doc_id", "treatment_score", "diagnosis_score", "prevention_score")


def weak_label(spark: SparkSession, folder: str) -> DataFrame:
    scored = labeling.keyword_scores(documents(spark, folder), MEDICAL_LEXICON)
    return labeling.weak_label(scored, MEDICAL_LEXICON).select("doc_id", "label", "reason")


def strip_keywords(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    return docs.select("doc_id", strip_terms(F.col("text"), MEDICAL_LEXICON.strip_terms()).alias("text"))


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return documents(spark, folder).select("doc_id", normalize_ws(F.col("text")).alias("text"))


def label_noise_audit(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.label_noise_audit(labelled_documents(spark, folder))


def keyword_hit_profile(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.keyword_hit_profile(documents(spark, folder), MEDICAL_LEXICON)


def inflected_keyword_leak(spark: SparkSession, folder: str) -> DataFrame:
    return labeling.inflected_keyword_leak(labelled_documents(spark, folder), MEDICAL_LEXICON)


def filter_class(spark: SparkSession, folder: str, cls: str = "Prevention") -> DataFrame:
    labelled = labelled_documents(spark, folder)
    return labelled.where(F.col("label") == cls).select("doc_id", "label", "text")


KEYWORD_SCORES_SQL = f"""
WITH {sqlf.DOCUMENTS_CTE}
SELECT doc_id, {', '.join(f'{e} AS {n}' for n, e in sqlf.score_exprs().items())}
FROM documents
"""

WEAK_LABEL_SQL = f"""
WITH {sqlf.labelled_ctes()}
SELECT doc_id, label, reason FROM labelled
"""

STRIP_KEYWORDS_SQL = f"""
WITH {sqlf.DOCUMENTS_CTE}
SELECT doc_id, {sqlf.strip_expr('text')} AS text FROM documents
"""

NORMALIZE_WHITESPACE_SQL = f"""
WITH {sqlf.DOCUMENTS_CTE}
SELECT doc_id, {sqlf.normalize_expr('text')} AS text FROM documents
"""

LABEL_DOCUMENTS_SQL = f"""
WITH {sqlf.labelled_ctes()}
SELECT doc_id, label, reason, text FROM labelled
"""

LABEL_NOISE_AUDIT_SQL = f"""
WITH {sqlf.labelled_ctes()}
SELECT label, reason, CAST(count(*) AS BIGINT) AS documents,
  count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY label, reason
"""

FILTER_CLASS_SQL = f"""
WITH {sqlf.labelled_ctes()}
SELECT doc_id, label, text FROM labelled WHERE label = 'Prevention'
"""

KEYWORD_HIT_PROFILE_SQL = "WITH " + sqlf.labelled_ctes() + ",\nkw(class, keyword) AS (VALUES " + ", ".join(
    f"({sqlf.sql_literal(c)}, {sqlf.sql_literal(k)})" for c, k in MEDICAL_LEXICON.keyword_rows()) + """),
hits AS (
  SELECT kw.class, kw.keyword, s.doc_id, l.label, l.reason,
    (length(lower(s.text)) - length(replace(lower(s.text), kw.keyword, ''))) // length(kw.keyword) AS k
  FROM scored s JOIN labelled l USING (doc_id) CROSS JOIN kw)
SELECT class, keyword,
  CAST(sum(CASE WHEN k > 0 THEN 1 ELSE 0 END) AS BIGINT) AS documents,
  CAST(sum(k) AS BIGINT) AS hits,
  CAST(sum(CASE WHEN k > 0 AND reason = 'winner' AND label = class THEN 1 ELSE 0 END) AS BIGINT)
    AS winner_documents
FROM hits GROUP BY class, keyword
"""

INFLECTED_KEYWORD_LEAK_SQL = "WITH " + sqlf.labelled_ctes() + """,
words AS (SELECT doc_id, label, unnest(""" + sqlf.tokens_expr("text") + """) AS word FROM labelled),
leaks AS (SELECT * FROM words WHERE regexp_matches(word, '""" + "|".join(
    k for _, k in MEDICAL_LEXICON.keyword_rows() if " " not in k) + """'))
SELECT label, word, CAST(count(DISTINCT doc_id) AS BIGINT) AS documents,
  CAST(count(*) AS BIGINT) AS occurrences
FROM leaks GROUP BY label, word
"""
