"""Shared first steps of the jobs: sentence rows, documents, labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.lexicon import MEDICAL_LEXICON, Lexicon
from lexiclass.operators.documents import document_pieces, reconstruct_documents
from lexiclass.operators.labeling import label_documents, label_parts, label_pieces, pieces_supported
from lexiclass.sources.tables import read_table, stored


def sentence_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The sentence table; a scan with fewer splits than cores (one large
    row group) is spread out so the first aggregation runs in parallel."""
    return read_table(spark, folder, "abstract_lines", min_partitions=spark.sparkContext.defaultParallelism)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, text, n_lines`` of every abstract."""
    return reconstruct_documents(sentence_rows(spark, folder))


def labelled_lines(lines: DataFrame, lexicon: Lexicon = MEDICAL_LEXICON) -> DataFrame:
    """``doc_id, label, reason, text`` of the documents that sentence rows form, with cleaned text.

    Labelling runs on the sentence chunks of each document when the lexicon
    allows it (see ``label_pieces``), so very long documents are labelled by
    many tasks; otherwise on whole documents.
    """
    if pieces_supported(lexicon):
        return label_pieces(document_pieces(lines), lexicon)
    return label_documents(reconstruct_documents(lines), lexicon).select("doc_id", "label", "reason", "text")


def labelled_documents(spark: SparkSession, folder: str,
                       lexicon: Lexicon = MEDICAL_LEXICON) -> DataFrame:
    """``labelled_lines`` of the sentence table in ``folder``."""
    return labelled_lines(sentence_rows(spark, folder), lexicon)


def labelled_line_parts(lines: DataFrame, lexicon: Lexicon = MEDICAL_LEXICON) -> DataFrame:
    """``labelled_lines`` with the text of each document in parts: ``doc_id, part, parts, label, reason, text``.

    For jobs that read the words of all documents and never need a whole text.
    """
    if pieces_supported(lexicon):
        return label_parts(document_pieces(lines), lexicon)
    return labelled_lines(lines, lexicon).withColumns({"part": F.lit(1), "parts": F.lit(1)})


def labelled_parts(spark: SparkSession, folder: str, lexicon: Lexicon = MEDICAL_LEXICON) -> DataFrame:
    """``labelled_line_parts`` of the sentence table in ``folder``."""
    return labelled_line_parts(sentence_rows(spark, folder), lexicon)


def one_row_each(rows: DataFrame) -> DataFrame:
    """The first part of every document, or all rows if texts are not in parts."""
    return rows.where(F.col("part") == 1) if "part" in rows.columns else rows


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back.

    Used where a job reads the same intermediate table several times (class
    counts, ranks, writes), so document assembly and labelling run once. Readers
    fetch only the columns they need, and repeated terms take little space.
    """
    return stored(df, "table")
