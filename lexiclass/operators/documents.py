"""Sentence rows to documents, and the checks run on delivered sentences.

Reconstruction is a two-level ordered string aggregation. Sentences are first
joined inside chunks of consecutive line numbers, so one abstract with
millions of lines is sorted by many tasks; the ordered chunk strings of each
abstract are then joined in a second, much smaller aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.functions.text import is_blank
from lexiclass.operators.ranking import global_positions

# Line numbers per first-level chunk, as a power of two.
CHUNK_BITS = 12
# Chunk key of sentences without a line number: after every real chunk.
NULL_LINE_CHUNK = 1 << 40


def _ordered_join(values: Column, field: str, sep: str) -> Column:
    """Join ``field`` of a sorted array of structs with ``sep``."""
    return F.array_join(F.transform(F.array_sort(values), lambda x: x[field]), sep)


def _chunk(line: Column, chunk_bits: int) -> Column:
    """The chunk that a line number belongs to."""
    return F.when(line.isNull(), F.lit(NULL_LINE_CHUNK)).otherwise(F.shiftright(line.cast("bigint"), chunk_bits))


def document_pieces(lines: DataFrame, id_col: str = "abstract_id", line_col: str = "line_number",
                    text_col: str = "abstract_text", null_text: str | None = "nan", sep: str = " ",
                    chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """First level of assembly: ``doc_id, chunk, piece, n`` with the sentences
    of each chunk of consecutive line numbers joined in order.

    Joining the pieces of a document in chunk order with ``sep`` gives the
    document text.
    """
    line = F.col(line_col)
    sentence = F.col(text_col) if null_text is None else F.coalesce(F.col(text_col), F.lit(null_text))
    rows = lines.where(F.col(id_col).isNotNull())
    if null_text is None:
        rows = rows.where(F.col(text_col).isNotNull())
    key = F.struct(line.isNull().alias("n"), F.coalesce(line, F.lit(0)).alias("l"), sentence.alias("s"))
    return (rows.select(F.col(id_col).alias("doc_id"), _chunk(line, chunk_bits).alias("chunk"), key.alias("k"))
            .groupBy("doc_id", "chunk")
            .agg(_ordered_join(F.collect_list("k"), "s", sep).alias("piece"),
                 F.count(F.lit(1)).alias("n")))


def reconstruct_documents(lines: DataFrame, id_col: str = "abstract_id",
                          line_col: str = "line_number", text_col: str = "abstract_text",
                          null_text: str | None = "nan", sep: str = " ",
                          chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """One row per id: sentences joined with ``sep`` in line order.

    Order is line number ascending with nulls last, then sentence text.
    A null sentence contributes ``null_text`` (or is skipped when it is
    None). Rows with a null id are dropped. Repeated rows are kept, and text
    is not trimmed. Output: ``doc_id, text, n_lines``.
    """
    pieces = document_pieces(lines, id_col, line_col, text_col, null_text, sep, chunk_bits)
    return (pieces.groupBy("doc_id")
            .agg(_ordered_join(F.collect_list(F.struct("chunk", "piece")), "piece", sep).alias("text"),
                 F.sum("n").cast("bigint").alias("n_lines")))


def sort_lines(lines: DataFrame) -> DataFrame:
    """Every sentence row with its 1-based position in the export order.

    Order: abstract id, line number (nulls last), text (nulls last, binary
    order), source file.
    """
    cols = ["abstract_id", "line_number", "abstract_text", "source_file"]
    order = [F.col("abstract_id").asc_nulls_last(), F.col("line_number").asc_nulls_last(),
             F.col("abstract_text").asc_nulls_last(), F.col("source_file").asc_nulls_last()]
    positioned = global_positions(lines.select(*cols), order, "position", start=1)
    return positioned.select("position", *cols)


def validate_sentences(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sentence rows into valid rows and quarantined rows with a reason."""
    reason = F.when(F.col("abstract_id").isNull(), F.lit("null abstract_id"))
    flagged = lines.withColumn("_reason", reason)
    valid = flagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantine


def sentence_quality_report(lines: DataFrame) -> DataFrame:
    """Defect counts of delivered sentence rows, one row per source file.

    Two grouped passes replace per-row distinct counts: rows are first
    grouped on all six columns (exact repeats), then on the five columns
    without the load time (re-deliveries).
    """
    five = ["abstract_id", "line_number", "abstract_text", "section", "source_file"]
    text = F.col("abstract_text")
    exact = lines.groupBy(*five, "loaded_at").agg(F.count(F.lit(1)).alias("c"))
    same = exact.groupBy(*five).agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("loads"))

    def flag(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("rows")).otherwise(0))

    return (same.groupBy("source_file").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        flag(text.isNull()).cast("bigint").alias("null_text"),
        flag(text.isin("nan", "NA")).cast("bigint").alias("missing_token"),
        flag(text.isNotNull() & is_blank(text)).cast("bigint").alias("blank_text"),
        flag(F.col("line_number").isNull()).cast("bigint").alias("null_line"),
        (F.sum("rows") - F.sum("loads")).cast("bigint").alias("repeated_rows"),
        (F.sum("loads") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.countDistinct("abstract_id").cast("bigint").alias("abstracts"),
    ))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Sentence rows delivered more than once, grouped with nulls equal."""
    keys = ["abstract_id", "line_number", "abstract_text", "source_file"]
    return (lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("loaded_at").alias("distinct_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
        .where(F.col("copies") > 1))


def abstracts_in_several_files(lines: DataFrame) -> DataFrame:
    """Abstracts whose rows come from two or more source files."""
    return (lines.groupBy("abstract_id").agg(
        F.array_sort(F.collect_set("source_file")).alias("files"),
        F.count(F.lit(1)).alias("rows"))
        .where(F.size("files") >= 2))


def late_line_changes(lines: DataFrame, cutoff: Column, time_col: str = "loaded_at") -> DataFrame:
    """Documents inserted or changed by sentences loaded at or after ``cutoff``.

    Only abstracts that received late rows are rebuilt from all their rows;
    the rest cannot change. Old and new text come from the same sorted sentences,
    so long texts are neither joined nor built twice. Output: ``doc_id, action,
    old_text, new_text``.
    """
    late_ids = lines.where(F.col(time_col) >= cutoff).select("abstract_id").distinct()
    rows = lines.join(late_ids, "abstract_id", "left_semi")
    line, early = F.col("line_number"), F.coalesce(F.col(time_col) < cutoff, F.lit(False))
    key = F.struct(line.isNull().alias("n"), F.coalesce(line, F.lit(0)).alias("l"),
                   F.coalesce("abstract_text", F.lit("nan")).alias("s"), early.alias("early"))
    pieces = (rows.select(F.col("abstract_id").alias("doc_id"), _chunk(line, CHUNK_BITS).alias("chunk"), key.alias("k"))
              .groupBy("doc_id", "chunk").agg(F.array_sort(F.collect_list("k")).alias("k")))
    before = F.filter("k", lambda x: x["early"])
    both = pieces.select("doc_id", "chunk", F.array_join("k.s", " ").alias("new"),
                         F.when(F.size(before) > 0, F.array_join(F.transform(before, lambda x: x["s"]), " ")).alias("old"))
    texts = (both.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "new", "old"))).alias("p"),
                                        F.count("old").alias("n_old"))
             .select("doc_id", F.when(F.col("n_old") > 0, F.array_join("p.old", " ")).alias("old_text"),
                     F.array_join("p.new", " ").alias("new_text")))
    return (texts.where(F.col("old_text").isNull() | (F.col("old_text") != F.col("new_text")))
            .select("doc_id", F.when(F.col("old_text").isNull(), "insert").otherwise("update").alias("action"), "old_text", "new_text"))


def apply_document_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changed texts into a ``doc_id, text`` table."""
    kept = docs.join(changes.select("doc_id"), "doc_id", "left_anti").select("doc_id", "text")
    return kept.unionByName(changes.select("doc_id", F.col("new_text").alias("text")))
