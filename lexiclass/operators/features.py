"""TF-IDF features as relational jobs.

Documents become term-frequency rows ``(doc_id, term, tf)``; the vocabulary
and IDF are fitted from training rows (copies of a document count once per
copy) and kept as a table ``term_id, term, df, total_count, idf``. The
vocabulary is bounded by ``max_features``, which is what makes broadcasting it
to the transform safe at any corpus size.

When the document table is hash-partitioned by ``doc_id`` (as it is after
document assembly), the term counting and the per-document normalisation reuse
that partitioning and add no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiclass.functions.lexicon import ENGLISH_STOP_WORDS
from lexiclass.functions.text import tokens as token_expr

MIN_DF = 5
MAX_FEATURES = 50_000
# Characters after which a long text goes on in another part.
PART_LENGTH = 1 << 19
# Words whose terms are counted at once, which bounds the memory of a task.
WORDS_TOGETHER = 1 << 19


def tokenize(docs: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Add lower-cased word tokens (runs of two or more word characters)."""
    return docs.withColumn(out_col, token_expr(F.col(text_col)))


def remove_stop_words(docs: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
                      in_col: str = "tokens", out_col: str = "tokens") -> DataFrame:
    """Drop tokens found in ``stop_words`` (exact match), keeping order."""
    stops = list(stop_words)
    return docs.withColumn(out_col, F.filter(in_col, lambda token: ~token.isin(stops)))


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    n = F.size(tokens)
    first = F.slice(tokens, 1, F.greatest(n - 1, F.lit(0)))
    second = F.slice(tokens, 2, F.greatest(n - 1, F.lit(0)))
    return F.zip_with(first, second, lambda a, b: F.concat(a, F.lit(" "), b))


def unigrams_and_bigrams(tokens: Column) -> Column:
    return F.concat(tokens, bigrams(tokens))


def text_parts(docs: DataFrame, length: int = PART_LENGTH) -> DataFrame:
    """Cut the ``text`` of every row into parts of about ``length`` characters, numbered ``part`` of ``parts``.

    Cuts follow white space, so no word is cut and a text of any length is
    counted in small pieces.
    """
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{length}}}\\S*\\s?"), F.lit(0))
    listed = docs.withColumn("_texts", F.when(F.length("text") <= length, F.array("text")).otherwise(cut))
    others = [c for c in docs.columns if c != "text"]
    return (listed.select(*others, F.size("_texts").alias("parts"), F.posexplode("_texts").alias("part", "text"))
            .withColumn("part", F.col("part") + 1))


def term_occurrences(docs: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
                     text_col: str = "text", id_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``id_cols..., term``: one row for every unigram and bigram in the documents.

    Texts may come in parts (columns ``part`` and ``parts``); a bigram may then span two parts.
    """
    ids = list(id_cols)
    places = [c for c in ("part", "parts") if c in docs.columns]
    toks = remove_stop_words(tokenize(docs.select(*ids, *places, text_col), text_col), stop_words)
    terms = toks.select(*ids, F.explode(unigrams_and_bigrams(F.col("tokens"))).alias("term"))
    if not places:
        return terms
    ends = (toks.where((F.col("parts") > 1) & (F.size("tokens") > 0))
            .select(*ids, "part", F.element_at("tokens", 1).alias("first"), F.element_at("tokens", -1).alias("last")))
    before = F.lag("last").over(Window.partitionBy(*ids).orderBy("part"))
    spanning = ends.select(*ids, F.concat(before, F.lit(" "), F.col("first")).alias("term")).where(F.col("term").isNotNull())
    return terms.unionByName(spanning)


def _counted(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """``row, place, tf, terms``: how often ``terms[place]``, a word or two adjacent ones, occurs in each list of words.

    Terms are counted by number and written out once, however many lists hold them.
    """
    words = lists.flatten().dictionary_encode()
    names, size = words.dictionary, max(len(words.dictionary), 1)
    code = words.indices.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    first = np.flatnonzero(row[1:] == row[:-1])
    span = size * (size + 1)
    pairs = row[first] * span + size + code[first] * size + code[first + 1]
    found, tf = np.unique(np.concatenate([row * span + code, pairs]), return_counts=True)
    row, key = np.divmod(found, span)
    keys, place = np.unique(key, return_inverse=True)
    pair = keys[keys >= size] - size
    pairs = pc.binary_join_element_wise(names.take(pa.array(pair // size)), names.take(pa.array(pair % size)), " ")
    return row, place, tf, pa.concat_arrays([names.take(pa.array(keys[keys < size])), pairs])


def _counted_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Cut batches at ``WORDS_TOGETHER`` words of their last column; each slice comes with its ``_counted`` terms."""
    for batch in batches:
        offsets, start = batch.column(batch.num_columns - 1).offsets.to_numpy(), 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + WORDS_TOGETHER, "right")) - 1)
            part = batch.slice(start, stop - start)
            yield part, *_counted(part.column(part.num_columns - 1))
            start = stop


def _count_in_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a list of words, by one row ``term, tf`` for every different term of the list."""
    for part, row, place, tf, terms in _counted_slices(batches):
        rows = pa.array(row)
        ids = [part.column(i).take(rows) for i in range(part.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*ids, terms.take(pa.array(place)), pa.array(tf)],
                                         names=[*part.schema.names[:-1], "term", "tf"])


def _count_in_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term, df, total_count`` over many rows of ``copies`` and words."""
    for part, row, place, tf, terms in _counted_slices(batches):
        copies = part.column(0).to_numpy()[row]
        sums = [np.bincount(place, n, len(terms)).astype(np.int64) for n in (copies, copies * tf)]
        yield pa.RecordBatch.from_arrays([terms, *map(pa.array, sums)], names=["term", "df", "total_count"])


def _count_by_kind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``kind, term, df, total_count`` over many rows of ``kind`` and words."""
    for part, row, place, tf, terms in _counted_slices(batches):
        size = max(len(terms), 1)
        keys, at = np.unique(part.column(0).to_numpy()[row].astype(np.int64) * size + place, return_inverse=True)
        kind, place = np.divmod(keys, size)
        sums = [np.bincount(at, n, len(keys)).astype(np.int64) for n in (None, tf)]
        yield pa.RecordBatch.from_arrays([pa.array(kind), terms.take(pa.array(place)), *map(pa.array, sums)],
                                         names=["kind", "term", "df", "total_count"])


def _words(docs: DataFrame, stop_words: Sequence[str], text_col: str, ids: Sequence[str]) -> DataFrame:
    """``ids..., tokens`` of the documents that have one part."""
    whole = docs.where(F.col("parts") == 1).select(*ids, text_col)
    return remove_stop_words(tokenize(whole, text_col), stop_words).select(*ids, "tokens")


def term_frequencies(docs: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
                     text_col: str = "text", id_cols: Sequence[str] = ("doc_id",),
                     known: DataFrame | None = None) -> DataFrame:
    """``id_cols..., term, tf`` for every term present in a document.

    Documents of one part are counted where they are read, so their terms are neither
    shuffled nor held in a table per task; only those of longer documents, or of texts
    that do not say their ``parts``, are grouped. With ``known``, a vocabulary of
    bounded size, all other terms are left out.
    """
    ids = list(id_cols)
    terms = None if known is None else F.broadcast(known.select("term").distinct())

    def wanted(counts: DataFrame) -> DataFrame:
        return counts if terms is None else counts.join(terms, "term", "left_semi")

    def grouped(rows: DataFrame) -> DataFrame:
        return (wanted(term_occurrences(rows, stop_words, text_col, ids))
                .groupBy(*ids, "term").agg(F.count(F.lit(1)).cast("bigint").alias("tf")))

    if "parts" not in docs.columns:
        return grouped(docs)
    listed = _words(docs, stop_words, text_col, ids)
    schema = T.StructType([*listed.schema.fields[:-1], T.StructField("term", T.StringType()), T.StructField("tf", T.LongType())])
    counted = wanted(listed.mapInArrow(_count_in_rows, schema)).select(*ids, "term", "tf")
    return counted.unionByName(grouped(docs.where(F.col("parts") > 1)))


def term_totals(docs: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """``term, df, total_count`` over ``doc_id, part, parts, text, copies``, each document counting ``copies`` times.

    Documents of one part are added up where they are read, so that one row per
    term leaves a batch instead of one per term and document.
    """
    schema = "term string, df long, total_count long"
    whole = _words(docs, stop_words, "text", ["copies"]).mapInArrow(_count_in_all, schema)
    longer = term_frequencies(docs.where(F.col("parts") > 1), stop_words, id_cols=("doc_id", "copies"))
    every = whole.unionByName(longer.select("term", F.col("copies").alias("df"), (F.col("tf") * F.col("copies")).alias("total_count")))
    return every.groupBy("term").agg(F.sum("df").alias("df"), F.sum("total_count").alias("total_count"))


def totals_by_kind(docs: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """``kind, term, df, total_count`` over the documents of each ``kind``, a number.

    ``docs``: ``key, kind, part, parts, text`` or, if terms are counted already, ``key, kind, term, tf``.
    """
    counted = docs
    if "text" in docs.columns:
        counted = term_frequencies(docs.where(F.col("parts") > 1), stop_words, id_cols=("key", "kind"))
    each = counted.select(F.col("kind").cast("long").alias("kind"), "term", F.lit(1).cast("long").alias("df"), F.col("tf").alias("total_count"))
    if "text" in docs.columns:
        whole = _words(docs, stop_words, "text", ["kind"])
        each = each.unionByName(whole.mapInArrow(_count_by_kind, "kind long, term string, df long, total_count long"))
    return each.groupBy("kind", "term").agg(F.sum("df").alias("df"), F.sum("total_count").alias("total_count"))


def fit_vocabulary(tf: DataFrame, train_copies: DataFrame, min_df: int = MIN_DF, max_features: int = MAX_FEATURES) -> DataFrame:
    """``chosen_terms`` of training rows: ``tf`` holds ``doc_id, term, tf`` and
    ``train_copies`` ``doc_id, copies`` (training rows per document)."""
    stats = tf.join(train_copies, "doc_id").groupBy("term").agg(
        F.sum("copies").cast("bigint").alias("df"), F.sum(F.col("tf") * F.col("copies")).cast("bigint").alias("total_count"))
    return chosen_terms(stats, min_df, max_features)


def chosen_terms(totals: DataFrame, min_df: int = MIN_DF, max_features: int = MAX_FEATURES) -> DataFrame:
    """Vocabulary from ``term, df, total_count``: ``term_id, term, df, total_count``.

    A term is kept when it occurs in at least ``min_df`` training rows; of
    those the ``max_features`` with the largest total count win, ties by
    term. ``term_id`` numbers the kept terms in ascending term order.
    """
    kept = totals.where(F.col("df") >= min_df).orderBy(F.col("total_count").desc(), F.col("term")).limit(max_features)
    ordered = Window.orderBy("term")
    return kept.select((F.row_number().over(ordered) - 1).cast("int").alias("term_id"),
                       "term", "df", "total_count")


def fit_idf(vocabulary: DataFrame, n_rows: int) -> DataFrame:
    """Add smoothed IDF: ``ln((1 + n) / (1 + df)) + 1``."""
    return vocabulary.withColumn(
        "idf", F.log((F.lit(1.0) + F.lit(n_rows)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))


def tfidf(tf: DataFrame, vocabulary: DataFrame, id_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``id_cols..., term_id, weight``: ``(1 + ln tf) * idf`` scaled to unit L2
    norm per document. Terms outside the vocabulary are ignored; documents
    without a known term have no rows."""
    ids = list(id_cols)
    vocab = F.broadcast(vocabulary.select("term", "term_id", "idf"))
    raw = (tf.join(vocab, "term")
           .select(*ids, "term_id", ((F.lit(1.0) + F.log(F.col("tf"))) * F.col("idf")).alias("w")))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*ids)))
    return raw.select(*ids, "term_id", (F.col("w") / norm).alias("weight"))


def document_vectors(docs: DataFrame, vocabulary: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
                     id_cols: Sequence[str] = ("doc_id",), scaled: bool = True) -> DataFrame:
    """``id_cols..., term_ids, weights``: the ``tfidf`` rows of each document as two arrays, in the order of term ids.

    ``docs``: ``id_cols..., part, parts, text`` or, if terms are counted already, ``id_cols...,
    term, tf``; the first id names the document. Weights that are not ``scaled`` to unit
    norm keep the few values that counts have, which take little space when stored.
    Documents of one part are counted, weighted and scaled where they are read, so
    their terms are never shuffled. Documents without a known term have empty arrays.
    Every task gets the vocabulary, whose size is bounded.
    """
    ids = list(id_cols)
    if "text" not in docs.columns:
        weight = (F.lit(1.0) + F.log("tf")) * F.col("idf")
        pairs = (docs.join(F.broadcast(vocabulary), "term").groupBy(*ids)
                 .agg(F.array_sort(F.collect_list(F.struct("term_id", weight.alias("weight")))).alias("_pairs")))
        norm = F.sqrt(F.aggregate("_pairs.weight", F.lit(0.0), lambda total, w: total + w * w)) if scaled else F.lit(1.0)
        return pairs.select(*ids, F.col("_pairs.term_id").alias("term_ids"), F.transform("_pairs.weight", lambda w: w / norm).alias("weights"))
    known = vocabulary.select("term", "term_id", "idf").toArrow().combine_chunks()
    names = pa.array(known["term"].to_pylist(), pa.string())
    numbers, idf = known["term_id"].to_numpy().astype(np.int32), known["idf"].to_numpy()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row, place, tf, terms in _counted_slices(batches):
            found = pc.fill_null(pc.index_in(terms, value_set=names), -1).to_numpy()[place]
            row, tf, found = row[found >= 0], tf[found >= 0], found[found >= 0]
            weight = (1.0 + np.log(tf)) * idf[found]
            if scaled:
                weight /= np.sqrt(np.bincount(row, weight * weight, part.num_rows))[row]
            order = np.argsort(row * len(idf) + numbers[found])
            ends = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
            arrays = [pa.ListArray.from_arrays(ends, pa.array(values[order])) for values in (numbers[found], weight)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names=[*ids, "term_ids", "weights"])

    listed = _words(docs, stop_words, "text", ids)
    schema = T.StructType([*listed.schema.fields[:-1], T.StructField("term_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("weights", T.ArrayType(T.DoubleType()))])
    longer = docs.where(F.col("parts") > 1)
    weights = tfidf(term_frequencies(longer, stop_words, id_cols=ids[:1], known=vocabulary), vocabulary, ids[:1])
    pairs = weights.groupBy(ids[0]).agg(F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("_pairs"))
    joined = longer.where(F.col("part") == 1).select(*ids).join(pairs, ids[0], "left")
    return listed.mapInArrow(weigh, schema).unionByName(joined.select(
        *ids, F.coalesce("_pairs.term_id", F.array().cast("array<int>")).alias("term_ids"),
        F.coalesce("_pairs.weight", F.array().cast("array<double>")).alias("weights")))


def sparse_vectors(weights: DataFrame, size: int, id_cols: Sequence[str] = ("doc_id",),
                   out_col: str = "features") -> DataFrame:
    """One MLlib sparse vector per document, built without a Python UDF."""
    from pyspark.ml.linalg import VectorUDT

    ids = list(id_cols)
    pairs = F.array_sort(F.collect_list(F.struct("term_id", "weight")))
    grouped = weights.groupBy(*ids).agg(pairs.alias("_pairs"))
    vec = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
                   F.transform("_pairs", lambda p: p["term_id"]).alias("indices"),
                   F.transform("_pairs", lambda p: p["weight"]).alias("values"))
    schema = T.StructType([T.StructField("v", VectorUDT())])
    return grouped.select(*ids, F.from_json(F.to_json(F.struct(vec.alias("v"))), schema)["v"].alias(out_col))


def empty_vector(size: int) -> Column:
    from pyspark.ml.linalg import VectorUDT

    schema = T.StructType([T.StructField("v", VectorUDT())])
    vec = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
                   F.array().cast("array<int>").alias("indices"),
                   F.array().cast("array<double>").alias("values"))
    return F.from_json(F.to_json(F.struct(vec.alias("v"))), schema)["v"]
