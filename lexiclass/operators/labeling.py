"""Weak labels from a keyword lexicon, and stripping those keywords.

Scores count case-insensitive keyword substrings; the label is the unique
top-scoring class, else the lexicon's fallback class. Labels are computed on
the original text; the text is then stripped of whole-word keywords (so the
model cannot read the label back) and its white space normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.functions.lexicon import MEDICAL_LEXICON, Lexicon
from lexiclass.functions.text import (NON_WHITESPACE_CLASS, WORD_CHAR_CLASS, java_quote, normalize_whitespace,
                                      strip_terms, substring_count, tokens)


def score_column(cls: str) -> str:
    return f"{cls.lower()}_score"


def keyword_counts(lowered: Column, keywords: list[str]) -> Column:
    """Array of non-overlapping substring counts, one per keyword."""
    return F.array(*[substring_count(lowered, k.lower()) for k in keywords])


def with_keyword_counts(df: DataFrame, lexicon: Lexicon, text_col: str) -> DataFrame:
    """Add ``_counts``: per-keyword counts in the lexicon's declared order."""
    keywords = [kw for _, kw in lexicon.keyword_rows()]
    lowered = df.withColumn("_lower", F.lower(F.col(text_col)))
    return lowered.withColumn("_counts", keyword_counts(F.col("_lower"), keywords)).drop("_lower")


def class_sums(lexicon: Lexicon) -> dict[str, Column]:
    """Score columns as sums of the class's positions in ``_counts``."""
    out, pos = {}, 0
    for cls, kws in lexicon.keywords.items():
        total = F.lit(0).cast("bigint")
        for i in range(pos, pos + len(kws)):
            total = total + F.col("_counts")[i]
        out[score_column(cls)] = total
        pos += len(kws)
    return out


def keyword_scores(docs: DataFrame, lexicon: Lexicon = MEDICAL_LEXICON,
                   text_col: str = "text") -> DataFrame:
    """Add ``<class>_score`` columns to a document table."""
    return with_keyword_counts(docs, lexicon, text_col).withColumns(class_sums(lexicon)).drop("_counts")


def label_columns(lexicon: Lexicon) -> dict[str, Column]:
    """``label`` and ``reason`` from the score columns.

    No hit gives the fallback class with reason ``no_match``; two or more
    classes sharing the top score give the fallback with ``tie``; otherwise
    the top class with ``winner``.
    """
    scores = [F.col(score_column(c)) for c in lexicon.class_order]
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    n_top = None
    for s in scores:
        hit = F.when(s == top, 1).otherwise(0)
        n_top = hit if n_top is None else n_top + hit
    winner = F.coalesce(*[F.when(s == top, F.lit(c)) for s, c in zip(scores, lexicon.class_order)])
    fallback = F.lit(lexicon.default_class)
    label = F.when(top == 0, fallback).when(n_top > 1, fallback).otherwise(winner)
    reason = F.when(top == 0, F.lit("no_match")).when(n_top > 1, F.lit("tie")).otherwise(F.lit("winner"))
    return {"label": label, "reason": reason}


def weak_label(scored: DataFrame, lexicon: Lexicon = MEDICAL_LEXICON) -> DataFrame:
    """Add ``label`` and ``reason`` to a table carrying the score columns."""
    return scored.withColumns(label_columns(lexicon))


def clean_text(text: Column, lexicon: Lexicon = MEDICAL_LEXICON) -> Column:
    """Strip whole-word keywords and class names, then normalise white space."""
    return normalize_whitespace(strip_terms(text, lexicon.strip_terms()))


def label_documents(docs: DataFrame, lexicon: Lexicon = MEDICAL_LEXICON,
                    text_col: str = "text") -> DataFrame:
    """``doc_id, label, reason, text``: labelled from the original text,
    then the text replaced by its cleaned form. Other columns are kept."""
    scored = keyword_scores(docs, lexicon, text_col)
    labelled = weak_label(scored, lexicon)
    return (labelled.withColumn(text_col, clean_text(F.col(text_col), lexicon))
            .drop(*[score_column(c) for c in lexicon.class_order]))


def label_noise_audit(labelled: DataFrame) -> DataFrame:
    """Documents and share per observed (label, reason)."""
    counts = labelled.groupBy("label", "reason").agg(F.count(F.lit(1)).alias("documents"))
    total = F.sum("documents").over(Window.partitionBy())
    return counts.withColumn("share", F.col("documents") / total)


def keyword_hit_profile(docs: DataFrame, lexicon: Lexicon = MEDICAL_LEXICON,
                        text_col: str = "text") -> DataFrame:
    """Documents hit, total hits and winner documents per keyword.

    Each document's keyword counts are computed once, as an array; the array
    is exploded by position and summed with map-side partial aggregation, so
    only one small row per keyword and partition is shuffled. Keywords with
    no hit are kept through a join from the lexicon table.
    """
    spark = docs.sparkSession
    pairs = lexicon.keyword_rows()
    owners = F.array(*[F.lit(cls) for cls, _ in pairs])
    counted = weak_label(with_keyword_counts(docs, lexicon, text_col).withColumns(class_sums(lexicon)), lexicon)
    hits = counted.select("label", "reason", F.posexplode("_counts").alias("pos", "k"))
    won = (F.col("reason") == "winner") & (F.col("label") == F.element_at(owners, F.col("pos") + 1))
    totals = hits.groupBy("pos").agg(
        F.sum(F.when(F.col("k") > 0, 1).otherwise(0)).alias("documents"),
        F.sum("k").alias("hits"),
        F.sum(F.when((F.col("k") > 0) & won, 1).otherwise(0)).alias("winner_documents"))
    table = spark.createDataFrame([(i, c, k) for i, (c, k) in enumerate(pairs)],
                                  "pos int, class string, keyword string")
    return (table.join(totals, "pos", "left")
            .select("class", "keyword",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("documents", "hits", "winner_documents")]))


def inflected_keyword_leak(labelled: DataFrame, lexicon: Lexicon = MEDICAL_LEXICON,
                           text_col: str = "text") -> DataFrame:
    """Tokens of cleaned text that still contain a keyword, per label.

    Only the leaking tokens of each document are exploded, so the volume is
    the leak, not the corpus.
    """
    single = [kw.lower() for _, kw in lexicon.keyword_rows() if " " not in kw]

    def leaks(t: Column) -> Column:
        hit = None
        for kw in single:
            c = F.contains(t, F.lit(kw))
            hit = c if hit is None else hit | c
        return hit

    words = labelled.select("doc_id", "label", F.filter(tokens(F.col(text_col)), leaks).alias("w"))
    per_doc = (words.where(F.size("w") > 0)
               .select("doc_id", "label", F.explode("w").alias("word"))
               .groupBy("doc_id", "label", "word").agg(F.count(F.lit(1)).alias("n")))
    return per_doc.groupBy("label", "word").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n").cast("bigint").alias("occurrences"))


def pieces_supported(lexicon: Lexicon) -> bool:
    """Whether documents can be labelled chunk by chunk with this lexicon.

    Chunks are joined by one space, so only a term containing exactly one
    space can span a chunk boundary, and then only with its first word at the
    end of one chunk and its second at the start of the next. That boundary
    correction is exact when at most one term has a space, it has only one,
    and neither of its words is itself a term or the end or start of another
    term.
    """
    terms = lexicon.strip_terms()
    multi = [t for t in terms if " " in t]
    if any(t.count(" ") > 1 for t in multi) or len(multi) > 1:
        return False
    for t in multi:
        first, second = t.split(" ")
        for other in terms:
            if other == t:
                continue
            o = other.lower()
            if o in (first.lower(), second.lower()) or o.endswith(first.lower()) or o.startswith(second.lower()):
                return False
    return True


def _term_spans(terms: list[str], tail: Column, head: Column) -> Column:
    """Whether one of the two-word ``terms`` starts at the end of ``tail`` and ends at the start of ``head``."""
    flag = F.lit(False)
    for t in terms:
        first, second = t.split(" ")
        ends = tail.rlike(f"(?iu)(?<!{WORD_CHAR_CLASS}){java_quote(first)}\\z")
        starts = head.rlike(f"(?iu)^{java_quote(second)}(?!{WORD_CHAR_CLASS})")
        flag = flag | (ends & starts)
    return flag


def label_parts(pieces: DataFrame, lexicon: Lexicon = MEDICAL_LEXICON) -> DataFrame:
    """Label documents and clean their text without putting the pieces together.

    ``pieces``: ``doc_id, chunk, piece`` (see ``document_pieces``). Output:
    ``doc_id, part, parts, label, reason, text`` with one row per piece, numbered
    from 1 to ``parts``. The texts of a document's parts, joined by one space, are
    the text that ``label_pieces`` gives, so words never span two parts and a
    document of any length is read by many tasks. If a two-word term spans two
    pieces, its second word moves to the end of the first. (A word such as
    ``reduction-risk``, which ends one term and starts the next, is cut in two there.)
    """
    keywords = [kw for _, kw in lexicon.keyword_rows()]
    terms = [t for t in lexicon.strip_terms() if " " in t]
    reach = max([len(t) for t in keywords + lexicon.strip_terms()] + [1])
    tail = F.expr(f"right(piece, {reach})")
    opening = F.lit(None).cast("string")
    for first, second in (t.split(" ") for t in terms):
        word = F.regexp_extract("piece", f"^{NON_WHITESPACE_CLASS}+", 0)
        # The rest of a word that also starts the next such term stays with that term.
        word = F.when(F.lower(word).endswith(first.lower()), F.left("piece", F.lit(len(second)))).otherwise(word)
        opening = F.when(F.lower(F.col("piece")).startswith(second.lower()), word).otherwise(opening)
    scores = class_sums(lexicon)
    edges = (with_keyword_counts(pieces, lexicon, "piece").withColumns(scores)
             .select("doc_id", "chunk", *scores, F.left("piece", F.lit(reach)).alias("head"), tail.alias("tail"), opening.alias("opening")))
    document = Window.partitionBy("doc_id")
    ordered = document.orderBy("chunk")
    following = F.lead("head").over(ordered)
    spanned = edges.withColumns({
        "part": F.row_number().over(ordered), "parts": F.count(F.lit(1)).over(document).cast("int"), "next_head": following,
        "moves_in": F.when(F.coalesce(_term_spans(terms, F.col("tail"), following), F.lit(False)), F.lead("opening").over(ordered)),
        "moves_out": F.when(F.coalesce(_term_spans(terms, F.lag("tail").over(ordered), F.col("head")), F.lit(False)), F.length("opening"))})
    for cls, kw in ((c, k.lower()) for c, k in lexicon.keyword_rows() if " " in k):
        first, second = kw.split(" ")
        across = F.lower("tail").endswith(first) & F.lower("next_head").startswith(second)
        spanned = spanned.withColumn(score_column(cls), F.col(score_column(cls)) + F.when(across, 1).otherwise(0))
    labelled = weak_label(spanned.withColumns({name: F.sum(name).over(document) for name in scores}), lexicon)
    keys = labelled.select("doc_id", "chunk", "part", "parts", "label", "reason", "moves_in", "moves_out")
    text = F.concat(F.substring(F.col("piece"), F.coalesce("moves_out", F.lit(0)) + 1, F.lit(1 << 30)),
                    F.coalesce(F.concat(F.lit(" "), F.col("moves_in")), F.lit("")))
    return (pieces.select("doc_id", "chunk", "piece").join(keys.hint("shuffle_hash"), ["doc_id", "chunk"])
            .select("doc_id", "part", "parts", "label", "reason", clean_text(text, lexicon).alias("text")))


def label_pieces(pieces: DataFrame, lexicon: Lexicon = MEDICAL_LEXICON, sep: str = " ") -> DataFrame:
    """Label and clean documents from their ordered pieces.

    ``pieces``: ``doc_id, chunk, piece`` (see ``document_pieces``). Keyword
    counting, stripping and white-space normalisation run per piece, so a
    document with millions of sentences is processed by many tasks; per
    document only the piece results are combined: counts are summed, two-word
    keywords spanning a boundary are added, and such a term is removed from
    both sides of the boundary when stripping would have removed it from the
    joined text. The result equals ``label_documents`` on the joined text.
    Output: ``doc_id, label, reason, text``.
    """
    pairs = lexicon.keyword_rows()
    keywords = [kw for _, kw in pairs]
    multi_kw = [(i, kw.lower()) for i, kw in enumerate(keywords) if " " in kw]
    multi_strip = [t for t in lexicon.strip_terms() if " " in t]
    reach = max([len(t) for t in keywords + lexicon.strip_terms()] + [1])
    counted = with_keyword_counts(pieces, lexicon, "piece")
    per_piece = counted.select(
        "doc_id", "chunk", "_counts",
        clean_text(F.col("piece"), lexicon).alias("clean"),
        F.substring(F.col("piece"), 1, reach).alias("head"),
        F.expr(f"right(piece, {reach})").alias("tail"))
    ordered = F.array_sort(F.collect_list(F.struct("chunk", "_counts", "clean", "head", "tail")))
    docs = per_piece.groupBy("doc_id").agg(ordered.alias("p"))
    n = F.size("p")
    left = F.slice("p", 1, F.greatest(n - 1, F.lit(0)))
    right = F.slice("p", 2, F.greatest(n - 1, F.lit(0)))
    width = len(keywords)
    zero = F.array_repeat(F.lit(0).cast("bigint"), width)
    summed = F.aggregate("p", zero, lambda acc, x: F.zip_with(acc, x["_counts"], lambda a, b: a + b))

    def crossing_counts(a, b):
        hits = []
        for i in range(width):
            hit = F.lit(0).cast("bigint")
            for j, kw in multi_kw:
                if j == i:
                    first, second = kw.split(" ")
                    cross = F.lower(a["tail"]).endswith(first) & F.lower(b["head"]).startswith(second)
                    hit = F.when(cross, F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
            hits.append(hit)
        return F.array(*hits)

    if multi_kw:
        crossings = F.zip_with(left, right, crossing_counts)
        summed = F.aggregate(crossings, summed, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))

    def strip_cross(a, b):
        return _term_spans(multi_strip, a["tail"], b["head"])

    plain = F.array_join(F.filter(F.transform("p", lambda x: x["clean"]), lambda c: F.length(c) > 0), sep)
    if multi_strip:
        first, second = multi_strip[0].split(" ")
        flags = F.zip_with(left, right, strip_cross)

        def cut(x, i):
            # A term spanning the boundary after piece i takes the separator
            # with it, so that boundary joins with no separator.
            after = F.coalesce(F.get(flags, i), F.lit(False))
            before = F.when(i > 0, F.coalesce(F.get(flags, i - 1), F.lit(False))).otherwise(F.lit(False))
            t = x["clean"]
            t = F.when(after, F.left(t, F.length(t) - len(first))).otherwise(t)
            t = F.when(before, F.substring(t, len(second) + 1, 1 << 30)).otherwise(t)
            last = i == n - 1
            return F.concat(t, F.when(after | last, F.lit("")).otherwise(F.lit(sep)))

        joined = F.array_join(F.transform("p", cut), "")
        crossed = F.exists(flags, lambda f: f)
        text = F.when(crossed, normalize_whitespace(joined)).otherwise(plain)
    else:
        text = plain
    combined = docs.select("doc_id", summed.alias("_counts"), text.alias("text"))
    scored = combined.withColumns(class_sums(lexicon)).drop("_counts")
    return weak_label(scored, lexicon).select("doc_id", "label", "reason", "text")
