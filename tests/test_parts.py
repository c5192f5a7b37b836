"""Documents whose text is read in parts give the same words as whole documents."""

import random

from pyspark.sql import functions as F

from lexiclass.operators import features as fe
from lexiclass.operators import profiling as pr
from lexiclass.operators.documents import document_pieces, reconstruct_documents
from lexiclass.operators.labeling import label_documents, label_parts
from lexiclass.plans import modeling
from tests.test_pieces import FRAGMENTS

# Words that meet keywords without a space; made up for the test.
WORDS = [*FRAGMENTS, "(risk", "reduction's", "dogs", "dog", "x'risk", "of the"]


def test_parts_equal_whole_documents(spark):
    rng = random.Random(11)
    rows = [(doc, line * 3, " ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 3))))
            for doc in range(150) for line in range(rng.randint(1, 9))]
    lines = spark.createDataFrame(rows, "abstract_id long, line_number int, abstract_text string")
    whole = label_documents(reconstruct_documents(lines)).select("doc_id", "label", "reason", "text").localCheckpoint()

    def found(docs):
        tokens = fe.remove_stop_words(fe.tokenize(docs))
        return {"terms": sorted(fe.term_frequencies(docs).collect()), "counts": sorted(pr.word_counts(docs).collect()),
                "pairs": sorted(pr.class_collocations(docs, threshold=0.5).drop("llr").collect()),
                "cloud": sorted(pr.class_terms(docs).collect()),
                "tokens": sorted((modeling.document_tokens(tokens) if "part" in docs.columns else tokens).select("doc_id", "tokens").collect())}

    expected = found(whole)
    assert expected["pairs"]
    for bits in (0, 2, 12):
        parts = label_parts(document_pieces(lines, chunk_bits=bits)).localCheckpoint()
        texts = parts.where(F.length("text") > 0).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("t"))
        joined = (parts.select("doc_id", "label", "reason").distinct().join(texts, "doc_id", "left")
                  .select("doc_id", "label", "reason", F.coalesce(F.array_join("t.text", " "), F.lit("")).alias("text")))
        assert sorted(joined.collect()) == sorted(whole.collect())
        assert found(parts) == expected


def test_word_between_two_spanning_terms(spark):
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(["low risk", "reduction-risk", "reduction-risk reduction works"])],
                                  "abstract_id long, line_number int, abstract_text string")
    parts = label_parts(document_pieces(lines, chunk_bits=0))
    assert {(r.term, r.tf) for r in fe.term_frequencies(parts).collect()} == {("low", 1), ("works", 1), ("low works", 1)}


def test_documents_of_one_part_are_counted_without_a_shuffle(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("renal scan and renal scan").alias("text"), F.lit(1).alias("parts"))
    counted = fe.term_frequencies(docs.withColumn("part", F.lit(1)))
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
    assert {(r.term, r.tf) for r in counted.where("doc_id = 7").collect()} == {("renal", 2), ("scan", 2), ("renal scan", 2), ("scan renal", 1)}


def test_long_texts_are_cut_between_words(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["renal", "scan ", "x\n", " the ", "\u00a0", "\u03b1-syn"]) for _ in range(60)) for _ in range(30)] + ["", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = fe.text_parts(docs, 16).localCheckpoint()
    found = parts.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("t"), F.max("parts").alias("n"))
    assert {r.doc_id: r.text for r in found.select("doc_id", F.array_join("t.text", "").alias("text")).collect()} == dict(enumerate(texts))
    assert found.agg(F.max("n")).first()[0] > 5
    assert sorted(fe.term_frequencies(parts).collect()) == sorted(fe.term_frequencies(docs).collect())
