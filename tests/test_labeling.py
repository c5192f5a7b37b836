import pytest
from pyspark.sql import functions as F

from lexiclass.functions.lexicon import MEDICAL_LEXICON
from lexiclass.functions.text import RARE_WHITESPACE_CLASS, normalize_whitespace, substring_count, word_count
from lexiclass.operators import labeling

# (text, treatment / diagnosis / prevention scores, label, reason, cleaned text)
CASES = [
    ("Placebo dose was administered.", (3, 0, 0), "Treatment", "winner", "was ."),
    ("Imaging and biopsy improved detection.", (0, 3, 0), "Diagnosis", "winner", "and improved ."),
    ("The VACCINE gave a risk reduction.", (0, 0, 2), "Prevention", "winner", "The gave a ."),
    ("Patients walked daily.", (0, 0, 0), "Treatment", "no_match", "Patients walked daily."),
    ("Screening before the vaccine.", (0, 1, 1), "Treatment", "tie", "before the ."),
    ("Drug trial with imaging, biopsy and vaccine.", (2, 2, 1), "Treatment", "tie", "with , and ."),
    ("The latest tests showed hypersensitivity.", (0, 3, 0), "Diagnosis", "winner",
     "The latest tests showed hypersensitivity."),
    ("Diagnosis guides treatment.", (0, 0, 0), "Treatment", "no_match", "guides ."),
    ("A randomized test-retest study.", (0, 2, 0), "Diagnosis", "winner", "A randomized -retest study."),
    ("risk  reduction", (0, 0, 0), "Treatment", "no_match", "risk reduction"),
    ("Vaccine", (0, 0, 1), "Prevention", "winner", ""),
]


@pytest.fixture(scope="module")
def labelled(spark):
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "doc_id long, text string")
    scored = labeling.keyword_scores(docs)
    out = labeling.weak_label(scored).withColumn("clean", labeling.clean_text(F.col("text")))
    return {r["doc_id"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_scores_labels_and_cleaning(labelled, i):
    text, scores, label, reason, clean = CASES[i]
    row = labelled[i]
    assert (row["treatment_score"], row["diagnosis_score"], row["prevention_score"]) == scores
    assert (row["label"], row["reason"]) == (label, reason)
    assert row["clean"] == clean


def test_label_documents_keeps_label_from_original_text(spark):
    docs = spark.createDataFrame([(1, "Vaccine"), (2, "a  dose\tof drug ")], "doc_id long, text string")
    out = {r["doc_id"]: r for r in labeling.label_documents(docs).collect()}
    assert out[1]["label"] == "Prevention" and out[1]["text"] == ""
    assert out[2]["label"] == "Treatment" and out[2]["text"] == "a of"


def test_whitespace_and_word_count(spark):
    # U+001C, no-break space, ideographic space, tabs and newlines all count as white space.
    texts = [" a\u001cb  c　d\n\te  ", "", "   ", "one"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(normalize_whitespace(F.col("text")).alias("n"), word_count(F.col("text")).alias("w")).collect()
    assert [r["n"] for r in rows] == ["a b c d e", "", "", "one"]
    assert [r["w"] for r in rows] == [5, 0, 0, 1]
    again = spark.createDataFrame([(r["n"],) for r in rows], "text string")
    assert [r[0] for r in again.select(normalize_whitespace(F.col("text"))).collect()] == [r["n"] for r in rows]


def test_keyword_hit_profile_lists_every_keyword(spark):
    docs = spark.createDataFrame([(1, "dose dose trial"), (2, "nothing here")], "doc_id long, text string")
    rows = {r["keyword"]: r for r in labeling.keyword_hit_profile(docs).collect()}
    assert len(rows) == len(MEDICAL_LEXICON.keyword_rows())
    assert (rows["dose"]["documents"], rows["dose"]["hits"], rows["dose"]["winner_documents"]) == (1, 2, 1)
    assert rows["vaccine"]["hits"] == 0


def test_inflected_keyword_leak(spark):
    docs = spark.createDataFrame([(1, "Treatment", "doses and trials, doses"), (2, "Diagnosis", "retests")],
                                 "doc_id long, label string, text string")
    rows = {(r["label"], r["word"]): (r["documents"], r["occurrences"])
            for r in labeling.inflected_keyword_leak(docs).collect()}
    assert rows == {("Treatment", "doses"): (1, 2), ("Treatment", "trials"): (1, 1), ("Diagnosis", "retests"): (1, 1)}


def test_substring_counts_do_not_overlap_and_take_any_letter(spark):
    rows = spark.createDataFrame([("testest café cafés",), ("nothing",), (None,)], "text string")
    found = rows.select(substring_count(F.col("text"), "test"), substring_count(F.col("text"), "café")).collect()
    assert [tuple(r) for r in found] == [(1, 2), (0, 0), (None, None)]


def test_usual_spaces_need_no_replacement(spark):
    text = F.lit(" a b　　c \t d e\x1cf  ")
    assert spark.range(1).select(normalize_whitespace(text)).first()[0] == "a b c d e f"
    plain = F.regexp_count(F.lit("most words lie between single spaces"), F.lit(RARE_WHITESPACE_CLASS))
    assert spark.range(1).select(plain).first()[0] == 0
