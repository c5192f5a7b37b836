"""Reports that help people decide which models, scores and labels to trust."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lexiclass.operators import evaluation as ev
from lexiclass.operators.ranking import in_value_buckets

SCORED = "model string, pred_id long, doc_id long, label string, prediction string, probability array<double>"


def scored(spark, rows):
    return spark.createDataFrame([("m", i, 100 + i, label, None, p and [p, 1 - p]) for i, (label, p) in enumerate(rows)], SCORED)


def test_threshold_that_finds_enough(spark):
    """Of 20 cases 19 are 95%: the lowest case may be missed, but not the tie above it."""
    rows = [("A", 0.9)] * 17 + [("B", 0.8)] * 3 + [("A", 0.5)] * 2 + [("B", 0.5)] + [("A", 0.1)] + [("B", 0.05)] * 6
    got = {r["class"]: r for r in ev.review_thresholds(scored(spark, rows), ["A", "B"]).collect()}
    assert tuple(got["A"])[2:] == (20, 0.5, 23, 19, 19 / 23, 7 / 30)
    assert tuple(got["B"])[2:] == (10, 1 - 0.8, 13, 10, 10 / 13, 17 / 30)


def test_class_without_cases_has_no_threshold(spark):
    got = ev.review_thresholds(scored(spark, [("B", 0.9), ("B", 0.2)]), ["A", "B"]).where("class = 'A'").first()
    assert tuple(got)[2:] == (0, None, None, None, None, None)


def test_packed_scores_spread_over_buckets(spark):
    scores = spark.range(4000).select(F.lit("m").alias("model"), (0.5 + F.col("id") * 1e-9).alias("score"))
    sizes = in_value_buckets(scores, ["model"], "score").groupBy("bucket").agg(F.count("*").alias("n"), F.min("score"), F.max("score"))
    rows = sizes.orderBy("bucket").collect()
    assert len(rows) > 200 and max(r.n for r in rows) < 40
    assert all(a[2] > b[3] for a, b in zip(rows, rows[1:], strict=False))


def test_queue_positions_and_texts(spark):
    preds = scored(spark, [("A", 0.7), (None, 0.9), ("B", 0.7), ("B", 0.2), ("A", None), ("B", 0.9)])
    limits = spark.createDataFrame([("m", "A", 0.7), ("m", "B", None)], "model string, class string, threshold double")
    texts = spark.createDataFrame([(101, "one"), (102, "two"), (999, "other")], "doc_id long, text string")
    got = ev.review_queues(preds, limits, texts, ["A", "B"], ["A", "B"]).orderBy("position").collect()
    assert [tuple(r) for r in got] == [("m", "A", 1, 1, 101, 0.9, "one"), ("m", "A", 2, 5, 105, 0.9, None),
                                       ("m", "A", 3, 0, 100, 0.7, None), ("m", "A", 4, 2, 102, 0.7, "two")]


def test_queues_count_apart(spark):
    preds = scored(spark, [("A", 0.6), ("B", 0.5), ("B", 0.4)])
    limits = spark.createDataFrame([("m", "A", 0.5), ("m", "B", 0.4)], "model string, class string, threshold double")
    texts = spark.createDataFrame([], "doc_id long, text string")
    got = ev.review_queues(preds, limits, texts, ["A", "B"], ["A", "B"]).orderBy("class", "position").collect()
    assert [(r["class"], r.position, r.pred_id) for r in got] == [("A", 1, 0), ("A", 2, 1), ("B", 1, 2), ("B", 2, 1), ("B", 3, 0)]


def test_paired_comparison(spark):
    """Document 5 is predicted twice by model a; only its later, wrong answer counts."""
    day = dt.datetime(2024, 1, 1)
    rows = [("a", 1, 1, "X", 0), ("b", 2, 1, "X", 0), ("a", 3, 2, "X", 0), ("b", 4, 2, "Y", 0), ("a", 5, 3, "X", 0), ("b", 6, 3, "Y", 0),
            ("a", 7, 4, "Y", 0), ("b", 8, 4, "Y", 0), ("a", 9, 5, "X", 0), ("a", 10, 5, "Y", 1), ("b", 11, 5, "X", 0), ("c", 12, 9, "X", 0),
            ("a", 13, 6, "X", 0), ("a", 14, 9, "X", 0)]
    preds = spark.createDataFrame([(m, i, d, "X", p, day + dt.timedelta(days=late)) for m, i, d, p, late in rows],
                                  "model string, pred_id long, doc_id long, label string, prediction string, scored_at timestamp_ntz")
    got = {(r.model_a, r.model_b): tuple(r)[2:] for r in ev.paired_comparison(preds).collect()}
    assert got == {("a", "b"): (5, 1, 2, 1, 1, pytest.approx(1 / 3), False), ("a", "c"): (1, 1, 0, 0, 0, None, False)}


def test_clear_difference(spark):
    preds = spark.createDataFrame([(m, i, i, "X", "X" if m == "a" else "Y", dt.datetime(2024, 1, 1)) for m in "ab" for i in range(4)],
                                  "model string, pred_id long, doc_id long, label string, prediction string, scored_at timestamp_ntz")
    assert tuple(ev.paired_comparison(preds).first())[2:] == (4, 0, 4, 0, 0, 4.0, True)


def test_errors_by_classes_hit(spark):
    preds = spark.createDataFrame([("m", 1, "X", "X"), ("m", 1, "X", "Y"), ("m", 2, "X", "X"), ("m", 7, "X", "Y")],
                                  "model string, doc_id long, label string, prediction string")
    scores = spark.createDataFrame([(1, 2, 1), (2, 0, 0), (3, 1, 1)], "doc_id long, x_score long, y_score long")
    got = {tuple(r) for r in ev.errors_by_classes_hit(preds, scores, ["x_score", "y_score"]).collect()}
    assert got == {("m", 2, 2, 1, 0.5), ("m", 0, 1, 0, 0.0)}


def test_only_fallback_labels_with_full_agreement_change(spark):
    weak = spark.createDataFrame([(1, "T", "tie"), (2, "T", "no_match"), (3, "T", "winner"), (4, "T", "tie"), (5, "T", "tie"), (6, "T", "tie")],
                                 "doc_id long, label string, reason string")
    votes = [("a", 1, "D"), ("b", 1, "D"), ("b", 1, "D"), ("a", 2, "D"), ("b", 2, "P"), ("a", 3, "D"), ("b", 3, "D"),
             ("a", 4, "D"), ("a", 4, "D"), ("a", 5, "D"), ("b", 5, "D"), ("b", 5, "P"), ("a", 99, "D")]
    preds = spark.createDataFrame(votes, "model string, doc_id long, prediction string")
    got = {r.doc_id: (r.models, r.label) for r in ev.corrected_labels(weak, preds).collect()}
    assert got == {1: (2, "D"), 2: (2, "T"), 3: (2, "T"), 4: (1, "T"), 5: (2, "T"), 6: (0, "T")}
