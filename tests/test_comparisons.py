"""Models fitted for many groups at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lexiclass.plans import experiments


def test_search_over_both_models(spark):
    """Each class has its own word. With hardly any weight on the words, logistic regression always says A:
    precision 4/6 and recall 1 give A an F1 of 0.8, B has 0."""
    docs = [(i, "A", "red car") for i in range(20)] + [(100 + i, "B", "blue sea") for i in range(10)]
    corpus = spark.createDataFrame(docs, "doc_id long, label string, text string").withColumn("split", F.lit("train"))
    got = {(r.model, r.param, r.value): r for r in experiments.cross_validate(corpus, (0.1,), (1e-9, 10.0)).collect()}
    assert {key: (round(r.mean_macro_f1, 9), r.best, r.folds) for key, r in got.items()} == {
        ("naive_bayes", "alpha", 0.1): (1.0, True, 5), ("logreg", "C", 1e-9): (0.4, False, 5), ("logreg", "C", 10.0): (1.0, True, 5)}
