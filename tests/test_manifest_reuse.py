"""Reusing a saved split: the same rows come back, each once."""

import math

import pytest
from pyspark.sql import functions as F
from lexiclass.operators.profiling import collocation_score
from lexiclass.plans.datasets import prepare_rows
from lexiclass.session import job_folder

LABELLED = "doc_id long, label string, reason string, text string"


@pytest.mark.parametrize("order", ["balance_first", "split_first"])
def test_second_run_returns_the_same_rows(spark, tmp_path, order):
    # Class A is larger than its quota, so some of its documents are never drawn.
    rows = [(n, "A" if n < 80 else "B", "r", f"text {n}") for n in range(100)]
    labelled = spark.createDataFrame(rows, LABELLED)
    first = prepare_rows(labelled, f"{tmp_path}/manifest", target=60, order=order)
    relabelled = labelled.withColumn("label", F.when(F.col("doc_id") == 5, "B").otherwise(F.col("label")))
    second = prepare_rows(relabelled, f"{tmp_path}/manifest", target=60, order=order)
    keys = ["doc_id", "draw", "text", "split"]
    assert sorted(first.select(*keys).collect()) == sorted(second.select(*keys).collect())


def test_collocation_score_of_a_worked_table(spark):
    # Observed 10, 10, 20, 60; expected 6, 14, 24, 56.
    found = spark.range(1).select(collocation_score(F.lit(10), F.lit(20), F.lit(30), F.lit(100))).first()[0]
    expected = 2 * sum(o * math.log(o / e) for o, e in ((10, 6), (10, 14), (20, 24), (60, 56)))
    assert found == pytest.approx(expected)


def test_folder_of_an_address_does_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    before = job_folder(spark, "job", "s3a://bucket/corpus")
    monkeypatch.chdir(tmp_path)
    assert job_folder(spark, "job", "s3a://bucket/corpus") == before
