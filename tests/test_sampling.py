import pytest
from pyspark.sql import functions as F

from lexiclass.operators import sampling

LABELS = ["T", "T", "D", "T", "P", "T", "T", "D", "T", "T"]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame([(i + 1, lab, f"text {i + 1}") for i, lab in enumerate(LABELS)],
                                 "doc_id long, label string, text string")


def test_quotas_follow_first_seen_order(small):
    q = {r["label"]: (r["quota"], r["with_replacement"]) for r in sampling.class_quotas(small, 11).collect()}
    assert q == {"T": (4, False), "D": (4, True), "P": (3, True)}


def test_balance_draws_exact_quotas(small):
    quotas = sampling.class_quotas(small, 11)
    rows = sampling.balance_classes(small, quotas, seed=42)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    assert counts == {"T": 4, "D": 4, "P": 3}
    keys = rows.select("doc_id", "draw").collect()
    assert len(keys) == len(set(keys))
    t_docs = [r["doc_id"] for r in rows.where(F.col("label") == "T").collect()]
    assert len(set(t_docs)) == 4
    assert {r["doc_id"] for r in rows.where(F.col("label") == "P").collect()} == {5}
    again = sampling.balance_classes(small.repartition(7), quotas, seed=42)
    assert sorted(rows.collect()) == sorted(again.collect())


def test_cap_keeps_small_classes_whole(small):
    quotas = sampling.class_quotas(small, 11)
    capped = sampling.cap_classes(small, quotas)
    counts = {r["label"]: r["count"] for r in capped.groupBy("label").count().collect()}
    assert counts == {"T": 4, "D": 2, "P": 1}


def test_largest_remainder_allocation():
    assert sampling.largest_remainder({"A": 6667, "B": 6667, "C": 6666}, 4000) == {"A": 1334, "B": 1333, "C": 1333}
    assert sum(sampling.largest_remainder({"A": 5, "B": 3, "C": 1}, 7).values()) == 7


def test_stratified_split_counts_and_repartition(spark):
    rows = spark.createDataFrame([(i, 0, "A" if i % 3 else "B") for i in range(1000)],
                                 "doc_id long, draw long, label string")
    split = sampling.stratified_split(rows, 0.2, seed=42)
    per = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert per[("A", "test")] + per[("B", "test")] == 200
    assert per[("A", "test")] == 133 and per[("B", "test")] == 67
    again = sampling.stratified_split(rows.repartition(3), 0.2, seed=42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_single_row_class_is_an_error(spark):
    rows = spark.createDataFrame([(1, 0, "A"), (2, 0, "A"), (3, 0, "B")], "doc_id long, draw long, label string")
    with pytest.raises(ValueError):
        sampling.stratified_split(rows, 0.2)


def test_three_way_split(spark):
    rows = spark.createDataFrame([(i, 0, "A" if i % 2 else "B") for i in range(500)],
                                 "doc_id long, draw long, label string")
    out = {r["split"]: r["count"] for r in sampling.three_way_split(rows).groupBy("split").count().collect()}
    assert out == {"test": 100, "validation": 40, "train": 360}


def test_shuffle_positions_are_a_permutation(spark):
    rows = spark.createDataFrame([(i // 3, i % 3, "x") for i in range(300)], "doc_id long, draw long, label string")
    pos = sampling.shuffle_rows(rows)
    assert sorted(r[0] for r in pos.select("position").collect()) == list(range(300))
    top = sampling.first_shuffled(rows, 3)
    expected = {r["position"]: (r["doc_id"], r["draw"]) for r in pos.where("position < 3").collect()}
    assert {r["position"]: (r["doc_id"], r["draw"]) for r in top.collect()} == expected


def test_sample_per_class(small):
    out = {r["label"]: r["count"] for r in sampling.sample_per_class(small, 3).groupBy("label").count().collect()}
    assert out == {"T": 3, "D": 2, "P": 1}
