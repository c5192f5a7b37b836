from pyspark.sql import functions as F

from lexiclass.plans import evaluation, profiling


def test_approx_class_auc_is_close(spark, sf001):
    exact = {(r["model"], r["class"]): r["auc"] for r in evaluation.class_auc(spark, sf001).collect()}
    approx = {(r["model"], r["class"]): r["auc"] for r in evaluation.approx_class_auc(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, value in exact.items():
        if value is None:
            assert approx[key] is None
        else:
            assert abs(approx[key] - value) <= 0.005


def test_approx_vocabulary_size_is_close(spark, sf0001):
    from lexiclass.operators import features as fe
    from lexiclass.plans.inputs import labelled_documents

    labelled = labelled_documents(spark, sf0001)
    toks = fe.remove_stop_words(fe.tokenize(labelled.select("label", "text")))
    terms = toks.select("label", F.explode(fe.unigrams_and_bigrams(F.col("tokens"))).alias("term"))
    exact = {r["label"]: r["n"] for r in terms.groupBy("label").agg(F.countDistinct("term").alias("n")).collect()}
    approx = {r["label"]: r["distinct_terms"] for r in profiling.approx_vocabulary_size(spark, sf0001).collect()}
    assert exact.keys() == approx.keys()
    for label, n in exact.items():
        assert abs(approx[label] - n) <= 0.02 * n


def test_approx_quantiles_rank_error(spark, sf0001):
    counts = profiling.word_count(spark, sf0001).collect()
    q = {r["label"]: r for r in profiling.approx_word_count_quantiles(spark, sf0001).collect()}
    import math
    for label, row in q.items():
        values = sorted(r["n_words"] for r in counts if r["label"] == label)
        n = len(values)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_class_auc_of_packed_scores(spark):
    from lexiclass.operators.evaluation import approx_class_auc

    rows = [("m", "A" if n % 2 else "B", [1e-6 * (1 + n % 2), 0.5]) for n in range(200)]
    preds = spark.createDataFrame(rows, "model string, label string, probability array<double>")
    found = {r["class"]: r["auc"] for r in approx_class_auc(preds, ["A", "B"]).collect()}
    assert found == {"A": 1.0, "B": 0.5}
