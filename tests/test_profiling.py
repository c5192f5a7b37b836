import math

import numpy as np

from lexiclass.operators import profiling as pr


def test_density_matches_brute_force(spark):
    counts = spark.createDataFrame([(i, "A", n) for i, n in enumerate([2, 4, 4, 6, 9])] + [(9, "B", 3)],
                                   "doc_id long, label string, n_words long")
    rows = {r["point"]: (r["x"], r["density"]) for r in pr.length_density(counts, points=29).collect()
            if r["label"] == "A"}
    assert len(rows) == 29
    xs = np.array([2, 4, 4, 6, 9], dtype=float)
    h = xs.std(ddof=1) * len(xs) ** -0.2
    assert round(h, 6) == 1.917587
    assert round(rows[11][0], 9) == 4.0 and round(rows[11][1], 6) == 0.132913
    assert round(rows[21][0], 9) == 9.0 and round(rows[21][1], 6) == 0.056679
    for x, d in rows.values():
        brute = np.exp(-0.5 * ((x - xs) / h) ** 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi))
        assert abs(d - brute) < 1e-12


def test_class_terms_merge_plurals(spark):
    docs = spark.createDataFrame([(1, "A", "Cats cat dogs. The cat's toy; 123 boss bosses")],
                                 "doc_id long, label string, text string")
    got = [(r["word"], r["count"], round(r["weight"], 6), r["rank"]) for r in
           pr.class_terms(docs).orderBy("rank").collect()]
    assert got == [("cat", 3, 1.0, 1), ("boss", 1, 0.333333, 2), ("bosses", 1, 0.333333, 3),
                   ("dogs", 1, 0.333333, 4), ("toy", 1, 0.333333, 5)]


def test_collocations_find_repeated_pairs(spark):
    text = " ".join(["double blind trial"] * 30 + [f"word{i}" for i in range(300)])
    docs = spark.createDataFrame([(1, "A", text)], "doc_id long, label string, text string")
    phrases = {r["phrase"]: r["llr"] for r in pr.class_collocations(docs).collect()}
    assert "double blind" in phrases and phrases["double blind"] > 30


def test_length_summary_and_quantiles(spark):
    counts = spark.createDataFrame([(i, "A", i) for i in range(1, 101)] + [(500, "B", 7)],
                                   "doc_id long, label string, n_words long")
    s = {r["label"]: r for r in pr.length_summary(counts).collect()}
    assert (s["A"]["documents"], s["A"]["min_words"], s["A"]["max_words"], s["A"]["mean_words"]) == (100, 1, 100, 50.5)
    assert s["B"]["stddev_words"] is None
    q = {r["label"]: r for r in pr.approx_quantiles(counts).collect()}
    assert abs(q["A"]["p50"] - 50) <= 1 and abs(q["A"]["p99"] - 99) <= 1
