import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiclass.operators import features as fe

STOP = ["and", "of", "the", "for"]
DOCS = [("renal scan and renal scan", "c0"), ("renal scan of the liver", "c0"), ("flu shot", "c1"),
        ("flu shot for liver", "c1"), ("liver pill", "c2"), ("a", "c2")]
CLASSES = ["c0", "c1", "c2"]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = spark.createDataFrame([(i, t, lab, "train") for i, (t, lab) in enumerate(DOCS)],
                                 "doc_id long, text string, label string, split string")
    tf = fe.term_frequencies(rows.select("doc_id", "text"), STOP)
    train = rows.groupBy("doc_id", "label").agg(F.count(F.lit(1)).alias("copies"))
    vocab = fe.fit_idf(fe.fit_vocabulary(tf, train.select("doc_id", "copies"), min_df=2), len(DOCS))
    weights = fe.tfidf(tf, vocab)
    return rows, tf, train, vocab, weights


def test_vocabulary_and_idf(fitted):
    _, _, _, vocab, _ = fitted
    got = {r["term"]: (r["term_id"], round(r["idf"], 6)) for r in vocab.collect()}
    names = ["flu", "flu shot", "liver", "renal", "renal scan", "scan", "shot"]
    assert sorted(got) == names
    assert [got[n][0] for n in names] == list(range(7))
    assert got["liver"][1] == 1.559616 and got["scan"][1] == 1.847298


def test_tfidf_weights_are_unit_length(fitted):
    _, _, _, vocab, weights = fitted
    terms = {r["term_id"]: r["term"] for r in vocab.collect()}
    w = {}
    for r in weights.collect():
        w.setdefault(r["doc_id"], {})[terms[r["term_id"]]] = round(r["weight"], 6)
    assert w[0] == {"renal": 0.57735, "renal scan": 0.57735, "scan": 0.57735}
    assert w[1] == {"renal": 0.518979, "renal scan": 0.518979, "scan": 0.518979, "liver": 0.438158}
    assert w[4] == {"liver": 1.0}
    assert 5 not in w


def test_sublinear_term_frequency(spark, fitted):
    _, _, _, vocab, _ = fitted
    unseen = spark.createDataFrame([(99, "liver liver flu")], "doc_id long, text string")
    terms = {r["term_id"]: r["term"] for r in vocab.collect()}
    out = {terms[r["term_id"]]: round(r["weight"], 6) for r in fe.tfidf(fe.term_frequencies(unseen, STOP), vocab).collect()}
    assert out == {"liver": 0.819401, "flu": 0.57322}


def test_logistic_regression_reaches_the_minimiser_on_a_corpus(spark, sf0001):
    from lexiclass.plans import modeling

    corpus = modeling.model_corpus(spark, sf0001)
    model = modeling.train(corpus, "logreg", c=10.0)
    classes = model.classes
    n_terms = model.features.vocabulary.count()
    w = np.zeros((len(classes), n_terms))
    b = np.zeros(len(classes))
    for r in model.coefficients.collect():
        k = classes.index(r["label"])
        if r["term_id"] is None:
            b[k] = r["coefficient"]
        else:
            w[k, r["term_id"]] = r["coefficient"]
    train = model.features.train_rows.collect()
    index = {r["doc_id"]: i for i, r in enumerate(train)}
    x = np.zeros((len(train), n_terms))
    for r in model.features.weights.collect():
        if r["doc_id"] in index:
            x[index[r["doc_id"]], r["term_id"]] = r["weight"]
    y = np.zeros((len(train), len(classes)))
    counts = np.array([r["copies"] for r in train], dtype=float)
    for i, r in enumerate(train):
        y[i, classes.index(r["label"])] = 1
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    residual = (p - y) * counts[:, None]
    grad = np.concatenate([(10.0 * residual.T @ x + w).ravel(), 10.0 * residual.sum(axis=0)])
    # The objective is 1-strongly convex in the weights, so the gradient norm
    # bounds their distance to the exact minimiser.
    assert np.linalg.norm(grad) < 1e-4


def test_known_terms_are_counted_as_before(spark, fitted):
    rows, tf, _, vocab, _ = fitted
    known = fe.term_frequencies(rows.select("doc_id", "text"), STOP, known=vocab)
    expected = tf.join(vocab.select("term"), "term").select(*tf.columns)
    assert sorted(known.collect()) == sorted(expected.collect())


def test_document_vectors_hold_the_weights_of_whole_and_cut_documents(spark, fitted, monkeypatch):
    _, _, train, vocab, weights = fitted
    monkeypatch.setattr(fe, "WORDS_TOGETHER", 3)
    cut = [(1, 1, 2, "renal scan of"), (1, 2, 2, "the liver")]
    parts = cut + [(i, 1, 1, text) for i, (text, _) in enumerate(DOCS) if i != 1]
    docs = spark.createDataFrame(parts, "doc_id long, part int, parts int, text string").join(train, "doc_id")
    totals = {r["term"]: (r["df"], r["total_count"]) for r in fe.term_totals(docs, STOP).collect()}
    assert totals["renal scan"] == (2, 3) and totals["liver"] == (3, 3) and totals["scan liver"] == (1, 1)
    found = {r["doc_id"]: r for r in fe.document_vectors(docs, vocab, STOP, ("doc_id", "label")).collect()}
    assert sorted(found) == list(range(len(DOCS))) and found[5]["term_ids"] == []
    expected = {(r["doc_id"], r["term_id"]): r["weight"] for r in weights.collect()}
    got = {(i, t): w for i, r in found.items() for t, w in zip(r["term_ids"], r["weights"], strict=True)}
    assert got == pytest.approx(expected)
    assert all(r["term_ids"] == sorted(r["term_ids"]) for r in found.values())
