import pytest

from lexiclass.operators import evaluation as ev

CLASSES = ["D", "P", "T"]
ROWS = [("D", "D", [0.7, 0.1, 0.2]), ("D", "T", [0.3, 0.2, 0.5]), ("P", "T", [0.2, 0.3, 0.5]),
        ("T", "T", [0.1, 0.1, 0.8]), ("T", "T", [0.2, 0.3, 0.5]), ("T", "D", [0.5, 0.1, 0.4])]


@pytest.fixture(scope="module")
def preds(spark):
    return spark.createDataFrame([("m", i, lab, pred, prob) for i, (lab, pred, prob) in enumerate(ROWS)],
                                 "model string, pred_id long, label string, prediction string, probability array<double>")


def test_confusion_matrix(preds):
    got = {(r["label"], r["prediction"]): r["count"] for r in ev.confusion_matrix(preds, CLASSES).collect()}
    assert len(got) == 9
    assert [got[("D", p)] for p in CLASSES] == [1, 0, 1]
    assert [got[("P", p)] for p in CLASSES] == [0, 0, 1]
    assert [got[("T", p)] for p in CLASSES] == [1, 0, 2]


def test_report_and_averages(preds):
    rep = {r["class"]: r for r in ev.classification_report(preds, CLASSES).collect()}
    assert (rep["D"]["precision"], rep["D"]["recall"], rep["D"]["f1"]) == (0.5, 0.5, 0.5)
    assert (rep["P"]["precision"], rep["P"]["recall"], rep["P"]["f1"]) == (0.0, 0.0, 0.0)
    assert round(rep["T"]["recall"], 6) == 0.666667 and round(rep["T"]["f1"], 6) == 0.571429
    avg = ev.averaged_metrics(preds, CLASSES).first()
    assert avg["accuracy"] == 0.5
    assert round(avg["macro_precision"], 6) == 0.333333 and round(avg["macro_recall"], 6) == 0.388889
    assert round(avg["macro_f1"], 6) == 0.357143 and round(avg["weighted_f1"], 6) == 0.452381


def test_auc(preds):
    auc = {r["class"]: round(r["auc"], 6) for r in ev.class_auc(preds, CLASSES).collect()}
    assert auc == {"D": 0.875, "P": 0.9, "T": 0.666667}
    assert round(ev.macro_auc(preds, CLASSES).first()["macro_auc"], 6) == 0.813889
    assert round(ev.micro_auc(preds, CLASSES).first()["micro_auc"], 6) == 0.840278
    approx = {r["class"]: r["auc"] for r in ev.approx_class_auc(preds, CLASSES).collect()}
    assert all(abs(approx[c] - auc[c]) <= 0.005 for c in CLASSES)


def test_roc_points(preds):
    pts = [(r["fpr"], r["tpr"]) for r in ev.roc_curve(preds, CLASSES).where("class = 'D'").orderBy("point").collect()]
    assert pts == [(0.0, 0.0), (0.0, 0.5), (0.25, 0.5), (0.25, 1.0), (0.75, 1.0), (1.0, 1.0)]


def test_roc_drops_collinear_points(spark):
    rows = [("m", i, "A" if i % 2 else "B", "A", [s, 1 - s]) for i, s in enumerate([0.9, 0.8, 0.7, 0.6, 0.5, 0.4])]
    preds = spark.createDataFrame(rows, "model string, pred_id long, label string, prediction string, "
                                        "probability array<double>")
    pts = ev.roc_curve(preds, ["A", "B"]).where("class = 'A'").orderBy("point").collect()
    assert pts[0]["threshold"] is None
    assert len(pts) == 7


def test_undefined_auc_is_null(spark):
    preds = spark.createDataFrame([("m", 1, "A", "A", [0.6, 0.4]), ("m", 2, "A", "B", [0.3, 0.7])],
                                  "model string, pred_id long, label string, prediction string, probability array<double>")
    auc = {r["class"]: r["auc"] for r in ev.class_auc(preds, ["A", "B"]).collect()}
    assert auc == {"A": None, "B": None}
    assert ev.macro_auc(preds, ["A", "B"]).first()["macro_auc"] is None


def test_summary_rounding(preds):
    row = ev.evaluate_model(preds, CLASSES).first()
    assert (row["accuracy"], row["macro_f1"], row["roc_auc"]) == (50.0, 0.3571, 0.8139)


def test_keyword_label_agreement(spark):
    # Odd rows: a missing prediction, a document without a keyword label and a
    # model that scored only some documents.
    preds = [("a", 1, "D"), ("a", 2, "T"), ("a", 3, None), ("a", 4, "P"), ("b", 1, "T"), ("b", 2, "T"),
             ("b", 9, "T")]
    weak = [(1, "D"), (2, "T"), (3, "T"), (4, "Neutral")]
    got = ev.keyword_label_agreement(
        spark.createDataFrame(preds, "model string, doc_id long, prediction string"),
        spark.createDataFrame(weak, "doc_id long, label string"))
    weak_of = dict(weak)
    expected = {}
    for model, doc, pred in preds:
        if doc not in weak_of:
            continue
        n, k = expected.get((model, weak_of[doc]), (0, 0))
        expected[(model, weak_of[doc])] = (n + 1, k + int(pred == weak_of[doc]))
    rows = {(r["model"], r["weak_label"]): (r["n_predictions"], r["n_agree"], r["agreement"]) for r in got.collect()}
    assert rows == {key: (n, k, k / n) for key, (n, k) in expected.items()}
