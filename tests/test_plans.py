"""Physical plans of the main jobs stay inside the JVM: no Python UDF nodes."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from lexiclass.operators import evaluation as ev
from lexiclass.operators import features as fe
from lexiclass.plans import inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", ["labelled", "tfidf", "roc"])
def test_no_python_in_plan(spark, sf0001, job):
    if job == "labelled":
        df = inputs.labelled_documents(spark, sf0001)
    elif job == "tfidf":
        docs = inputs.labelled_documents(spark, sf0001)
        tf = fe.term_frequencies(docs)
        vocab = fe.fit_idf(fe.fit_vocabulary(tf, docs.select("doc_id", F.lit(1).alias("copies"))), 100)
        df = fe.tfidf(tf, vocab)
    else:
        preds = ev.clean_predictions(spark.read.parquet(f"{sf0001}/model_predictions.parquet"))
        df = ev.roc_curve(preds, ["Diagnosis", "Prevention", "Treatment"])
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_is_pruned_and_filtered(spark, sf0001):
    lines = inputs.sentence_rows(spark, sf0001)
    plan = _plan(lines.where(F.col("source_file") == "dev.csv").select("abstract_id"))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,dev.csv)]" in plan
    assert "ReadSchema: struct<abstract_id:bigint,source_file:string>" in plan
