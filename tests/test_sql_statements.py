"""Every job that has a SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from lexiclass.plans import corpus, datasets, evaluation, experiments, modeling, profiling, training
from tests.frames import same_rows

MODULES = [corpus, datasets, evaluation, experiments, modeling, profiling, training]
CASES = [(m, name[: -len("_SQL")].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")]


@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, sf0001, module, job):
    folder = sf0001
    df = getattr(module, job)(spark, folder)
    ok, detail = same_rows(df, folder, getattr(module, job.upper() + "_SQL"))
    assert ok, detail


@pytest.mark.parametrize("job", ["label_documents", "keyword_hit_profile", "class_terms", "roc_curve",
                                 "train_naive_bayes", "predict_proba", "keyword_label_agreement"])
def test_job_matches_sql_on_odd_rows(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    module = next(m for m, j in CASES if j == job)
    ok, detail = same_rows(getattr(module, job)(spark, folder), folder, getattr(module, job.upper() + "_SQL"))
    assert ok, detail
