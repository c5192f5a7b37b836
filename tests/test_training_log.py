import datetime as dt

from lexiclass.operators import training_log as tl

SCHEMA = ("entry_id long, run_id string, step long, epoch double, logged_at timestamp, loss double, "
          "eval_loss double, learning_rate double, grad_norm double")


def _t(m):
    return dt.datetime(2026, 1, 1, 0, m)


def _log(spark):
    rows = [(1, "r1", 10, 0.1, _t(1), 1.0, None, 1e-5, 2.0), (2, "r1", 10, 0.1, _t(2), None, 0.5, None, None),
            (3, "r1", 20, 0.2, _t(3), None, 0.4, None, None), (4, "r1", 20, 0.2, _t(9), None, 0.45, None, None),
            (5, "r1", 30, 0.3, _t(10), None, 0.45, None, None), (6, "r1", 30, 0.3, _t(11), None, None, None, None),
            (6, "r1", 30, 0.3, _t(11), None, None, None, None), (7, "r2", 5, 0.5, _t(5), 0.9, None, 1e-5, float("nan"))]
    return spark.createDataFrame(rows, SCHEMA)


def test_dedup_keeps_latest_entry(spark):
    clean = tl.dedup_log(_log(spark))
    rows = {(r["run_id"], r["step"], r["kind"]): r for r in clean.collect()}
    assert len(rows) == 6
    assert rows[("r1", 20, "eval")]["entry_id"] == 4 and rows[("r1", 20, "eval")]["replaced"] == 1
    assert rows[("r1", 30, "summary")]["replaced"] == 0
    assert rows[("r2", 5, "train")]["grad_norm"] != rows[("r2", 5, "train")]["grad_norm"]


def test_evaluations_and_best(spark):
    clean = tl.dedup_log(_log(spark))
    evals = [(r["evaluation"], r["step"], r["eval_loss"]) for r in tl.evaluations(clean).orderBy("evaluation").collect()]
    assert evals == [(1, 10, 0.5), (2, 20, 0.45), (3, 30, 0.45)]
    best = {r["run_id"]: r for r in tl.best_evaluation(clean).collect()}
    assert list(best) == ["r1"]
    b = best["r1"]
    assert (b["evaluations"], b["best_evaluation"], b["best_step"], b["best_eval_loss"]) == (3, 2, 20, 0.45)
    assert b["last_eval_loss"] == 0.45 and b["resumed"] is True


def test_run_status(spark):
    status = {r["run_id"]: r for r in tl.run_status(_log(spark)).collect()}
    assert (status["r1"]["last_step"], status["r1"]["entries"], status["r1"]["finished"]) == (30, 6, True)
    assert status["r1"]["best_step"] == 20
    assert status["r2"]["finished"] is False and status["r2"]["best_eval_loss"] is None
