"""Jobs over fine-tuning logs of many runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiclass.operators import training_log as tl
from lexiclass.session import fresh_folder
from lexiclass.sources.tables import read_table


def training_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "training_log")


def training_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean log table and return it."""
    out = fresh_folder(spark, "training_log_dedup", folder)
    tl.dedup_log(training_log(spark, folder)).drop("epoch").write.parquet(out)
    return spark.read.parquet(out)


def eval_loss_by_epoch(spark: SparkSession, folder: str) -> DataFrame:
    return tl.evaluations(tl.dedup_log(training_log(spark, folder)))


def best_eval_epoch(spark: SparkSession, folder: str) -> DataFrame:
    return tl.best_evaluation(tl.dedup_log(training_log(spark, folder)))


_CLEAN_LOG = """e AS (SELECT DISTINCT * FROM training_log),
k AS (SELECT *, CASE WHEN eval_loss IS NOT NULL THEN 'eval' WHEN loss IS NOT NULL THEN 'train'
                     ELSE 'summary' END AS kind FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, step, kind ORDER BY logged_at DESC, entry_id DESC) AS rn,
             count(*) OVER (PARTITION BY run_id, step, kind) - 1 AS replaced FROM k),
clean AS (SELECT * FROM r WHERE rn = 1),
evals AS (SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY step, entry_id) AS INTEGER)
                   AS evaluation, step, epoch, eval_loss FROM clean WHERE eval_loss IS NOT NULL)"""

TRAINING_LOG_DEDUP_SQL = "WITH " + _CLEAN_LOG + """
SELECT run_id, step, kind, entry_id, logged_at, loss, eval_loss, learning_rate, grad_norm,
  CAST(replaced AS BIGINT) AS replaced FROM clean
"""

EVAL_LOSS_BY_EPOCH_SQL = "WITH " + _CLEAN_LOG + """
SELECT * FROM evals
"""

BEST_EVAL_EPOCH_SQL = "WITH " + _CLEAN_LOG + """,
b AS (SELECT run_id, count(*) AS evaluations, arg_min(evaluation, (eval_loss, step)) AS best_evaluation,
             arg_min(step, (eval_loss, step)) AS best_step, arg_min(epoch, (eval_loss, step)) AS best_epoch,
             min(eval_loss) AS best_eval_loss, arg_max(eval_loss, step) AS last_eval_loss
      FROM evals GROUP BY run_id),
res AS (SELECT run_id, sum(replaced) > 0 AS resumed FROM clean GROUP BY run_id)
SELECT run_id, CAST(evaluations AS BIGINT) AS evaluations, best_evaluation, best_step, best_epoch,
  best_eval_loss, last_eval_loss, resumed
FROM b JOIN res USING (run_id)
"""
