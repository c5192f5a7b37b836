"""Fine-tuning logs: deduplication after restarts, validation curves, best checkpoint.

A resumed run logs some steps again with later times. The clean log keeps,
per run, step and entry kind, the entry written last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.operators.ranking import bucketed_rank

# Steps per bucket when numbering a run's evaluations, as a power of two.
STEP_BUCKET_BITS = 16


def entry_kind() -> Column:
    return (F.when(F.col("eval_loss").isNotNull(), F.lit("eval"))
            .when(F.col("loss").isNotNull(), F.lit("train")).otherwise(F.lit("summary")))


def dedup_log(log: DataFrame) -> DataFrame:
    """One entry per (run_id, step, kind): the latest ``logged_at``, ties to
    the larger ``entry_id``; ``replaced`` counts the superseded ones."""
    entries = log.dropDuplicates(["entry_id"]).withColumn("kind", entry_kind())
    key = Window.partitionBy("run_id", "step", "kind")
    latest = key.orderBy(F.col("logged_at").desc(), F.col("entry_id").desc())
    ranked = (entries.withColumn("_r", F.row_number().over(latest))
              .withColumn("replaced", (F.count(F.lit(1)).over(key) - 1).cast("bigint")))
    return ranked.where(F.col("_r") == 1).drop("_r").select(
        "run_id", "step", "kind", "entry_id", "logged_at", "loss", "eval_loss", "learning_rate",
        "grad_norm", "replaced", "epoch")


def evaluations(clean: DataFrame) -> DataFrame:
    """Counted evaluation entries numbered 1, 2, ... by step within each run."""
    evals = clean.where(F.col("eval_loss").isNotNull())
    bucket = F.shiftright(F.col("step"), STEP_BUCKET_BITS)
    ranked = bucketed_rank(evals, ["run_id"], bucket, [F.col("step"), F.col("entry_id")],
                           "evaluation", small_groups=False)
    return ranked.select("run_id", F.col("evaluation").cast("int"), "step", "epoch", "eval_loss")


def best_evaluation(clean: DataFrame) -> DataFrame:
    """Per run: evaluation count, the lowest validation loss (earliest step on
    ties), the last validation loss and whether the run was resumed."""
    evals = evaluations(clean)
    best = F.min(F.struct("eval_loss", "step", "evaluation", "epoch"))
    last = F.max(F.struct("step", "eval_loss"))
    per_run = evals.groupBy("run_id").agg(F.count(F.lit(1)).alias("evaluations"), best.alias("b"),
                                          last.alias("l"))
    resumed = clean.groupBy("run_id").agg((F.sum("replaced") > 0).alias("resumed"))
    return per_run.join(resumed, "run_id").select(
        "run_id", F.col("evaluations").cast("bigint"), F.col("b.evaluation").alias("best_evaluation"),
        F.col("b.step").alias("best_step"), F.col("b.epoch").alias("best_epoch"),
        F.col("b.eval_loss").alias("best_eval_loss"), F.col("l.eval_loss").alias("last_eval_loss"), "resumed")


def run_status(log: DataFrame) -> DataFrame:
    """Per run: last step, last write, distinct entries, best validation loss
    and step (as in ``best_evaluation``) and whether a summary entry exists."""
    entries = log.dropDuplicates(["entry_id"])
    summary = (F.col("loss").isNull() & F.col("eval_loss").isNull()
               & F.col("learning_rate").isNull() & F.col("grad_norm").isNull())
    status = entries.groupBy("run_id").agg(
        F.max("step").alias("last_step"), F.max("logged_at").alias("last_logged_at"),
        F.count(F.lit(1)).cast("bigint").alias("entries"), F.max(summary).alias("finished"))
    best = best_evaluation(dedup_log(entries)).select("run_id", "best_eval_loss", "best_step")
    return status.join(best, "run_id", "left").select(
        "run_id", "last_step", "last_logged_at", "entries", "best_eval_loss", "best_step", "finished")
