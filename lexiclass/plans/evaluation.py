"""Evaluation jobs over a table of predictions made by several models.

Predictions are deduplicated by ``pred_id`` and rows without a label or
probability are dropped; the classes are the medical task's, in class-id
order, which is also the order of the probability arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.lexicon import MEDICAL_CLASSES
from lexiclass.operators import evaluation as ev
from lexiclass.operators import labeling
from lexiclass.plans import sql_fragments as sqlf
from lexiclass.plans.inputs import documents, labelled_documents
from lexiclass.session import fresh_folder, job_folder
from lexiclass.sources import metrics_json
from lexiclass.sources.tables import read_table

CLASS_IDS = {c: i for i, c in enumerate(MEDICAL_CLASSES)}


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return ev.clean_predictions(read_table(spark, folder, "model_predictions"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix(predictions(spark, folder), MEDICAL_CLASSES)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.classification_report(predictions(spark, folder), MEDICAL_CLASSES)


def averaged_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.averaged_metrics(predictions(spark, folder), MEDICAL_CLASSES)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_curve(predictions(spark, folder), MEDICAL_CLASSES)


def class_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.class_auc(predictions(spark, folder), MEDICAL_CLASSES)


def macro_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.macro_auc(predictions(spark, folder), MEDICAL_CLASSES)


def micro_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.micro_auc(predictions(spark, folder), MEDICAL_CLASSES)


def approx_class_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.approx_class_auc(predictions(spark, folder), MEDICAL_CLASSES)


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    return ev.evaluate_model(predictions(spark, folder), MEDICAL_CLASSES)


def keyword_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each scored model predicts the keyword label of a document."""
    preds = read_table(spark, folder, "model_predictions").dropDuplicates(["pred_id"])
    return ev.keyword_label_agreement(preds, labelled_documents(spark, folder))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    summary = ev.evaluate_model(predictions(spark, folder), MEDICAL_CLASSES)
    return ev.compare_models(summary, read_table(spark, folder, "reported_scores"))


def label_map_fixed(spark: SparkSession, folder: str) -> DataFrame:
    preds = read_table(spark, folder, "model_predictions").dropDuplicates(["pred_id"])
    return preds.select("pred_id", ev.label_map(F.col("label"), CLASS_IDS).alias("label_id"),
                        ev.label_map(F.col("prediction"), CLASS_IDS).alias("prediction_id"))


def label_binarize(spark: SparkSession, folder: str) -> DataFrame:
    preds = read_table(spark, folder, "model_predictions").dropDuplicates(["pred_id"])
    return ev.label_binarize(preds.where(F.col("label").isNotNull()), MEDICAL_CLASSES)


def label_decode(spark: SparkSession, folder: str) -> DataFrame:
    preds = read_table(spark, folder, "model_predictions").dropDuplicates(["pred_id"])
    pid, name = ev.decode_argmax(F.col("probability"), MEDICAL_CLASSES)
    return preds.select("pred_id", pid.alias("predicted_id"), name.alias("predicted_class"))


def score_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    preds = read_table(spark, folder, "model_predictions").dropDuplicates(["pred_id"])
    return ev.score_drift(preds.where(F.col("probability").isNotNull()))


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    """Each prediction once, those without a label included."""
    return read_table(spark, folder, "model_predictions").dropDuplicates(["pred_id"])


def review_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Where to stop reading a ranked list so that 95% of the true cases are found."""
    return ev.review_thresholds(predictions(spark, folder), MEDICAL_CLASSES)


def build_review_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Write the queues of abstracts that experts check for the two rare classes."""
    queues = ev.review_queues(_scored(spark, folder), review_thresholds(spark, folder), documents(spark, folder),
                              MEDICAL_CLASSES, ("Diagnosis", "Prevention"))
    out = fresh_folder(spark, "review_queues", folder)
    queues.write.partitionBy("model", "class").parquet(out)
    return spark.read.schema(queues.schema).parquet(out).select(*queues.columns)


def paired_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Whether two models differ in accuracy on the documents that both predicted."""
    return ev.paired_comparison(_scored(spark, folder).where(F.col("label").isNotNull()))


def errors_on_mixed_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether abstracts with keywords of several classes are misclassified more often."""
    scores = labeling.keyword_scores(documents(spark, folder))
    return ev.errors_by_classes_hit(_scored(spark, folder).where(F.col("label").isNotNull()), scores,
                                    [labeling.score_column(c) for c in MEDICAL_CLASSES])


def correct_fallback_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the label table for retraining, with fallback labels replaced where all models agree."""
    corrected = ev.corrected_labels(labelled_documents(spark, folder), read_table(spark, folder, "model_predictions"))
    out = fresh_folder(spark, "corrected_labels", folder)
    corrected.write.parquet(out)
    return spark.read.parquet(out)


def publish_metrics_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scores of all models to the corpus's metrics file and read them back."""
    preds = predictions(spark, folder)
    scores = ev.averaged_metrics(preds, MEDICAL_CLASSES).join(ev.macro_auc(preds, MEDICAL_CLASSES), "model")
    path = f"{job_folder(spark, 'metrics', folder)}/metrics.json"
    metrics_json.write_metrics(scores, path)
    return metrics_json.read_metrics(spark, path)


_CLEAN = """clean AS (
  SELECT DISTINCT * FROM model_predictions WHERE label IS NOT NULL AND probability IS NOT NULL),
cls(class, i) AS (VALUES ('Diagnosis', 1), ('Prevention', 2), ('Treatment', 3))"""

_GROUPS = _CLEAN + """,
s AS (SELECT model, class, probability[i] AS score, CASE WHEN label = class THEN 1 ELSE 0 END AS p
      FROM clean CROSS JOIN cls),
g AS (SELECT model, class, score, sum(p) AS pos, sum(1 - p) AS neg FROM s GROUP BY ALL),
t AS (SELECT model, class, sum(pos) AS positives, sum(neg) AS negatives FROM g GROUP BY ALL)"""

_REPORT = _CLEAN + """,
per AS (
  SELECT model, class,
    sum(CASE WHEN label = class AND prediction = class THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN prediction = class THEN 1 ELSE 0 END) AS pp,
    sum(CASE WHEN label = class THEN 1 ELSE 0 END) AS support
  FROM clean CROSS JOIN cls GROUP BY model, class),
rep AS (
  SELECT model, class, support,
    CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM per),
report AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM rep),
acc AS (SELECT model, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM clean GROUP BY model),
averaged AS (
  SELECT model, accuracy, avg(precision) AS macro_precision, avg(recall) AS macro_recall,
    avg(f1) AS macro_f1,
    CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END AS weighted_precision,
    CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END AS weighted_recall,
    CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END AS weighted_f1
  FROM report JOIN acc USING (model) GROUP BY model, accuracy)"""

_AUC = _GROUPS + """,
c AS (SELECT *, sum(neg) OVER (PARTITION BY model, class ORDER BY score DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM g),
auc AS (
  SELECT model, class, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
    CASE WHEN positives > 0 AND negatives > 0 THEN
      sum(pos * (negatives - cum_neg + neg / 2.0)) / (positives * negatives) END AS auc
  FROM c JOIN t USING (model, class) GROUP BY model, class, positives, negatives)"""

CONFUSION_MATRIX_SQL = "WITH " + _CLEAN + """,
pairs AS (SELECT a.class AS label, b.class AS prediction FROM cls a CROSS JOIN cls b),
models AS (SELECT DISTINCT model FROM clean),
counts AS (SELECT model, label, prediction, count(*) AS n FROM clean GROUP BY ALL)
SELECT m.model, p.label, p.prediction, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM models m CROSS JOIN pairs p LEFT JOIN counts c
  ON c.model = m.model AND c.label = p.label AND c.prediction = p.prediction
"""

CLASSIFICATION_REPORT_SQL = "WITH " + _REPORT + """
SELECT model, class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM report
"""

AVERAGED_METRICS_SQL = "WITH " + _REPORT + """
SELECT * FROM averaged
"""

ROC_CURVE_SQL = "WITH " + _GROUPS + """,
c AS (
  SELECT *,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    lead(pos) OVER o AS next_pos, lead(neg) OVER o AS next_neg, row_number() OVER o AS rn
  FROM g
  WINDOW w AS (PARTITION BY model, class ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         o AS (PARTITION BY model, class ORDER BY score DESC)),
k AS (SELECT * FROM c WHERE rn = 1 OR next_pos IS NULL OR NOT (next_pos = pos AND next_neg = neg)),
pts AS (
  SELECT model, class, row_number() OVER (PARTITION BY model, class ORDER BY score DESC) AS point,
    score AS threshold, fp, tp FROM k
  UNION ALL
  SELECT model, class, 0, NULL, 0, 0 FROM t)
SELECT model, class, CAST(point AS INTEGER) AS point, threshold,
  CASE WHEN negatives > 0 THEN fp / negatives END AS fpr,
  CASE WHEN positives > 0 THEN tp / positives END AS tpr
FROM pts JOIN t USING (model, class)
"""

CLASS_AUC_SQL = "WITH " + _AUC + """
SELECT * FROM auc
"""

MACRO_AUC_SQL = "WITH " + _AUC + """
SELECT model, CASE WHEN count(auc) = count(*) THEN avg(auc) END AS macro_auc FROM auc GROUP BY model
"""

MICRO_AUC_SQL = "WITH " + _GROUPS + """,
pg AS (SELECT model, score, sum(pos) AS pos, sum(neg) AS neg FROM g GROUP BY ALL),
pt AS (SELECT model, sum(pos) AS positives, sum(neg) AS negatives FROM pg GROUP BY ALL),
pc AS (SELECT *, sum(neg) OVER (PARTITION BY model ORDER BY score DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM pg)
SELECT model, CASE WHEN positives > 0 AND negatives > 0 THEN
    sum(pos * (negatives - cum_neg + neg / 2.0)) / (positives * negatives) END AS micro_auc
FROM pc JOIN pt USING (model) GROUP BY model, positives, negatives
"""

_SUMMARY = _REPORT + """,
""" + _AUC.split(_CLEAN + ",\n", 1)[1] + """,
macro AS (SELECT model, CASE WHEN count(auc) = count(*) THEN avg(auc) END AS macro_auc FROM auc GROUP BY model),
summary AS (
  SELECT model, round_even(accuracy * 100, 2) AS accuracy, round_even(macro_f1, 4) AS macro_f1,
    round_even(macro_precision, 4) AS precision, round_even(macro_recall, 4) AS recall,
    round_even(macro_auc, 4) AS roc_auc
  FROM averaged LEFT JOIN macro USING (model))"""

EVALUATE_MODEL_SQL = "WITH " + _SUMMARY + """
SELECT * FROM summary
"""

COMPARE_MODELS_SQL = "WITH " + _SUMMARY + """
SELECT model, 'computed' AS source, accuracy, macro_f1, precision, recall, roc_auc FROM summary
UNION ALL
SELECT model_name, source, accuracy, macro_f1, macro_precision, macro_recall, roc_auc FROM reported_scores
"""

LABEL_MAP_FIXED_SQL = """
WITH p AS (SELECT DISTINCT pred_id, label, prediction FROM model_predictions),
m(k, v) AS (VALUES ('Diagnosis', 0), ('Prevention', 1), ('Treatment', 2))
SELECT pred_id, CAST(a.v AS INTEGER) AS label_id, CAST(b.v AS INTEGER) AS prediction_id
FROM p LEFT JOIN m a ON a.k = p.label LEFT JOIN m b ON b.k = p.prediction
"""

LABEL_BINARIZE_SQL = """
WITH p AS (SELECT DISTINCT pred_id, label FROM model_predictions WHERE label IS NOT NULL),
cls(class) AS (VALUES ('Diagnosis'), ('Prevention'), ('Treatment'))
SELECT pred_id, class, CAST(CASE WHEN label = class THEN 1 ELSE 0 END AS INTEGER) AS is_label
FROM p CROSS JOIN cls
"""

LABEL_DECODE_SQL = """
WITH p AS (SELECT DISTINCT pred_id, probability FROM model_predictions),
d AS (SELECT pred_id, CAST(list_position(probability, list_max(probability)) - 1 AS INTEGER) AS predicted_id
      FROM p)
SELECT pred_id, predicted_id,
  CASE predicted_id WHEN 0 THEN 'Diagnosis' WHEN 1 THEN 'Prevention' WHEN 2 THEN 'Treatment' END
    AS predicted_class
FROM d
"""

SCORE_DRIFT_BY_DAY_SQL = """
WITH p AS (SELECT DISTINCT * FROM model_predictions WHERE probability IS NOT NULL),
g AS (SELECT model, CAST(scored_at AS DATE) AS day, prediction, count(*) AS rows,
             avg(list_max(probability)) AS mean_top_probability FROM p GROUP BY ALL)
SELECT model, day, prediction, CAST(rows AS BIGINT) AS rows,
  rows / sum(rows) OVER (PARTITION BY model, day) AS share, mean_top_probability
FROM g
"""


KEYWORD_LABEL_AGREEMENT_SQL = "WITH " + sqlf.labelled_ctes() + """,
p AS (SELECT DISTINCT pred_id, model, doc_id, prediction FROM model_predictions)
SELECT p.model, l.label AS weak_label, count(*) AS n_predictions,
  CAST(sum(CASE WHEN p.prediction = l.label THEN 1 ELSE 0 END) AS BIGINT) AS n_agree,
  sum(CASE WHEN p.prediction = l.label THEN 1 ELSE 0 END) / count(*) AS agreement
FROM p JOIN labelled l USING (doc_id)
GROUP BY ALL"""
