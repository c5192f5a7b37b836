"""End-to-end modelling jobs: train, save, reload, score, evaluate, compare.

Results are written under the session's output root: model tables,
predictions, metrics (JSON), ROC points and confusion counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiclass.functions.lexicon import ENGLISH_STOP_WORDS
from lexiclass.operators import evaluation as ev
from lexiclass.operators import features as fe
from lexiclass.operators import models as mo
from lexiclass.operators import saved_models as sm
from lexiclass.operators.grouped_models import naive_bayes_predictions
from lexiclass.plans import datasets, modeling
from lexiclass.plans import sql_fragments as sqlf
from lexiclass.plans.comparisons import fold_rows
from lexiclass.plans.inputs import labelled_parts, materialize, one_row_each
from lexiclass.session import fresh_folder
from lexiclass.sources import metrics_json, model_store
from lexiclass.sources.tables import read_table

PREDICTED_COLUMNS = {"Diagnosis": "predicted_diagnosis", "Prevention": "predicted_prevention",
                     "Treatment": "predicted_treatment"}


def per_class_results(corpus: DataFrame, preds: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Train and test rows, confusion row and AUC per true class."""
    counts = one_row_each(corpus).groupBy("label").agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"))
    tagged = preds.withColumn("model", F.lit("m"))
    conf = (ev.confusion_matrix(tagged, classes).groupBy("label")
            .pivot("prediction", list(classes)).agg(F.first("count")))
    for cls in classes:
        conf = conf.withColumnRenamed(cls, PREDICTED_COLUMNS.get(cls, f"predicted_{cls.lower()}"))
    auc = ev.class_auc(tagged, classes).select(F.col("class").alias("label"), "auc")
    return counts.join(conf, "label", "left").join(auc, "label", "left")


def _train_and_evaluate(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    corpus = modeling.model_corpus(spark, folder)
    model = modeling.train(corpus, kind)
    out = fresh_folder(spark, f"train_and_evaluate_{kind}", folder)
    modeling.save_model(model, f"{out}/model")
    preds = modeling.predictions(model, corpus)
    preds.select("doc_id", "label", "prediction", "probability").write.parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    tagged = preds.withColumn("model", F.lit(kind))
    metrics = ev.averaged_metrics(tagged, model.classes).join(ev.macro_auc(tagged, model.classes), "model")
    metrics_json.write_metrics(metrics, f"{out}/metrics.json")
    result = per_class_results(corpus, preds, model.classes)
    cols = ["label", "train_rows", "test_rows"] + [PREDICTED_COLUMNS[c] for c in model.classes
                                                   if c in PREDICTED_COLUMNS] + ["auc"]
    return result.select(*cols)


def train_and_evaluate_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    return _train_and_evaluate(spark, folder, "naive_bayes")


def train_and_evaluate_logreg(spark: SparkSession, folder: str) -> DataFrame:
    return _train_and_evaluate(spark, folder, "logreg")


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Train naive Bayes, write it as tables and return the reloaded model."""
    model = modeling.train(modeling.model_corpus(spark, folder), "naive_bayes")
    out = fresh_folder(spark, "model_save_load", folder)
    modeling.save_model(model, out)
    saved = model_store.coefficients(*model_store.read_model(spark, out))
    return saved.select("label", "term_id", "term", "idf", "coefficient")


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    return sm.top_terms(read_table(spark, folder, "model_terms"), read_table(spark, folder, "model_weights"))


def score_with_saved_model(spark: SparkSession, folder: str,
                           stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Score every labelled document with each saved model and write the result."""
    labelled = materialize(labelled_parts(spark, folder))
    terms = read_table(spark, folder, "model_terms")
    tf = fe.term_frequencies(labelled, stop_words, known=terms)
    scored = sm.score_documents(one_row_each(labelled).select("doc_id"), tf, terms, read_table(spark, folder, "model_weights"))
    out = fresh_folder(spark, "score_with_saved_model", folder)
    scored.write.parquet(out)
    return spark.read.parquet(out)


def _logistic_predictions(tf: DataFrame, rows: DataFrame, classes: Sequence[str], values: Sequence[float],
                          folds: int) -> DataFrame:
    """Predictions of every fold by logistic regressions with each ``C``.

    Features are fitted and vectors built once per fold; the models of a fold are
    then fitted side by side on the same rows.
    """
    spark = tf.sparkSession
    predicted = None
    for fold in range(folds):
        part = rows.where(F.col("fold") == fold)
        train = part.where(F.col("split") == "train").select("doc_id", "label", "copies")
        vocabulary = materialize(fe.fit_idf(fe.fit_vocabulary(tf, train.select("doc_id", "copies")), train.count()))
        weights = materialize(fe.tfidf(tf, vocabulary))
        vectors = materialize(mo.logistic_rows(weights, train, vocabulary.count(), classes))
        held = part.where(F.col("split") == "test").select("fold", "doc_id", "label")

        def run(c: float, vectors=vectors, vocabulary=vocabulary, weights=weights, held=held) -> DataFrame:
            # Scores for choosing C settle long before the last digits of the coefficients.
            coefficients = mo.fit_logistic(vectors, vocabulary, classes, c, max_iter=200, tol=1e-6)
            return mo.predict(mo.class_scores(weights, coefficients, classes, held), classes).withColumn("value", F.lit(float(c)))

        with ThreadPool(len(values)) as pool:
            for found in pool.map(inheritable_thread_target(spark)(run), values):
                found = found.select("fold", "value", "label", "prediction")
                predicted = found if predicted is None else predicted.unionByName(found)
    return predicted


def cross_validate(corpus: DataFrame, alphas: Sequence[float], cs: Sequence[float], folds: int = 5,
                   stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Mean and spread of held-out macro-F1 for every ``alpha`` of naive Bayes and ``C`` of logistic regression.

    Training documents are dealt to ``folds`` stratified folds by a seeded hash rank
    within each class; vocabulary and IDF are refitted on the other folds. ``best``
    marks the highest mean of each model, ties to the smaller value.
    """
    train = corpus.where(F.col("split") == "train")
    classes = modeling.classes_of(train)
    tf = materialize(fe.term_frequencies(train, stop_words))
    rows = materialize(fold_rows(one_row_each(train), folds, "fold"))
    bayes = naive_bayes_predictions(tf, rows, classes, "fold", alphas)
    columns = ["fold", "value", "label", "prediction"]
    preds = bayes.withColumnRenamed("alpha", "value").select(F.lit("naive_bayes").alias("model"), F.lit("alpha").alias("param"), *columns)
    if cs:
        logistic = _logistic_predictions(tf, rows, classes, cs, folds)
        preds = preds.unionByName(logistic.select(F.lit("logreg").alias("model"), F.lit("C").alias("param"), *columns))
    runs = preds.withColumn("run", F.struct("model", "param", "value", "fold"))
    scores = ev.averaged_metrics(materialize(runs), classes, "run").select("run.*", "macro_f1")
    summary = scores.groupBy("model", "param", "value").agg(
        F.avg("macro_f1").alias("mean_macro_f1"), F.stddev_samp("macro_f1").alias("std_macro_f1"),
        F.count(F.lit(1)).cast("int").alias("folds"))
    order = Window.partitionBy("model").orderBy(F.col("mean_macro_f1").desc(), "value")
    return summary.withColumn("best", F.row_number().over(order) == 1)


def grid_search_cv(spark: SparkSession, folder: str, alphas: Sequence[float] = (0.01, 0.05, 0.1, 0.5, 1.0),
                   cs: Sequence[float] = (0.1, 1.0, 10.0)) -> DataFrame:
    """Choose the smoothing of naive Bayes and the ``C`` of logistic regression by 5-fold cross-validation."""
    return cross_validate(modeling.model_corpus(spark, folder), alphas, cs)


def run_experiment(spark: SparkSession, folder: str, order: str = "split_first") -> DataFrame:
    """Prepare data, train both models, evaluate them, write metrics, ROC and
    confusion tables, and return them beside the reported scores."""
    prepared = datasets.prepared(spark, folder, order)
    out = fresh_folder(spark, "run_experiment", folder)
    fitted = modeling.fit_features(prepared)
    classes = modeling.classes_of(fitted.train_rows)
    test = prepared.where(F.col("split") == "test").select("doc_id", "draw", "label")
    frames = []
    for kind in ("naive_bayes", "logreg"):
        if kind == "naive_bayes":
            coef = mo.train_naive_bayes(fitted.weights, fitted.train_rows, fitted.vocabulary, classes)
        else:
            coef = mo.fit_logistic(mo.vector_rows(fitted.vectors, fitted.vocabulary.count(), classes), fitted.vocabulary, classes,
                                   modeling.LOGREG_C)
        model_store.write_model(kind, fitted.vocabulary, coef, classes, f"{out}/{kind}")
        coef = model_store.coefficients(*model_store.read_model(spark, f"{out}/{kind}"))
        scored = mo.predict(mo.class_scores(fitted.weights, coef, classes, test, ("doc_id",)), classes)
        scored.withColumn("model", F.lit(kind)).write.parquet(f"{out}/{kind}/predictions")
        frames.append(spark.read.parquet(f"{out}/{kind}/predictions"))
    preds = frames[0].unionByName(frames[1])
    metrics = ev.averaged_metrics(preds, classes).join(ev.macro_auc(preds, classes), "model")
    metrics_json.write_metrics(metrics, f"{out}/metrics.json")
    ev.roc_curve(preds, classes).write.parquet(f"{out}/roc")
    ev.confusion_matrix(preds, classes).write.parquet(f"{out}/confusion")
    summary = ev.evaluate_model(preds, classes)
    return ev.compare_models(summary, read_table(spark, folder, "reported_scores"))


_NAIVE_BAYES = f"""{sqlf.labelled_ctes()},
{sqlf.hash_split_ctes()},
{sqlf.tokens_ctes('corpus')},
{sqlf.naive_bayes_ctes()}"""

TRAIN_AND_EVALUATE_NAIVE_BAYES_SQL = f"""
WITH {_NAIVE_BAYES},
cls_pos AS (SELECT label AS cls, row_number() OVER (ORDER BY label) AS i FROM classes),
sg AS (SELECT c.cls, s.probability[c.i] AS score, sum(CASE WHEN s.label = c.cls THEN 1 ELSE 0 END) AS pos,
              sum(CASE WHEN s.label <> c.cls THEN 1 ELSE 0 END) AS neg
       FROM nb_scored s CROSS JOIN cls_pos c GROUP BY ALL),
st AS (SELECT cls, sum(pos) AS positives, sum(neg) AS negatives FROM sg GROUP BY cls),
cum AS (SELECT *, sum(neg) OVER (PARTITION BY cls ORDER BY score DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM sg),
auc AS (SELECT cls AS label, CASE WHEN positives > 0 AND negatives > 0 THEN
          sum(pos * (negatives - cum_neg + neg / 2.0)) / (positives * negatives) END AS auc
        FROM cum JOIN st USING (cls) GROUP BY cls, positives, negatives),
rows_per AS (SELECT label, CAST(sum(CASE WHEN split = 'train' THEN 1 ELSE 0 END) AS BIGINT) AS train_rows,
                    CAST(sum(CASE WHEN split = 'test' THEN 1 ELSE 0 END) AS BIGINT) AS test_rows
             FROM corpus GROUP BY label),
conf AS (SELECT label,
           CAST(sum(CASE WHEN prediction = 'Diagnosis' THEN 1 ELSE 0 END) AS BIGINT) AS predicted_diagnosis,
           CAST(sum(CASE WHEN prediction = 'Prevention' THEN 1 ELSE 0 END) AS BIGINT) AS predicted_prevention,
           CAST(sum(CASE WHEN prediction = 'Treatment' THEN 1 ELSE 0 END) AS BIGINT) AS predicted_treatment
         FROM nb_scored GROUP BY label)
SELECT label, train_rows, test_rows, coalesce(predicted_diagnosis, 0) AS predicted_diagnosis,
  coalesce(predicted_prevention, 0) AS predicted_prevention, coalesce(predicted_treatment, 0) AS predicted_treatment,
  auc
FROM rows_per LEFT JOIN conf USING (label) LEFT JOIN auc USING (label)
"""

MODEL_SAVE_LOAD_SQL = f"""
WITH {_NAIVE_BAYES}
SELECT m.label, m.term_id, m.term, v.idf, m.coefficient FROM model m LEFT JOIN vocab v USING (term_id)
"""

TOP_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT model_id, term_id, term FROM model_terms),
j AS (SELECT w.model_id, w.class_name, t.term, w.weight FROM model_weights w JOIN t USING (model_id, term_id)
      WHERE w.term_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY model_id, class_name ORDER BY weight DESC, term) AS rank FROM j)
SELECT model_id, class_name, CAST(rank AS INTEGER) AS rank, term, weight AS coefficient FROM r WHERE rank <= 15
"""

SCORE_WITH_SAVED_MODEL_SQL = f"""
WITH {sqlf.labelled_ctes()},
{sqlf.tokens_ctes('labelled')},
vocab AS (SELECT DISTINCT model_id, term_id, term, idf FROM model_terms),
raw AS (SELECT v.model_id, tf.doc_id, v.term_id, (1 + ln(tf.tf)) * v.idf AS w FROM tf JOIN vocab v USING (term)),
wt AS (SELECT model_id, doc_id, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY model_id, doc_id)) AS weight FROM raw),
mwa AS (SELECT model_id, class_id, term_id, sum(weight) AS weight FROM model_weights GROUP BY ALL),
cls AS (SELECT model_id, class_id, min(class_name) AS class_name FROM model_weights GROUP BY ALL),
icp AS (SELECT model_id, class_id, weight AS b FROM mwa WHERE term_id IS NULL),
dot AS (SELECT wt.model_id, wt.doc_id, mw.class_id, sum(wt.weight * mw.weight) AS d
        FROM wt JOIN mwa mw ON mw.model_id = wt.model_id AND mw.term_id = wt.term_id GROUP BY ALL),
sc AS (SELECT c.model_id, l.doc_id, c.class_id, c.class_name, coalesce(i.b, 0) + coalesce(d.d, 0) AS score
       FROM labelled l CROSS JOIN cls c LEFT JOIN icp i ON i.model_id = c.model_id AND i.class_id = c.class_id
       LEFT JOIN dot d ON d.model_id = c.model_id AND d.doc_id = l.doc_id AND d.class_id = c.class_id),
sh AS (SELECT *, exp(score - max(score) OVER (PARTITION BY model_id, doc_id)) AS e,
              row_number() OVER (PARTITION BY model_id, doc_id ORDER BY score DESC, class_id) AS pos FROM sc),
so AS (SELECT *, e / sum(e) OVER (PARTITION BY model_id, doc_id) AS p FROM sh)
SELECT model_id, doc_id, max(CASE WHEN pos = 1 THEN class_name END) AS prediction,
  list(p ORDER BY class_id) AS probability
FROM so GROUP BY model_id, doc_id
"""
