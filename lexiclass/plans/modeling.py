"""Feature and model jobs: TF-IDF, naive Bayes, logistic regression, scoring.

Model jobs train on labelled, cleaned documents without balancing. Their split
is fixed by a hash: within each label, documents ordered by
``md5('42:split:' || doc_id)`` go to test first, ``ceil(0.2 n)`` in all,
shared among labels by largest remainder. Feature jobs on the prepared corpus
(balanced, with a manifest) use its train rows, copies included.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.functions.lexicon import ENGLISH_STOP_WORDS
from lexiclass.operators import features as fe
from lexiclass.operators import models as mo
from lexiclass.operators import sampling
from lexiclass.operators.saved_models import top_terms
from lexiclass.plans import sql_fragments as sqlf
from lexiclass.plans.datasets import SEED, TEST_FRACTION, prepare_dataset
from lexiclass.plans.inputs import labelled_line_parts, labelled_parts, materialize, one_row_each
from lexiclass.session import fresh_folder
from lexiclass.sources import model_store
from lexiclass.sources.sentence_files import read_sentence_files

NB_ALPHA = 0.05
LOGREG_C = 10.0


@dataclass
class FittedFeatures:
    """Vocabulary with IDF, and TF-IDF rows of every document."""

    vocabulary: DataFrame   # term_id, term, df, total_count, idf
    vectors: DataFrame      # doc_id, label, copies (null outside the train rows), term_ids, weights
    train_rows: DataFrame   # doc_id, label, copies
    n_train: int

    @property
    def weights(self) -> DataFrame:
        """``doc_id, label, copies, term_id, weight``: one row for each known term of a document."""
        pairs = F.arrays_zip(F.col("term_ids").alias("term_id"), F.col("weights").alias("weight"))
        return self.vectors.select("doc_id", "label", "copies", F.inline(pairs))


def fit_features(rows: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
                 min_df: int = fe.MIN_DF, max_features: int = fe.MAX_FEATURES) -> FittedFeatures:
    """Fit vocabulary and IDF on the train rows of ``rows`` and weight every
    document. ``rows``: ``doc_id, label, text, split``, either with copies or with
    one row for each ``part`` of a document.

    Texts are tokenised once per document, not once per copy. Most terms never
    enter the vocabulary, so train documents are counted for it first and then all
    documents for its terms only, instead of storing every term of every document.
    """
    train_rows = (one_row_each(rows).where(F.col("split") == "train")
                  .groupBy("doc_id", "label").agg(F.count(F.lit(1)).alias("copies")))
    n_train = int(train_rows.agg(F.sum("copies")).first()[0] or 0)
    if "part" in rows.columns:
        docs = rows.select("doc_id", "part", "parts", "text", "label", F.when(F.col("split") == "train", F.lit(1).cast("bigint")).alias("copies"))
    else:
        texts = rows.select("doc_id", "label", "text").dropDuplicates(["doc_id"])
        docs = materialize(fe.text_parts(texts.join(train_rows.drop("label"), "doc_id", "left")))
    totals = fe.term_totals(docs.where(F.col("copies").isNotNull()), stop_words)
    vocab = materialize(fe.fit_idf(fe.chosen_terms(totals, min_df, max_features), n_train))
    vectors = materialize(fe.document_vectors(docs, vocab, stop_words, ("doc_id", "label", "copies")))
    return FittedFeatures(vocab, vectors, train_rows, n_train)


def model_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents with the hash split: ``doc_id, part, parts, label, text, split``."""
    return split_corpus(labelled_parts(spark, folder))


def split_corpus(labelled: DataFrame) -> DataFrame:
    """Add the hash split to labelled documents in parts: ``doc_id, part, parts, label, text, split``."""
    labelled = materialize(labelled.select("doc_id", "part", "parts", "label", "text"))
    # Rank ids alone; the texts are fetched afterwards, part by part.
    split = sampling.stratified_split(one_row_each(labelled).select("doc_id", "label"), TEST_FRACTION, SEED, "split", key_cols=("doc_id",))
    places = labelled.select("doc_id", "part").join(split.select("doc_id", "split"), "doc_id")
    return materialize(labelled.join(places.hint("shuffle_hash"), ["doc_id", "part"]))


def classes_of(train_rows: DataFrame) -> list[str]:
    return sorted(r[0] for r in train_rows.select("label").distinct().collect())


def document_tokens(docs: DataFrame) -> DataFrame:
    """``doc_id, tokens`` of documents whose ``tokens`` are in parts."""
    whole = docs.where(F.col("parts") == 1).select("doc_id", "tokens")
    joined = (docs.where(F.col("parts") > 1).groupBy("doc_id")
              .agg(F.array_sort(F.collect_list(F.struct("part", "tokens"))).alias("found"))
              .select("doc_id", F.flatten("found.tokens").alias("tokens")))
    return whole.unionByName(joined)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return document_tokens(fe.tokenize(materialize(labelled_parts(spark, folder))))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return document_tokens(fe.remove_stop_words(fe.tokenize(materialize(labelled_parts(spark, folder)))))


def ngrams(spark: SparkSession, folder: str) -> DataFrame:
    return fe.term_frequencies(materialize(labelled_parts(spark, folder)))


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    fitted = fit_features(prepare_dataset(spark, folder))
    return fitted.vocabulary.select("term_id", "term", "df", "total_count")


def fit_idf(spark: SparkSession, folder: str) -> DataFrame:
    return fit_features(prepare_dataset(spark, folder)).vocabulary.select("term_id", "term", "idf")


def tfidf_transform(spark: SparkSession, folder: str) -> DataFrame:
    rows = prepare_dataset(spark, folder)
    fitted = fit_features(rows)
    return rows.select("doc_id", "draw").join(fitted.weights, "doc_id").select(
        "doc_id", "draw", "term_id", "weight")


@dataclass
class TrainedModel:
    name: str
    classes: list[str]
    coefficients: DataFrame   # label, term_id, term, coefficient
    features: FittedFeatures


def train(corpus: DataFrame, kind: str = "naive_bayes", alpha: float = NB_ALPHA, c: float = LOGREG_C,
          stop_words: Sequence[str] = ENGLISH_STOP_WORDS, min_df: int = fe.MIN_DF,
          max_features: int = fe.MAX_FEATURES, features: FittedFeatures | None = None) -> TrainedModel:
    """Fit one classifier on the train rows of ``corpus``, on given features or on newly fitted ones."""
    fitted = features or fit_features(corpus, stop_words, min_df, max_features)
    classes = classes_of(fitted.train_rows)
    if kind == "naive_bayes":
        coef = mo.train_naive_bayes(fitted.weights, fitted.train_rows, fitted.vocabulary, classes, alpha)
    elif kind == "logreg":
        coef = mo.fit_logistic(mo.vector_rows(fitted.vectors, fitted.vocabulary.count(), classes), fitted.vocabulary, classes, c)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return TrainedModel(kind, classes, materialize(coef), fitted)


def predictions(model: TrainedModel, corpus: DataFrame, split: str = "test") -> DataFrame:
    """``doc_id, label, prediction, probability, scores`` for one split."""
    docs = corpus.where(F.col("split") == split).select("doc_id", "label").dropDuplicates(["doc_id"])
    scored = mo.class_scores(model.features.weights, model.coefficients, model.classes, docs)
    return mo.predict(scored, model.classes)


def _trained(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Train a model, save it and return the coefficients as saved."""
    out = fresh_folder(spark, f"train_{kind}", folder)
    save_model(train(model_corpus(spark, folder), kind), out)
    return model_store.coefficients(*model_store.read_model(spark, out)).select("label", "term_id", "term", "coefficient")


def train_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    return _trained(spark, folder, "naive_bayes")


def train_logreg(spark: SparkSession, folder: str) -> DataFrame:
    return _trained(spark, folder, "logreg")


def predict_class(spark: SparkSession, folder: str) -> DataFrame:
    corpus = model_corpus(spark, folder)
    return predictions(train(corpus, "naive_bayes"), corpus).select("doc_id", "label", "prediction")


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    corpus = model_corpus(spark, folder)
    return predictions(train(corpus, "naive_bayes"), corpus).select("doc_id", "label", "prediction", "probability")


def save_model(model: TrainedModel, path: str) -> None:
    """Write the vocabulary with IDF and the coefficients as tables."""
    model_store.write_model(model.name, model.features.vocabulary, model.coefficients, model.classes, path)


def explain_models(spark: SparkSession, folder: str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS, k: int = 15) -> DataFrame:
    """The strongest terms per class of both models, trained on the sentence files in ``folder``.

    Reads ``train.csv``, ``dev.csv`` and ``test.csv``, trains both models on the same
    features, saves them and ranks the terms of the saved models. Returns ``model,
    label, rank, term, coefficient``; the intercepts are left out.
    """
    corpus = split_corpus(labelled_line_parts(read_sentence_files(spark, folder)))
    features = fit_features(corpus, stop_words)
    out = fresh_folder(spark, "explain_models", folder)
    kinds = ("naive_bayes", "logreg")
    for kind in kinds:
        save_model(train(corpus, kind, features=features), f"{out}/{kind}")
    top = top_terms(*model_store.read_model(spark, *[f"{out}/{kind}" for kind in kinds]), k)
    return top.select(F.col("model_id").alias("model"), F.col("class_name").alias("label"), "rank", "term", "coefficient")


TOKENIZE_SQL = f"""
WITH {sqlf.labelled_ctes()}
SELECT doc_id, {sqlf.tokens_expr('text')} AS tokens FROM labelled
"""

REMOVE_STOP_WORDS_SQL = f"""
WITH {sqlf.labelled_ctes()},
{sqlf.tokens_ctes('labelled')}
SELECT doc_id, tk AS tokens FROM toks
"""

NGRAMS_SQL = f"""
WITH {sqlf.labelled_ctes()},
{sqlf.tokens_ctes('labelled')}
SELECT doc_id, term, CAST(tf AS BIGINT) AS tf FROM tf
"""

_NAIVE_BAYES = f"""{sqlf.labelled_ctes()},
{sqlf.hash_split_ctes()},
{sqlf.tokens_ctes('corpus')},
{sqlf.naive_bayes_ctes()}"""

TRAIN_NAIVE_BAYES_SQL = f"""
WITH {_NAIVE_BAYES}
SELECT label, term_id, term, coefficient FROM model
"""

PREDICT_CLASS_SQL = f"""
WITH {_NAIVE_BAYES}
SELECT doc_id, label, prediction FROM nb_scored
"""

PREDICT_PROBA_SQL = f"""
WITH {_NAIVE_BAYES}
SELECT doc_id, label, prediction, probability FROM nb_scored
"""
