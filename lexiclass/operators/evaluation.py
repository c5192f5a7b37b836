"""Held-out evaluation of predictions, grouped by model.

Input is a predictions table with a model column, the true ``label``, the
given ``prediction`` and a ``probability`` array in class order. Counting
metrics are conditional sums in one aggregation per model. Curve metrics work
on (model, class, score) groups; their running sums use bucketed windows
(``lexiclass.operators.ranking``) so a large class is never one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.operators.ranking import global_positions, in_value_buckets, next_in_order, running_totals


def clean_predictions(preds: DataFrame, key: str = "pred_id") -> DataFrame:
    """Each prediction once; rows without a label or probability dropped."""
    deduped = preds.dropDuplicates([key]) if key in preds.columns else preds
    return deduped.where(F.col("label").isNotNull() & F.col("probability").isNotNull())


def _unpivot(df: DataFrame, keep: Sequence[str], structs: list[Column]) -> DataFrame:
    return df.select(*keep, F.inline(F.array(*structs)))


def confusion_matrix(preds: DataFrame, classes: Sequence[str], model_col: str = "model") -> DataFrame:
    """``model, label, prediction, count`` for every class pair, zeros included."""
    aggs = [F.sum(F.when((F.col("label") == t) & (F.col("prediction") == p), 1).otherwise(0)).alias(f"c{i}_{j}")
            for i, t in enumerate(classes) for j, p in enumerate(classes)]
    counts = preds.groupBy(model_col).agg(*aggs)
    structs = [F.struct(F.lit(t).alias("label"), F.lit(p).alias("prediction"),
                        F.col(f"c{i}_{j}").cast("bigint").alias("count"))
               for i, t in enumerate(classes) for j, p in enumerate(classes)]
    return _unpivot(counts, [model_col], structs)


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(preds: DataFrame, classes: Sequence[str], model_col: str = "model") -> DataFrame:
    """``model, class, precision, recall, f1, support``; 0 where undefined."""
    aggs = []
    for i, c in enumerate(classes):
        aggs += [F.sum(F.when((F.col("label") == c) & (F.col("prediction") == c), 1).otherwise(0)).alias(f"tp{i}"),
                 F.sum(F.when(F.col("prediction") == c, 1).otherwise(0)).alias(f"pp{i}"),
                 F.sum(F.when(F.col("label") == c, 1).otherwise(0)).alias(f"sup{i}")]
    counts = preds.groupBy(model_col).agg(*aggs)
    structs = [F.struct(F.lit(c).alias("class"), F.col(f"tp{i}").alias("tp"),
                        F.col(f"pp{i}").alias("pp"), F.col(f"sup{i}").alias("support"))
               for i, c in enumerate(classes)]
    per_class = _unpivot(counts, [model_col], structs)
    precision = _ratio(F.col("tp"), F.col("pp"))
    recall = _ratio(F.col("tp"), F.col("support"))
    out = per_class.withColumn("precision", precision).withColumn("recall", recall)
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).select(model_col, "class", "precision", "recall", "f1",
                                           F.col("support").cast("bigint"))


def averaged_metrics(preds: DataFrame, classes: Sequence[str], model_col: str = "model") -> DataFrame:
    """Accuracy plus macro and support-weighted precision, recall and F1."""
    report = classification_report(preds, classes, model_col)
    acc = preds.groupBy(model_col).agg(
        _ratio(F.sum(F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)), F.count(F.lit(1)))
        .alias("accuracy"))
    sup = F.sum("support")

    def weighted(c: str) -> Column:
        return _ratio(F.sum(F.col(c) * F.col("support")), sup)

    avg = report.groupBy(model_col).agg(
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"), weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"), weighted("f1").alias("weighted_f1"))
    return acc.join(avg, model_col).select(
        model_col, "accuracy", "macro_precision", "macro_recall", "macro_f1",
        "weighted_precision", "weighted_recall", "weighted_f1")


def score_groups(preds: DataFrame, classes: Sequence[str], model_col: str = "model",
                 pooled: bool = False) -> DataFrame:
    """Positives and negatives per (model, class, score).

    Each prediction yields one (class, score, is_positive) triple per class;
    the aggregation is partial on the map side, so only distinct scores are
    shuffled. With ``pooled`` the class is dropped (micro averaging).
    """
    names = F.array(*[F.lit(c) for c in classes])
    pairs = F.arrays_zip(names.alias("cls"), F.slice(F.col("probability"), 1, len(classes)).alias("score"))
    exploded = preds.select(model_col, "label", F.explode(pairs).alias("p"))
    keys = [model_col] if pooled else [model_col, F.col("p.cls").alias("class")]
    return (exploded.groupBy(*keys, F.col("p.score").alias("score"))
            .agg(F.sum(F.when(F.col("label") == F.col("p.cls"), 1).otherwise(0)).cast("bigint").alias("pos"),
                 F.sum(F.when(F.col("label") != F.col("p.cls"), 1).otherwise(0)).cast("bigint").alias("neg")))


def _falling(groups: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add running totals of ``values`` from the highest score down."""
    return running_totals(groups, keys, F.col("bucket"), [F.col("score").desc()], values, small_groups=False)


def roc_curve(preds: DataFrame, classes: Sequence[str], model_col: str = "model") -> DataFrame:
    """One-vs-rest ROC points: ``model, class, point, threshold, fpr, tpr``.

    One point per distinct score in descending order; an interior point is
    dropped when its (negatives, positives) increment equals the next one's,
    which means both second differences vanish there. The origin is point
    0 with a null threshold.
    """
    keys = [model_col, "class"]
    groups = in_value_buckets(score_groups(preds, classes, model_col), keys, "score")
    cum = _falling(groups, keys, ["pos", "neg"])
    nxt = next_in_order(cum, keys, F.col("bucket"), [F.col("score").desc()], ["pos", "neg"], small_groups=False)
    totals = groups.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    first = (F.col("cum_pos") == F.col("pos")) & (F.col("cum_neg") == F.col("neg"))
    last = F.col("next_pos").isNull()
    same_as_next = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
    kept = nxt.where(first | last | ~same_as_next).withColumn("keep", F.lit(1))
    points = _falling(kept, keys, ["keep"]).select(
        *keys, F.col("cum_keep").cast("int").alias("point"), F.col("score").alias("threshold"), "cum_neg", "cum_pos")
    origin = totals.select(*keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0).cast("bigint").alias("cum_neg"), F.lit(0).cast("bigint").alias("cum_pos"))
    return points.unionByName(origin).join(totals, keys).select(
        *keys, "point", "threshold",
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"))


def _auc_from_groups(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mann-Whitney area from score groups: ties count one half."""
    groups = in_value_buckets(groups, keys, "score")
    # Negatives scoring strictly below this score: N - cum_neg (cum_neg counts >= score).
    totals = groups.groupBy(*keys).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    joined = _falling(groups, keys, ["neg"]).join(totals, list(keys))
    credit = F.col("pos").cast("double") * ((F.col("negatives") - F.col("cum_neg")).cast("double")
                                            + F.col("neg").cast("double") / 2)
    area = joined.groupBy(*keys, "positives", "negatives").agg(F.sum(credit).alias("_credit"))
    defined = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(defined, F.col("_credit") / (F.col("positives").cast("double") * F.col("negatives")))
    return area.select(*keys, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                       auc.alias("auc"))


def class_auc(preds: DataFrame, classes: Sequence[str], model_col: str = "model") -> DataFrame:
    """``model, class, positives, negatives, auc`` (null without both kinds)."""
    return _auc_from_groups(score_groups(preds, classes, model_col), [model_col, "class"])


def macro_auc(preds: DataFrame, classes: Sequence[str], model_col: str = "model") -> DataFrame:
    """Plain mean of the class AUCs; null if any class AUC is null."""
    per = class_auc(preds, classes, model_col)
    return per.groupBy(model_col).agg(
        F.when(F.count("auc") == F.count(F.lit(1)), F.avg("auc")).alias("macro_auc"))


def micro_auc(preds: DataFrame, classes: Sequence[str], model_col: str = "model") -> DataFrame:
    """AUC over all (row, class) pairs pooled per model."""
    pooled = score_groups(preds, classes, model_col, pooled=True)
    return _auc_from_groups(pooled, [model_col]).select(model_col, F.col("auc").alias("micro_auc"))


def approx_class_auc(preds: DataFrame, classes: Sequence[str], model_col: str = "model",
                     bins: int = 256) -> DataFrame:
    """Class AUC from histograms whose bins hold equal shares of the scores.

    The edges are approximate quantiles of each model's and class's scores, and
    a score equal to an edge has a bin of its own. Pairs within a bin count as
    ties, so the error is at most about ``1 / bins``, however closely the
    scores are packed. The histogram has at most ``2 * bins + 3`` rows per
    model and class.
    """
    names = F.array(*[F.lit(c) for c in classes])
    pairs = F.arrays_zip(names.alias("cls"), F.slice(F.col("probability"), 1, len(classes)).alias("score"))
    scores = (preds.select(model_col, "label", F.explode(pairs).alias("p"))
              .select(model_col, "label", F.col("p.cls").alias("class"), F.col("p.score").alias("score")))
    shares = [k / bins for k in range(bins + 1)]
    edges = scores.groupBy(model_col, "class").agg(
        F.array_distinct(F.percentile_approx("score", shares, 20 * bins)).alias("edges"))
    score = F.col("score")
    place = (F.size(F.filter("edges", lambda e: e < score)) + F.size(F.filter("edges", lambda e: e <= score)))
    binned = scores.join(edges, [model_col, "class"]).withColumn("score", place / F.lit(2.0 * bins + 2))
    hit = F.col("label") == F.col("class")
    hist = (binned.groupBy(model_col, "class", "score")
            .agg(F.sum(F.when(hit, 1).otherwise(0)).cast("bigint").alias("pos"),
                 F.sum(F.when(hit, 0).otherwise(1)).cast("bigint").alias("neg")))
    return _auc_from_groups(hist, [model_col, "class"]).select(model_col, "class", "auc")


def review_thresholds(preds: DataFrame, classes: Sequence[str], percent: int = 95, model_col: str = "model") -> DataFrame:
    """The highest score per model and class above which ``percent`` of the true cases lie.

    Whoever reads only the rows at or above ``threshold`` finds ``found`` of the
    ``positives`` among ``reviewed`` rows and saves ``saved_share`` of the reading.
    Rows with equal scores fall on the same side, and counts are compared as whole
    numbers. A class without positives has no threshold.
    """
    keys = [model_col, "class"]
    groups = in_value_buckets(score_groups(preds, classes, model_col), keys, "score")
    totals = groups.groupBy(*keys).agg(F.sum("pos").alias("positives"), F.sum(F.col("pos") + F.col("neg")).alias("rows"))
    enough = (F.col("positives") > 0) & (100 * F.col("cum_pos") >= percent * F.col("positives"))
    cuts = (_falling(groups, keys, ["pos", "neg"]).join(totals, keys).where(enough)
            .groupBy(*keys).agg(F.max(F.struct("score", (F.col("cum_pos") + F.col("cum_neg")).alias("reviewed"),
                                               F.col("cum_pos").alias("found"))).alias("cut")))
    return totals.join(cuts, keys, "left").select(
        *keys, "positives", F.col("cut.score").alias("threshold"), "cut.reviewed", "cut.found",
        (F.col("cut.found") / F.col("cut.reviewed")).alias("precision"),
        ((F.col("rows") - F.col("cut.reviewed")) / F.col("rows")).alias("saved_share"))


def review_queues(preds: DataFrame, thresholds: DataFrame, documents: DataFrame, classes: Sequence[str],
                  queued: Sequence[str], model_col: str = "model") -> DataFrame:
    """Predictions at or above the threshold of their model and class, most likely first.

    ``position`` counts from 1 without gaps within each model and class of
    ``queued``, ties by ``pred_id``. Positions come from one distributed sort, so a
    long queue is spread over many tasks, and texts join only afterwards. A
    prediction without probabilities is never queued; one without label is.
    """
    keys = [model_col, "class"]
    wanted = F.array(*[F.struct(F.lit(c).alias("class"), F.try_element_at("probability", F.lit(i + 1)).alias("score"))
                       for i, c in enumerate(classes) if c in queued])
    rows = (preds.select(model_col, "pred_id", "doc_id", F.inline(wanted))
            .join(thresholds.select(*keys, "threshold"), keys).where(F.col("score") >= F.col("threshold")))
    placed = global_positions(rows, [*[F.col(k) for k in keys], F.col("score").desc(), F.col("pred_id")])
    before = placed.groupBy(*keys).agg((F.min("position") - 1).alias("before"))
    return (placed.join(before, keys).withColumn("position", F.col("position") - F.col("before"))
            .join(documents.select("doc_id", "text"), "doc_id", "left")
            .select(*keys, "position", "pred_id", "doc_id", "score", "text"))


def paired_comparison(preds: DataFrame, model_col: str = "model") -> DataFrame:
    """McNemar's test for every pair of models that predicted common documents.

    Of several predictions of a document by one model the latest counts, ties by
    larger ``pred_id``. Each document is reduced to which models were right about it;
    equal outcomes are counted before the pairs of models are formed, so their number
    depends on the models and not on the documents.
    """
    latest = preds.groupBy(model_col, "doc_id").agg(
        F.max_by(F.col("prediction") == F.col("label"), F.struct("scored_at", "pred_id")).alias("right"))
    outcomes = (latest.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(F.col(model_col).alias("model"), "right"))).alias("o"))
                .groupBy("o").agg(F.count(F.lit(1)).alias("n")))
    pairs = (outcomes.select("n", "o", F.posexplode("o").alias("i", "a"))
             .select("n", "a", F.explode(F.expr("slice(o, i + 2, size(o))")).alias("b")))

    def count(a: bool, b: bool) -> Column:
        return F.sum(F.when((F.col("a.right") == a) & (F.col("b.right") == b), F.col("n")).otherwise(0))

    counts = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.sum("n").alias("documents"), count(True, True).alias("both_right"), count(True, False).alias("only_a_right"),
        count(False, True).alias("only_b_right"), count(False, False).alias("both_wrong"))
    apart = F.col("only_a_right") - F.col("only_b_right")
    statistic = F.try_divide((apart * apart).cast("double"), (F.col("only_a_right") + F.col("only_b_right")).cast("double"))
    return counts.withColumn("statistic", statistic).withColumn("differs", F.coalesce(statistic > 3.841, F.lit(False)))


def errors_by_classes_hit(preds: DataFrame, scores: DataFrame, score_cols: Sequence[str], model_col: str = "model") -> DataFrame:
    """Error rate per model and number of classes whose keywords occur in the document."""
    hit = sum((F.when(F.col(c) > 0, 1).otherwise(0) for c in score_cols), F.lit(0))
    joined = preds.join(scores.select("doc_id", hit.cast("int").alias("classes_hit")), "doc_id")
    return (joined.groupBy(model_col, "classes_hit")
            .agg(F.count(F.lit(1)).alias("predictions"), F.count_if(F.col("prediction") != F.col("label")).alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("predictions")))


def corrected_labels(weak: DataFrame, preds: DataFrame, model_col: str = "model") -> DataFrame:
    """Replace fallback labels where at least two models predict and all predictions agree.

    ``weak``: ``doc_id, label, reason``. Labels with a clear winner stay, and so do
    those of documents that a model predicted twice with different classes.
    """
    voted = preds.groupBy("doc_id").agg(F.count_distinct(model_col).alias("models"), F.min("prediction").alias("low"),
                                        F.max("prediction").alias("high"))
    agreed = F.col("reason").isin("tie", "no_match") & (F.col("models") >= 2) & (F.col("low") == F.col("high"))
    return weak.join(voted, "doc_id", "left").select(
        "doc_id", F.col("label").alias("old_label"), "reason", F.coalesce("models", F.lit(0)).cast("bigint").alias("models"),
        F.when(agreed, F.col("low")).otherwise(F.col("label")).alias("label"))


def evaluate_model(preds: DataFrame, classes: Sequence[str], model_col: str = "model") -> DataFrame:
    """Summary row per model: accuracy in percent (2 places, half to even),
    macro F1, precision, recall and AUC (4 places)."""
    avg = averaged_metrics(preds, classes, model_col)
    auc = macro_auc(preds, classes, model_col)
    return avg.join(auc, model_col, "left").select(
        model_col, F.bround(F.col("accuracy") * 100, 2).alias("accuracy"),
        F.bround("macro_f1", 4).alias("macro_f1"), F.bround("macro_precision", 4).alias("precision"),
        F.bround("macro_recall", 4).alias("recall"), F.bround("macro_auc", 4).alias("roc_auc"))


def compare_models(summary: DataFrame, reported: DataFrame, model_col: str = "model") -> DataFrame:
    """Computed summaries beside externally reported scores."""
    computed = summary.select(F.col(model_col).alias("model"), F.lit("computed").alias("source"),
                              "accuracy", "macro_f1", "precision", "recall", "roc_auc")
    external = reported.select(F.col("model_name").alias("model"), "source", "accuracy", "macro_f1",
                               F.col("macro_precision").alias("precision"),
                               F.col("macro_recall").alias("recall"), "roc_auc")
    return computed.unionByName(external)


def label_binarize(preds: DataFrame, classes: Sequence[str], key: str = "pred_id") -> DataFrame:
    """One row per (prediction, class) with a 0/1 indicator of the true label."""
    names = F.array(*[F.lit(c) for c in classes])
    return preds.select(key, "label", F.explode(names).alias("class")).select(
        key, "class", (F.col("label") == F.col("class")).cast("int").alias("is_label"))


def label_map(col: Column, mapping: dict[str, int]) -> Column:
    """Exact lookup in a fixed map; unmapped or null values give null."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), col).cast("int")


def decode_argmax(probability: Column, classes: Sequence[str]) -> tuple[Column, Column]:
    """(0-based id of the largest probability, its class name); null for null input."""
    from lexiclass.functions.arrays import argmax_first

    pid = F.when(probability.isNotNull(), argmax_first(probability))
    names = F.array(*[F.lit(c) for c in classes])
    return pid, F.when(pid.isNotNull(), F.element_at(names, pid + 1))


def score_drift(preds: DataFrame, model_col: str = "model", time_col: str = "scored_at") -> DataFrame:
    """Per model, day and predicted class: rows, share of the day and mean
    top probability."""
    day = F.to_date(F.col(time_col))
    per = preds.groupBy(model_col, day.alias("day"), "prediction").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.array_max("probability")).alias("mean_top_probability"))
    daily = per.groupBy(model_col, "day").agg(F.sum("rows").alias("_day_rows"))
    return per.join(daily, [model_col, "day"]).select(
        model_col, "day", "prediction", F.col("rows").cast("bigint"),
        (F.col("rows") / F.col("_day_rows")).alias("share"), "mean_top_probability")


def keyword_label_agreement(preds: DataFrame, weak: DataFrame, model_col: str = "model") -> DataFrame:
    """``model, weak_label, n_predictions, n_agree, agreement`` per model and
    keyword label.

    ``preds``: ``model, doc_id, prediction``; ``weak``: ``doc_id, label`` (the
    keyword label). The share of a model's predictions that equal the keyword
    label shows how much of the model is the lexicon read back; a missing
    prediction counts as disagreeing. Predictions of documents without a
    keyword label are left out.
    """
    joined = preds.select(model_col, "doc_id", "prediction").join(
        weak.select("doc_id", F.col("label").alias("weak_label")), "doc_id")
    agree = F.coalesce(F.col("prediction") == F.col("weak_label"), F.lit(False)).cast("bigint")
    counts = joined.groupBy(model_col, "weak_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_predictions"), F.sum(agree).alias("n_agree"))
    return counts.withColumn("agreement", F.col("n_agree") / F.col("n_predictions"))
