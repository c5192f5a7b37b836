"""Reproducible quotas, balancing, sampling and stratified splits.

Choices are driven by seeded MD5 hashes of row keys, never by row order or
``rand()``, so the same seed and input give the same rows on any number of
partitions. Ranks within a class use ``bucketed_rank`` so a large class is
ranked by many tasks. Only per-class counts (one row per class) are brought
to the driver, to compute allocations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.functions.hashing import hash60, hash_bucket, seeded_md5
from lexiclass.operators.ranking import bucketed_rank


def _map_lookup(mapping: dict, key: Column) -> Column:
    if not mapping:
        return F.lit(None)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key)


def class_quotas(labelled: DataFrame, target: int, label_col: str = "label",
                 id_col: str = "doc_id") -> DataFrame:
    """Divide ``target`` among the observed classes.

    Classes are ordered by their lowest id; each gets ``target div K`` and
    the first ``target mod K`` get one more. Output: ``label, first_doc_id,
    class_size, quota, with_replacement``.
    """
    stats = labelled.groupBy(F.col(label_col).alias("label")).agg(
        F.min(id_col).alias("first_doc_id"), F.count(F.lit(1)).alias("class_size"))
    seen = Window.orderBy("first_doc_id", "label")
    k = F.count(F.lit(1)).over(Window.partitionBy())
    order = F.row_number().over(seen)
    quota = (F.floor(F.lit(target) / k) + F.when(order <= F.pmod(F.lit(target), k), 1).otherwise(0)).cast("bigint")
    return (stats.withColumn("quota", quota)
            .withColumn("with_replacement", F.col("quota") > F.col("class_size"))
            .select("label", "first_doc_id", F.col("class_size").cast("bigint"), "quota", "with_replacement"))


def rank_in_class(df: DataFrame, seed: int, salt: str, key_cols: Sequence[str],
                  label_col: str = "label", rank_col: str = "rank") -> DataFrame:
    """1-based rank of each row within its class by ``md5(seed:salt:keys)``."""
    h = seeded_md5(seed, salt, *key_cols)
    keyed = df.withColumn("_h", h)
    ranked = bucketed_rank(keyed, [label_col], hash_bucket(F.col("_h")),
                           [F.col("_h"), *[F.col(c) for c in key_cols]], rank_col)
    return ranked.drop("_h")


def balance_classes(labelled: DataFrame, quotas: DataFrame, seed: int = 42,
                    label_col: str = "label", id_col: str = "doc_id") -> DataFrame:
    """Draw each class's quota: without replacement when the class is large
    enough, else as independent uniform draws from the whole class.

    Draw ``j`` of a small class picks rank ``1 + hash60(md5(seed:draw:label:j))
    mod class_size``; the draws themselves come from ``spark.range``, so their
    number never passes through one task. ``draw`` numbers the copies of a
    document from 0. Other columns of ``labelled`` are kept.
    """
    spark = labelled.sparkSession
    plan = {r["label"]: (int(r["class_size"]), int(r["quota"]), bool(r["with_replacement"]))
            for r in quotas.collect()}
    ranked = rank_in_class(labelled, seed, "balance", [id_col], label_col, "_rank")
    sizes = _map_lookup({c: v[0] for c, v in plan.items()}, F.col(label_col))
    need = _map_lookup({c: v[1] for c, v in plan.items()}, F.col(label_col))
    replace = _map_lookup({c: v[2] for c, v in plan.items()}, F.col(label_col))
    whole = (ranked.where(~replace & (F.col("_rank") <= need))
             .drop("_rank").withColumn("draw", F.lit(0).cast("bigint")))
    small = [(c, v[0], v[1]) for c, v in sorted(plan.items()) if v[2]]
    if not small:
        return whole
    total = sum(q for _, _, q in small)
    offsets, start = [], 0
    for cls, size, q in small:
        offsets.append((cls, size, start, q))
        start += q
    idx = F.col("id")
    cls_expr = None
    off_expr = None
    size_expr = None
    for cls, size, off, q in offsets:
        cond = idx < F.lit(off + q)
        cls_expr = (F.when(cond, F.lit(cls)) if cls_expr is None else cls_expr.when(cond, F.lit(cls)))
        off_expr = (F.when(cond, F.lit(off)) if off_expr is None else off_expr.when(cond, F.lit(off)))
        size_expr = (F.when(cond, F.lit(size)) if size_expr is None else size_expr.when(cond, F.lit(size)))
    draws = (spark.range(total)
             .select(cls_expr.alias(label_col), (idx - off_expr).alias("_j"), size_expr.alias("_size")))
    draws = draws.withColumn(
        "_rank", (F.pmod(hash60(seeded_md5(seed, "draw", F.col(label_col), F.col("_j"))), F.col("_size"))
                  + 1).cast("bigint")).drop("_size")
    picked = ranked.where(replace).join(draws, [label_col, "_rank"])
    copies = Window.partitionBy(id_col).orderBy("_j")
    drawn = (picked.withColumn("draw", (F.row_number().over(copies) - 1).cast("bigint"))
             .drop("_rank", "_j"))
    return whole.unionByName(drawn)


def cap_classes(labelled: DataFrame, quotas: DataFrame, seed: int = 42,
                label_col: str = "label", id_col: str = "doc_id") -> DataFrame:
    """Keep at most each class's quota, without replacement."""
    ranked = rank_in_class(labelled, seed, "balance", [id_col], label_col, "_rank")
    q = F.broadcast(quotas.select(F.col("label").alias(label_col), "quota"))
    return ranked.join(q, label_col).where(F.col("_rank") <= F.col("quota")).drop("_rank", "quota")


def shuffle_rows(rows: DataFrame, seed: int = 42, key_cols: Sequence[str] = ("doc_id", "draw"),
                 position_col: str = "position") -> DataFrame:
    """Seeded permutation: ``position`` 0..n-1 ordered by ``md5(seed:shuffle:keys)``."""
    h = seeded_md5(seed, "shuffle", *key_cols)
    keyed = rows.withColumn("_h", h)
    ranked = bucketed_rank(keyed, [], hash_bucket(F.col("_h")),
                           [F.col("_h"), *[F.col(c) for c in key_cols]], "_rank")
    return ranked.withColumn(position_col, F.col("_rank") - 1).drop("_rank", "_h")


def first_shuffled(rows: DataFrame, n: int, seed: int = 42,
                   key_cols: Sequence[str] = ("doc_id", "draw"), position_col: str = "position") -> DataFrame:
    """The rows at positions 0..n-1 of ``shuffle_rows``, by a top-n instead of
    numbering every row."""
    h = seeded_md5(seed, "shuffle", *key_cols)
    order = [F.col("_h"), *[F.col(c) for c in key_cols]]
    top = rows.withColumn("_h", h).orderBy(*order).limit(n)
    return (top.withColumn(position_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
            .drop("_h"))


def sample_per_class(labelled: DataFrame, n: int = 500, seed: int = 42,
                     label_col: str = "label", id_col: str = "doc_id") -> DataFrame:
    """At most ``n`` rows per class without replacement (a small top-n per class)."""
    h = seeded_md5(seed, "sample", id_col)
    w = Window.partitionBy(label_col).orderBy(F.col("_h"), F.col(id_col))
    return (labelled.withColumn("_h", h).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= n).drop("_h", "_r"))


def largest_remainder(counts: dict[str, int], total: int) -> dict[str, int]:
    """Share ``total`` among classes in proportion to ``counts``.

    Each class gets the floor of its exact share; the remaining units go to
    the largest remainders, ties broken by class name ascending.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: total * k // n for c, k in counts.items()}
    rem = {c: total * k % n for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def test_allocation(rows: DataFrame, fraction: float, label_col: str = "label") -> dict[str, int]:
    """Test rows per class: ``ceil(fraction * n)`` shared by largest remainder.

    A class with a single row cannot be split and is an error.
    """
    counts = {r[0]: int(r[1]) for r in rows.groupBy(label_col).count().collect()}
    tiny = sorted(c for c, k in counts.items() if k < 2)
    if tiny:
        raise ValueError(f"classes with a single row cannot be split: {tiny}")
    total = math.ceil(fraction * sum(counts.values()))
    return largest_remainder(counts, total)


def stratified_split(rows: DataFrame, fraction: float = 0.2, seed: int = 42, salt: str = "split",
                     key_cols: Sequence[str] = ("doc_id", "draw"), label_col: str = "label",
                     split_col: str = "split", test_name: str = "test",
                     train_name: str = "train") -> DataFrame:
    """Add ``split``: the lowest-hash rows of each class go to the held-out
    part, as many as the allocation gives that class."""
    alloc = test_allocation(rows, fraction, label_col)
    ranked = rank_in_class(rows, seed, salt, list(key_cols), label_col, "_rank")
    held = F.col("_rank") <= _map_lookup(alloc, F.col(label_col))
    return ranked.withColumn(split_col, F.when(held, F.lit(test_name)).otherwise(F.lit(train_name))).drop("_rank")


def three_way_split(rows: DataFrame, test_fraction: float = 0.2, validation_fraction: float = 0.1,
                    seed: int = 42, key_cols: Sequence[str] = ("doc_id", "draw"),
                    label_col: str = "label") -> DataFrame:
    """Train, validation and test: a stratified test split, then a second,
    independently salted stratified split of the rest."""
    first = stratified_split(rows, test_fraction, seed, "split", key_cols, label_col)
    test = first.where(F.col("split") == "test")
    rest = first.where(F.col("split") == "train").drop("split")
    second = stratified_split(rest, validation_fraction, seed, "validation", key_cols, label_col,
                              test_name="validation")
    return test.unionByName(second)
