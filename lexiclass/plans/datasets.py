"""Jobs that prepare the modelling corpus: quotas, balancing, splits, manifests.

The medical task's settings are the defaults: a balanced corpus of 20,000
rows, seed 42 and a 20% test set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.operators import manifests as mops
from lexiclass.operators import sampling
from lexiclass.plans import sql_fragments as sqlf
from lexiclass.plans.inputs import labelled_documents, materialize, sentence_rows
from lexiclass.session import fresh_folder, job_folder
from lexiclass.sources import manifest as msrc
from lexiclass.sources.tables import read_table

TARGET = 20_000
SEED = 42
TEST_FRACTION = 0.2
PREPARED_COLUMNS = ["doc_id", "draw", "label", "text", "split"]


def balanced_rows(labelled: DataFrame, target: int = TARGET, seed: int = SEED) -> DataFrame:
    quotas = sampling.class_quotas(labelled, target)
    return sampling.balance_classes(labelled, quotas, seed)


def prepare_rows(labelled: DataFrame, manifest_path: str, target: int = TARGET, seed: int = SEED,
                 test_fraction: float = TEST_FRACTION, order: str = "balance_first",
                 run_id: str | None = None) -> DataFrame:
    """Balanced, split rows ``doc_id, draw, label, text, split``.

    ``order="balance_first"`` balances the whole corpus and then splits it,
    so copies of a small-class document can land in both splits.
    ``order="split_first"`` splits documents first and balances only the
    training part, to ``(1 - test_fraction) * target`` rows; test rows stay
    unbalanced and no document is in both splits.

    An existing manifest at ``manifest_path`` with the same settings decides
    the rows and their split: they are read from it and joined to the documents
    as they are now, so a document that changed its label keeps its place.
    Other settings, or a manifest with documents that the corpus lacks, raise
    ``ManifestMismatch``. Without one, the rows are drawn and the manifest is
    written.
    """
    if order not in ("balance_first", "split_first"):
        raise ValueError(f"unknown order {order!r}")
    existing = msrc.read_manifest(labelled.sparkSession, manifest_path)
    if existing is not None:
        if not msrc.settings_match(existing, seed, target, test_fraction):
            raise msrc.ManifestMismatch(f"manifest at {manifest_path} was written with other settings")
        if not existing.join(labelled.select("doc_id"), "doc_id", "left_anti").isEmpty():
            raise msrc.ManifestMismatch(f"manifest at {manifest_path} does not fit this corpus")
        return materialize(mops.apply_manifest(labelled, existing).select(*PREPARED_COLUMNS))
    if order == "balance_first":
        rows = sampling.stratified_split(materialize(balanced_rows(labelled, target, seed)), test_fraction, seed)
    else:
        docs = labelled.withColumn("draw", F.lit(0).cast("bigint"))
        docs = materialize(sampling.stratified_split(docs, test_fraction, seed, key_cols=("doc_id",)))
        train = docs.where(F.col("split") == "train").drop("split", "draw")
        train_target = round((1 - test_fraction) * target)
        balanced_train = balanced_rows(train, train_target, seed).withColumn("split", F.lit("train"))
        rows = docs.where(F.col("split") == "test").unionByName(balanced_train.select(docs.columns))
    rows = materialize(rows.select(*PREPARED_COLUMNS))
    run = run_id or f"seed{seed}-n{target}-f{test_fraction}"
    msrc.write_manifest(msrc.manifest_rows(rows, seed, target, test_fraction, run), manifest_path)
    return rows


def prepared(spark: SparkSession, folder: str, order: str = "balance_first") -> DataFrame:
    """Prepared rows of a corpus folder, with the manifest kept beside the job."""
    job = "prepare_dataset" if order == "balance_first" else "prepare_dataset_leak_free"
    manifest_path = f"{job_folder(spark, job, folder)}/manifest"
    rows = prepare_rows(materialize(labelled_documents(spark, folder)), manifest_path, order=order)
    out = fresh_folder(spark, job, folder)
    rows.write.parquet(out)
    return spark.read.parquet(out)


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder, "balance_first")


def prepare_dataset_leak_free(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder, "split_first")


def class_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.class_quotas(labelled_documents(spark, folder), TARGET)


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    return balanced_rows(materialize(labelled_documents(spark, folder))).select("doc_id", "draw", "label", "text")


def cap_classes(spark: SparkSession, folder: str) -> DataFrame:
    labelled = materialize(labelled_documents(spark, folder))
    quotas = sampling.class_quotas(labelled, TARGET)
    return sampling.cap_classes(labelled, quotas, SEED).select("doc_id", "label", "text")


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = balanced_rows(materialize(labelled_documents(spark, folder)))
    return sampling.shuffle_rows(rows, SEED).select("position", "doc_id", "draw", "label", "text")


def preview_rows(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    rows = balanced_rows(materialize(labelled_documents(spark, folder)))
    return sampling.first_shuffled(rows, n, SEED).select("position", "doc_id", "label", "text")


def sample_per_class(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    return sampling.sample_per_class(labelled_documents(spark, folder), n, SEED).select(
        "doc_id", "label", "text")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = materialize(balanced_rows(materialize(labelled_documents(spark, folder))))
    return sampling.stratified_split(rows, TEST_FRACTION, SEED).select("doc_id", "draw", "label", "split")


def three_way_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = materialize(balanced_rows(materialize(labelled_documents(spark, folder))))
    return sampling.three_way_split(rows, TEST_FRACTION, 0.1, SEED).select("doc_id", "draw", "label", "split")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    labelled = materialize(labelled_documents(spark, folder))
    before = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("labelled"))
    after = (balanced_rows(labelled).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("stage", F.lit("balanced")))
    return before.unionByName(after).select("stage", "label", F.col("rows").cast("bigint"))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    lines = sentence_rows(spark, folder)
    first = lines.agg(F.count(F.lit(1)).alias("sentences"), F.countDistinct("abstract_id").alias("documents"))
    balanced = materialize(balanced_rows(materialize(labelled_documents(spark, folder))))
    rows = sampling.stratified_split(balanced, TEST_FRACTION, SEED)
    later = rows.agg(F.count(F.lit(1)).alias("balanced"),
                     F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("train"),
                     F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("test"))
    both = first.crossJoin(later)
    stages = ["sentences", "documents", "balanced", "train", "test"]
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows")) for s in stages])))


def split_manifest_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the split membership of the balanced corpus and read it back."""
    balanced = materialize(balanced_rows(materialize(labelled_documents(spark, folder))))
    rows = sampling.stratified_split(balanced, TEST_FRACTION, SEED)
    path = f"{fresh_folder(spark, 'split_manifest_write', folder)}/manifest"
    msrc.write_manifest(msrc.manifest_rows(rows, SEED, TARGET, TEST_FRACTION, "split_manifest_write"), path)
    return spark.read.parquet(path).select("doc_id", "draw", "split", "seed", "target_size", "test_fraction")


def split_manifest_apply(spark: SparkSession, folder: str, run_id: str = "run-a17c") -> DataFrame:
    manifest = read_table(spark, folder, "split_manifest").where(F.col("run_id") == run_id)
    return mops.apply_manifest(labelled_documents(spark, folder), manifest)


def resume_from_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return mops.matching_run(read_table(spark, folder, "split_manifest"), SEED, TARGET, TEST_FRACTION)


def manifest_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    known = sentence_rows(spark, folder).select(F.col("abstract_id").alias("doc_id"))
    return mops.manifest_integrity(read_table(spark, folder, "split_manifest"), known)


def manifest_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents removed from or added to the corpus since each manifest run."""
    known = sentence_rows(spark, folder).select(F.col("abstract_id").alias("doc_id"))
    return mops.manifest_drift(read_table(spark, folder, "split_manifest"), known)


def split_text_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return mops.split_text_overlap(prepare_dataset(spark, folder))


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    return mops.leakage_audit(prepare_dataset(spark, folder))


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    return mops.label_encode(prepare_dataset(spark, folder)).select(
        "doc_id", "draw", "split", "label", "label_id")


MANIFEST_DRIFT_REPORT_SQL = """
WITH m AS (SELECT DISTINCT run_id, doc_id FROM split_manifest WHERE doc_id IS NOT NULL),
c AS (SELECT DISTINCT abstract_id AS doc_id FROM abstract_lines WHERE abstract_id IS NOT NULL),
n AS (SELECT count(*) AS corpus_docs FROM c)
SELECT run_id, count(*) AS manifest_docs, any_value(n.corpus_docs) AS corpus_docs,
  count(c.doc_id) AS kept_docs, count(*) - count(c.doc_id) AS removed_docs,
  any_value(n.corpus_docs) - count(c.doc_id) AS added_docs
FROM m LEFT JOIN c USING (doc_id), n
GROUP BY run_id"""


CLASS_QUOTAS_SQL = f"""
WITH {sqlf.labelled_ctes()},
stats AS (SELECT label, min(doc_id) AS first_doc_id, count(*) AS class_size FROM labelled GROUP BY label),
ordered AS (SELECT *, row_number() OVER (ORDER BY first_doc_id, label) AS r, count(*) OVER () AS k FROM stats)
SELECT label, first_doc_id, CAST(class_size AS BIGINT) AS class_size,
  CAST(20000 // k + CASE WHEN r <= 20000 % k THEN 1 ELSE 0 END AS BIGINT) AS quota,
  (20000 // k + CASE WHEN r <= 20000 % k THEN 1 ELSE 0 END) > class_size AS with_replacement
FROM ordered
"""

SPLIT_MANIFEST_APPLY_SQL = f"""
WITH {sqlf.labelled_ctes()},
entries AS (SELECT doc_id, draw, min(split) AS split FROM split_manifest WHERE run_id = 'run-a17c'
            GROUP BY doc_id, draw)
SELECT e.doc_id, e.draw, e.split, l.label, l.text FROM entries e JOIN labelled l USING (doc_id)
"""

RESUME_FROM_MANIFEST_SQL = """
WITH runs AS (
  SELECT run_id, bool_and(seed = 42 AND target_size = 20000 AND test_fraction = 0.2) AS ok,
         max(created_at) AS latest
  FROM split_manifest GROUP BY run_id),
best AS (SELECT run_id FROM runs WHERE ok ORDER BY latest DESC, run_id DESC LIMIT 1)
SELECT m.run_id, m.doc_id, m.draw, min(m.split) AS split FROM split_manifest m JOIN best USING (run_id)
GROUP BY m.run_id, m.doc_id, m.draw
"""

MANIFEST_INTEGRITY_REPORT_SQL = """
WITH exact AS (SELECT run_id, doc_id, draw, split, seed, target_size, test_fraction, created_at,
                 count(*) AS c FROM split_manifest GROUP BY ALL),
r AS (SELECT run_id, sum(c) AS rows, sum(c) - count(*) AS repeated_rows FROM exact GROUP BY run_id),
es AS (SELECT DISTINCT run_id, doc_id, draw, split FROM split_manifest),
e AS (SELECT run_id, doc_id, draw, count(*) AS n, max(CASE WHEN split = 'test' THEN 1 ELSE 0 END) AS t
      FROM es GROUP BY ALL),
er AS (SELECT run_id, count(*) AS entries, sum(t) AS test_entries,
              sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS conflicting_entries FROM e GROUP BY run_id),
d AS (SELECT run_id, doc_id, count(DISTINCT split) AS n FROM split_manifest GROUP BY ALL),
known AS (SELECT DISTINCT abstract_id AS doc_id FROM abstract_lines),
dr AS (SELECT run_id, sum(CASE WHEN k.doc_id IS NULL THEN 1 ELSE 0 END) AS unknown_docs,
              sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS docs_in_both
       FROM d LEFT JOIN known k USING (doc_id) GROUP BY run_id)
SELECT run_id, CAST(rows AS BIGINT) AS rows, CAST(repeated_rows AS BIGINT) AS repeated_rows,
  CAST(entries AS BIGINT) AS entries, CAST(test_entries AS BIGINT) AS test_entries,
  CAST(unknown_docs AS BIGINT) AS unknown_docs, CAST(docs_in_both AS BIGINT) AS docs_in_both,
  CAST(conflicting_entries AS BIGINT) AS conflicting_entries
FROM r JOIN er USING (run_id) JOIN dr USING (run_id)
"""
