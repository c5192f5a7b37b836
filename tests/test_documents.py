import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lexiclass.operators import documents as docops


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_reconstruction_order_nulls_and_chunks(spark):
    rows = [(7, 3, "c"), (7, None, "z"), (7, 1, "b"), (7, 1, "a"), (7, 5_000_000, "far"), (7, 2, None),
            (8, 0, ""), (8, 1, "x"), (None, 0, "dropped")]
    lines = spark.createDataFrame(rows, "abstract_id long, line_number int, abstract_text string")
    out = {r["doc_id"]: (r["text"], r["n_lines"]) for r in docops.reconstruct_documents(lines).collect()}
    assert out[7] == ("a b nan c far z", 6)
    assert out[8] == (" x", 2)
    assert None not in out


def test_sort_lines_positions_are_global(spark):
    rows = [(i % 7, (i * 13) % 5 if i % 4 else None, f"t{i % 3}", "train.csv") for i in range(200)]
    lines = spark.createDataFrame(rows, "abstract_id long, line_number int, abstract_text string, source_file string")
    got = [(r["abstract_id"], r["line_number"], r["abstract_text"]) for r in
           docops.sort_lines(lines.repartition(5)).orderBy("position").collect()]
    assert got == sorted(got, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2]))
    positions = [r[0] for r in docops.sort_lines(lines).select("position").collect()]
    assert sorted(positions) == list(range(1, 201))


def test_quality_report_counts(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 5)
    rows = [(1, 0, "a", "S", "train.csv", t0), (1, 0, "a", "S", "train.csv", t0),
            (1, 0, "a", "S", "train.csv", t1), (1, 1, None, None, "train.csv", t0),
            (2, None, "nan", "S", "dev.csv", t0), (2, 1, "  ", "S", "dev.csv", t0)]
    lines = spark.createDataFrame(rows, "abstract_id long, line_number int, abstract_text string, "
                                        "section string, source_file string, loaded_at timestamp")
    rep = {r["source_file"]: r for r in docops.sentence_quality_report(lines).collect()}
    tr = rep["train.csv"]
    assert (tr["rows"], tr["null_text"], tr["repeated_rows"], tr["redelivered"], tr["abstracts"]) == (4, 1, 1, 1, 1)
    dv = rep["dev.csv"]
    assert (dv["missing_token"], dv["blank_text"], dv["null_line"]) == (1, 1, 1)


def test_late_lines_upsert(spark):
    import datetime as dt
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 5)
    rows = [(1, 0, "a", early), (1, 1, "b", late), (2, 0, "c", early), (3, 0, "d", late)]
    lines = spark.createDataFrame(rows, "abstract_id long, line_number int, abstract_text string, loaded_at timestamp")
    cutoff = F.lit(dt.datetime(2026, 3, 1))
    changes = {r["doc_id"]: (r["action"], r["old_text"], r["new_text"])
               for r in docops.late_line_changes(lines, cutoff).collect()}
    assert changes == {1: ("update", "a", "a b"), 3: ("insert", None, "d")}
    old = docops.reconstruct_documents(lines.where(F.col("loaded_at") < cutoff))
    merged = docops.apply_document_changes(old, docops.late_line_changes(lines, cutoff))
    new = docops.reconstruct_documents(lines).select("doc_id", "text")
    assert sorted(merged.collect()) == sorted(new.collect())
