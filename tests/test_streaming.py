import datetime as dt
import tempfile
from pyspark.sql import types as T

from lexiclass.operators.documents import reconstruct_documents
from lexiclass.operators.labeling import label_documents, label_noise_audit
from lexiclass.streaming import training as strain

SCHEMA = T.StructType([T.StructField("abstract_id", T.LongType()), T.StructField("line_number", T.IntegerType()),
                       T.StructField("abstract_text", T.StringType()), T.StructField("loaded_at", T.TimestampType())])


def _rows():
    day = dt.datetime(2026, 1, 1)
    rows = []
    for doc in range(40):
        for line in range(3):
            rows.append((doc, line, f"dose {doc}" if doc % 3 == 0 else f"screening {line}", day))
    # Late sentences that change labels: documents 1 and 2 gain Prevention keywords.
    later = day + dt.timedelta(days=5)
    rows += [(1, 9, "vaccine vaccine vaccine", later), (2, 9, "vaccine prophylaxis incidence", later),
             (40, 0, "a new abstract", later), (3, 1, "dose 3", later)]
    return rows


def test_training_monitor(spark, tmp_path):
    """Entries made up for the test: one arrives twice, and a late one holds the best loss."""
    schema = ("entry_id long, run_id string, step long, epoch double, logged_at timestamp_ntz, loss double, eval_loss double, "
              "learning_rate double, grad_norm double")
    at = dt.datetime(2026, 1, 1)
    rows = [(1, "a", 10, 1.0, at, None, 0.5, None, None), (2, "a", 20, 2.0, at + dt.timedelta(1), None, 0.7, None, None),
            (3, "b", 5, 1.0, at, 1.5, None, 0.1, 0.1), (4, "a", 15, 1.5, at, None, 0.4, None, None)]
    for batch_id, part in enumerate((rows[:2], [rows[0], *rows[2:]], [])):
        batch = spark.createDataFrame(part, schema)
        strain.process_batch(batch, batch_id, str(tmp_path), batch.schema)
    got = {r.run_id: (r.last_step, r.entries, r.best_eval_loss, r.best_step) for r in strain.current_status(spark, str(tmp_path)).collect()}
    assert got == {"a": (20, 3, 0.4, 15), "b": (5, 1, None, None)}
