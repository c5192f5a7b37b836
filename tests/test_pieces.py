import random

from lexiclass.operators.documents import document_pieces, reconstruct_documents
from lexiclass.operators.labeling import label_documents, label_pieces

# Sentence fragments chosen so that keywords and the two-word keyword fall on
# sentence boundaries in many ways; the text itself is made up for the test.
FRAGMENTS = ["risk", "Risk", "reduction", "REDUCTION now", "risk reduction", "x-risk", "reductions", "vaccine",
             "test", "latest", "dose.", "", "  ", "\t", "risk ", "diagnosis", "(risk", "reduction)",
             "the", "trial", "imaging", "Risk Reduction", "screening"]


def test_chunked_labelling_equals_whole_documents(spark):
    rng = random.Random(7)
    rows = []
    for doc in range(120):
        for line in range(rng.randint(1, 8)):
            text = " ".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(1, 3)))
            rows.append((doc, line * 3, text))
    rows += [(500, 0, "low risk"), (500, 1, "reduction works"), (501, 0, "Risk"), (501, 1, "reduction"),
             (502, 0, "risk"), (502, 1, ""), (502, 2, "reduction")]
    lines = spark.createDataFrame(rows, "abstract_id long, line_number int, abstract_text string")
    whole = label_documents(reconstruct_documents(lines)).select("doc_id", "label", "reason", "text")
    for bits in (0, 1, 12):
        chunked = label_pieces(document_pieces(lines, chunk_bits=bits))
        assert sorted(chunked.collect()) == sorted(whole.collect())
    got = {r["doc_id"]: r for r in label_pieces(document_pieces(lines, chunk_bits=0)).collect()}
    assert got[500]["text"] == "low works" and got[500]["label"] == "Prevention"
    assert got[501]["text"] == "" and got[502]["text"] == "risk reduction"
