import math
import random
import re
from collections import Counter

import pytest

from lexiclass.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, items, k):
    """Score every document for every item."""
    counts = {doc: Counter(terms(text)) for doc, text in docs}
    sizes = {doc: c.total() for doc, c in counts.items() if c}
    big_n, length = len(sizes), sum(sizes.values())
    df = Counter(term for c in counts.values() for term in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, n in sizes.items():
            m = 100 - 75 + (75 * n * big_n) // length
            score = sum(math.floor(1000 * math.log((2 * big_n + 2) / (2 * df[t] + 1)))
                        * ((1000000000 * counts[doc][t]) // (1000 * counts[doc][t] + 8 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("leaf", [1, 5, 256])
def test_same_as_scoring_everything(spark, monkeypatch, leaf):
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    chance = random.Random(leaf)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "A", "a", "x_y", "1٣", "ß"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(most):
        return " ".join(chance.choices(words, weights, k=chance.randint(0, most)))

    docs = [(i, text(60)) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "w1 " * 5000), (2003, "-")]
    items = [(f"i{i}", text(15)) for i in range(25)] + [("none", None), ("new", "unseen"), ("new2", "w3 w3 W3 unseen"), (None, "w5")]
    table = spark.createDataFrame([(doc, t, 1, "x") for doc, t in docs], "doc_id long, text string, score long, item string")
    asked = spark.createDataFrame(items + items[:3], "item_id string, text string")
    got = {tuple(r) for r in ranked_search.search(table.repartition(3), asked).collect()}
    assert got == score_all(docs, items, 10)


def test_items_in_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 3}") for i in range(50)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i} b1") for i in range(7)], "item_id long, text string")
    whole = ranked_search.search(docs, items).collect()
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 2)
    assert sorted(ranked_search.search(docs, items).collect()) == sorted(whole)


def test_no_rows(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert ranked_search.search(docs, one.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert ranked_search.search(one, items).collect() == []
