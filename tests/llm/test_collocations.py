import random
import re
from collections import Counter

import pytest

from lexiclass.llm.collocations import collocations

SCHEMA = "doc_id long, lang string, text string, word string, n long, part string"


def count_all(rows, min_count, top):
    """Count every phrase of every document in one dictionary."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p: n for p, n in counts.items() if n >= min_count and len(p) > 2}
    found = {}
    for (lang, *words), a in frequent.items():
        around = [n for (other, *longer), n in frequent.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * n >= 100 * a for n in around):
            continue
        n = totals[lang]
        cuts = [(1000 * a * n // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]],
                                           counts[lang, *words[k:]], n))
    return {(lang, rank, phrase.decode(), -a, left, right, n, -score)
            for lang, phrases in found.items()
            for rank, (score, a, phrase, left, right, n) in enumerate(sorted(phrases)[:top], 1)}


def made_up_texts(seed):
    """Texts made up for the test from few words, so that many phrases repeat."""
    chance = random.Random(seed)
    words = ["An", "an", "the", "Éa", "éa", "x-1", "\x0b", "\x1c", "of", "zur", "\x00", "wir", "so", "q" * 50]
    weights = [9, 9, 30, 2, 2, 2, 1, 1, 20, 5, 1, 4, 4, 1]
    rows = []
    for _ in range(300):
        text = "".join(w + chance.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"])
                       for w in chance.choices(words, weights, k=chance.randint(0, 40)))
        rows.append((chance.choice(["en", "en", "en", "fr", None, "und"]), text))
    return rows + [("en", None), ("en", ""), ("de", "."), (None, None)] + [("en", "so it goes on and on again")] * 40


@pytest.mark.parametrize("budget", [1_000_000, 300, 20])
def test_same_as_counting_everything(spark, budget):
    rows = made_up_texts(budget)
    docs = spark.createDataFrame([(i, *row, "x", 1, "y") for i, row in enumerate(rows)], SCHEMA).repartition(3)
    got = collocations(docs, min_count=10, top=60, budget=budget).collect()
    assert {tuple(r) for r in got} == count_all(rows, 10, 60)
    assert len(got) > 100


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, "en", None, "x", 1, "y")], SCHEMA)).collect() == []
