import random
import re

import pytest

from lexiclass.llm.substring_dedup import repeated_passages, without_repeated_passages


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compare_all(docs, length):
    """Look every window up among those of all earlier documents."""
    seen, result = set(), {}
    for doc, text in sorted(docs):
        words = split(text)
        windows = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
        gone = {i + j for i, window in enumerate(windows) if window in seen for j in range(length)}
        result[doc] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
        seen.update(windows)
    return result


def made_up_texts(seed, length):
    """Texts made up for the test: random words with passages shared at any place."""
    chance = random.Random(seed)
    shared = [[f"s{i}.{j}" for j in range(chance.randint(length // 2, 4 * length))] for i in range(12)]
    docs = []
    for doc in range(150):
        words = []
        for _ in range(chance.randint(0, 6)):
            passage = chance.choice(shared)
            start = chance.randint(0, length)
            words += passage[start:start + chance.randint(1, 3 * length)]
            words += [f"w{chance.randint(0, 10**6)}" for _ in range(chance.randint(0, length))]
        docs.append((doc, "".join(w + chance.choice([" ", " ", "\n", "\t\x0b"]) for w in words)))
    low = " ".join(chance.choice("ab") for _ in range(20 * length))
    same = " ".join(["same"] * 5 * length)
    return docs + [(900, None), (901, ""), (902, low), (903, low[::-1]), (904, same), (905, same), (906, "X\x1cy é " * length),
                   (907, "x\x1cy é " * length)] + [(1000 + i, docs[3][1] + " end") for i in range(40)]


@pytest.mark.parametrize("length", [50, 7, 2])
def test_same_as_looking_up_everything(spark, length):
    docs = made_up_texts(length, length)
    table = spark.createDataFrame([(doc, text, "x", 1) for doc, text in docs], "doc_id long, text string, first string, n_words int")
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in without_repeated_passages(table.repartition(5), length).collect()}
    assert got == compare_all(docs, length)
    assert sum(r[2] for r in got.values()) > 1000


def test_longest_passages(spark):
    words = [f"w{i}" for i in range(200)]
    docs = [(1, " ".join(words)), (2, " ".join(["a", *words[20:90], "b", *words[100:149], "c", *words[100:150]]))]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first, r["last"]) for r in found] == [(2, [1, 122], [71, 172])]


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
