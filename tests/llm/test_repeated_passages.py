import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from paylake.llm.repeated_passages import remove_repeated_passages, repeated_passages

SCHEMA = "doc_id long, text string, marks string"


def brute_force(texts, window):
    """Kept words of each text, by counting every window of the corpus."""
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if count[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept.append(b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return kept


def made_up_texts():
    """Random words with passages copied between and within texts, some with one word changed."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcé ", k=rng.randint(1, 3)))
    shared = [[word() for _ in range(n)] for n in (7, 8, 9, 20, 40)]
    texts = [None, "", " \n\t ", "one"]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 5)):
            part = list(rng.choice(shared)) if rng.random() < 0.6 else [word() for _ in range(rng.randint(1, 15))]
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = word()
            parts += part
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + [texts[10]] * 30 + ["same " * 50]


def test_matches_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    out = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), 8, 3, keep_text=True)
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(texts)
    for i, kept in enumerate(brute_force(texts, 8)):
        assert got[i].kept_text == kept, i
        assert got[i].n_words - got[i].n_removed == len(kept.encode().split())


def test_repeated_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, long, ""), (1, long, ""), (None, long + " tail", ""), (None, "w1 w2", ""), (1, "alone", "")]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), keep_text=True).collect()
    assert sorted((r.n_words, r.kept_text) for r in got) == [(1, "alone"), (2, "w1 w2"), (40, ""), (40, ""), (41, "tail")]


def test_texts_without_ids_keep_their_own_marks(spark):
    # Two made-up texts with the same 32-bit hash; only the first has a passage that repeats.
    passage, other = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "wv")
    rows = [(None, f"{passage} 17560", ""), (None, f"{other} 47358", ""), (7, passage, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert frame.where("doc_id IS NULL").select(F.hash("text")).distinct().count() == 1
    got = remove_repeated_passages(frame, keep_text=True).collect()
    assert sorted(r.kept_text for r in got) == ["", "17560", f"{other} 47358"]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_corpus(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: k for r, k in zip(rows, brute_force([r.text for r in rows], 35))}
    got = repeated_passages(spark, sf001).collect()
    assert len(got) == len(rows) and sum(r.n_removed for r in got) > 0
    for r in got:
        assert r.kept_sha256 == hashlib.sha256(want[r.doc_id].encode()).hexdigest()
