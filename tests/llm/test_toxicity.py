import pytest

from paylake.llm.text_batches import find_words, text_buffers
from paylake.llm.toxicity import LEXICON, TermAutomaton, allowed_errors, drop_toxic, score_toxicity, train_toxicity

import pyarrow as pa
import random


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[j - 1] + 1))
    return row[-1]


def test_automaton_matches_edit_distance():
    rng = random.Random(3)
    words = list(LEXICON)
    for _ in range(4000):
        word = list(rng.choice(LEXICON))
        for _ in range(rng.randint(0, 3)):
            word[rng.randrange(len(word))] = rng.choice(["", "a", "st", "r"])
        words.append("".join(word) or "x")
    data, offsets = text_buffers(pa.array([" ".join(words)]))
    found = find_words(data, offsets)
    got = TermAutomaton(LEXICON).distances(data, found.starts, found.ends).tolist()
    near = [[d for t in LEXICON if (d := slow_distance(w, t)) <= allowed_errors(t)] for w in words]
    assert got == [min(n, default=-1) for n in near]


def test_terms_of_any_script_match_only_their_own_letters():
    # Terms and words chosen for this test.
    terms = ("дурак", "βλάκας", "übel", "f4k3r", "바보야", "𐐨𐐩𐐪𐐫𐐬")
    near = {"дурак": 0, "ДУРАК": 0, "дурок": 1, "ΒΛΆΚΑΣ": 0, "Übel": 0, "F4K3R": 0, "바.보야": 0, "𐐀𐐁𐐂𐐃𐐄": 0}
    far = ["город", "книга", "καλημέρα", "12345", "äbel", "ubel", "사람들", "éééé", "😀😀😀😀😀"]
    data, offsets = text_buffers(pa.array([" ".join([*near, *far])]))
    found = find_words(data, offsets)
    got = TermAutomaton(terms).distances(data, found.starts, found.ends).tolist()
    assert dict(zip([*near, *far], got)) == near | dict.fromkeys(far, -1)


def test_abuse_quotation_and_odd_rows(spark):
    # Sentences made up for this test.
    texts = ["You are an idiot and a l0ser!", 'He wrote "what an idiot" in his letter.', "A fine day.", None, "", "A fine day."]
    rows = [(i if i < 5 else None, t, "x", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, label int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, model).collect()}
    assert got == {0: 1, 1: 0, 2: 0, 3: 0, 4: 0, None: 0}
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 5
    assert drop_toxic(docs.limit(0), model).count() == score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_held_out_accuracy(spark, sf01, kind):
    from paylake.llm.quality_model import document_quality
    from paylake.llm.toxicity import document_toxicity

    score = document_toxicity if kind == "toxic" else document_quality
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = score(spark, sf01).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r[kind] for r in rows) / len(rows)
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows) and right >= 0.9


def test_quality_of_odd_rows(spark):
    from paylake.llm.quality_model import score_quality, train_quality

    good, bad = "The cat sat on the mat and looked at us.", "BUY!!! NOW!!! BUY!!! NOW!!!"
    rows = [(i, good if i % 2 else bad, "x") for i in range(200)] + [(None, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = score_quality(docs, train_quality(docs, labels)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id is not None)
    empty = train_quality(docs.limit(0), labels.limit(0))
    assert {r.score for r in score_quality(docs, empty).collect()} == {0.5}
