import math
import random

import numpy as np
import pyarrow as pa

from paylake.llm import quality_model as qm


# The texts are made up for these tests.
def texts():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "The", "Ab1", "x", "é!", "12", "the"])
    return [" ".join(word() for _ in range(rng.randrange(30))) for _ in range(80)] + ["", None, " \n", "a a a", "word " * 60_000]


def test_a_text_is_scored_by_itself():
    weights = np.random.default_rng(1).normal(size=1 << qm.TABLE_BITS)
    rows = texts()
    together = dict(zip(map(repr, rows), qm._raw_scores(pa.array(rows), weights)))
    for order in (rows[::-1], sorted(rows, key=str)):
        assert [together[repr(t)] for t in order] == list(qm._raw_scores(pa.array(order), weights))
    for text in rows:
        assert qm._raw_scores(pa.array([text], pa.string()), weights)[0] == together[repr(text)]


def test_scores_follow_from_words_and_neighbours():
    """Word and pair slots of each text are those that a loop over its words gives."""
    data = "b a a c".encode()
    slots, bounds = qm.text_features(np.frombuffer(data, np.uint8), np.array([0, 1, len(data)]))
    words = qm.find_words(np.frombuffer(data, np.uint8), np.array([0, 1, len(data)])).hashes.tolist()
    slot = lambda value: int(qm.mix(np.array([value % 2**64], np.uint64))[0]) >> (64 - qm.TABLE_BITS)
    assert bounds.tolist() == [0, 1, 4]
    for i, before in enumerate([0, 0, words[1], words[2]]):
        assert slots[i, 0] == slot(words[i])
        assert slots[i, 1] == slot(1 if before == words[i] else before * 3 + words[i])


def test_odd_rows_and_accuracy(spark):
    good = "It was a quiet morning and the harbour lay still ."
    rows = [(i, " ".join([good] * (1 + i % 3)) if i % 2 else "BUY $$$ now!!! " * (1 + i % 4), i % 2) for i in range(400)]
    documents = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 0.5), (None, "", 0.5), (5, "", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows] + [(None, 1), (7, None)], "doc_id long, quality int")
    weights = qm.train_quality(documents, labels)
    got = qm.score_quality(documents, weights).collect()
    assert len(got) == 403 and all(0 <= r.score <= 1 and not math.isnan(r.score) for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None]
    assert len(held) > 40 and all(r.predicted == r.doc_id % 2 for r in held)
    assert qm.score_quality(documents.limit(0), weights).count() == 0
