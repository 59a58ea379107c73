import random

import numpy as np
import pyarrow as pa
import pytest

from paylake.llm import near_copies as near
from paylake.llm.components import connected_components
from paylake.llm.tables import rows_with_keys, written

SCHEMA = "doc_id long, text string, node string, root string"


def groups(pairs):
    """Smallest member of each node's component, by repeated merging."""
    root = {n: n for p in pairs for n in p}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in root}


def test_components(spark):
    rng = random.Random(4)
    pairs = [(f"{i:04}", f"{i + 1:04}") for i in range(60)] + [("2000", f"{n}") for n in range(2001, 2100)]
    pairs += [(f"{rng.randrange(3000, 3300)}", f"{rng.randrange(3000, 3300)}") for _ in range(180)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a string, b string")).collect()}
    want = groups(pairs)
    assert got == {n: r for n, r in want.items() if any(n in p and p[0] != p[1] for p in pairs)}


def test_samples_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    sampler, agreed, wanted = near.Sampler(), [], []
    for _ in range(150):
        shingles = np.unique(rng.integers(0, 2**63, 300).astype(np.uint64))
        weights = rng.uniform(1, 6, len(shingles))
        cut = rng.integers(5, 60)
        a, b = (shingles[cut:], weights[cut:]), (shingles[:-cut], weights[:-cut])
        wanted.append(near.weighted_similarity(a, b) ** near.BAND_SAMPLES)
        agreed.append((sampler.buckets(*a) == sampler.buckets(*b)).mean())
    assert abs(np.mean(agreed) - np.mean(wanted)) < 0.03


def made_up_texts():
    """Texts with copies that have some words changed, in groups of very different size."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = []
    for copies in (1,) * 40 + (2,) * 15 + (40,):
        words = [word() for _ in range(rng.randint(30, 200))]
        for _ in range(copies):
            changed = list(words)
            for _ in range(rng.randint(0, len(words) // 50)):
                changed[rng.randrange(len(words))] = word()
            texts.append(" ".join(changed))
    return texts + [texts[-1]] * 20 + ["a b", "a b", "b a", "", "", " "]


@pytest.mark.parametrize("compared_with", [near.COMPARED_WITH, ()], ids=["as configured", "blocks only"])
def test_classes_match_all_pairs(spark, monkeypatch, compared_with):
    monkeypatch.setattr(near, "COMPARED_WITH", compared_with)
    monkeypatch.setattr(near, "BLOCK_NODES", 6)
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    weights = near.shingle_weights(frame)
    sets = [(s, weights.of(s, c)) for s, c in near.shingle_sets(pa.array(texts))]
    pairs = [(i, i) for i in range(len(texts))]
    pairs += [
        (i, j) for i in range(len(texts)) for j in range(i)
        if texts[i] == texts[j] or near.weighted_similarity(sets[i], sets[j]) >= near.SIMILARITY
    ]
    want = groups(pairs)
    assert {r.doc_id: r.class_id for r in near.find_near_copies(frame).collect()} == want
    kept = near.drop_near_copies(frame)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_odd_rows(spark):
    long = " ".join(map(str, range(50)))
    rows = [(None, None), (None, None), (7, long), (7, long), (None, long), (3, long + " 50"), (None, "alone"), (5, None)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = sorted(((r.doc_id or 0), (r.class_id or 0)) for r in near.find_near_copies(frame).collect())
    assert got == [(0, 0), (0, 0), (0, 0), (0, 3), (3, 3), (5, 5), (7, 3), (7, 3)]
    kept = near.drop_near_copies(frame).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, ""), (0, "alone"), (3, long + " 50"), (5, "")]
    assert near.find_near_copies(frame.limit(0)).count() == near.drop_near_copies(frame.limit(0)).count() == 0


def shuffled_rows(df):
    """Rows of ``df`` and the most that one shuffle of its plan wrote."""
    found = df.collect()
    plans, most = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        metric = plan.metrics().get("shuffleRecordsWritten")
        most = max(most, metric.get().value() if metric.isDefined() else 0)
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found, most


@pytest.fixture
def large_keys(spark):
    """Joins as for keys that are too many to broadcast."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_only_candidate_texts_are_shuffled(spark, monkeypatch, large_keys):
    shuffled = []

    def recorded(df, purpose):
        if purpose == "candidate-texts":
            shuffled.append(shuffled_rows(df)[1])
        return written(df, purpose)

    monkeypatch.setattr(near, "written", recorded)
    rng = random.Random(8)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(30)) for _ in range(1000)]
    texts += [text + " end" for text in texts[:20]]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    classes = {r.doc_id: r.class_id for r in near.find_near_copies(frame).collect()}
    assert classes == {i: i if i < 1000 else i - 1000 for i in range(1020)}
    assert 40 <= shuffled[0] < 150


@pytest.mark.parametrize("most_bits", [1 << 28, 8])
def test_rows_with_keys(spark, monkeypatch, large_keys, most_bits):
    monkeypatch.setattr("paylake.llm.tables.MOST_BITS", most_bits)
    rows = spark.createDataFrame([(k, n) for n in range(2) for k in [None, *range(-2000, 2000)]], "k long, n int")
    keys = spark.createDataFrame([(k,) for k in [None, *range(-2500, 2500, 50)]], "k long")
    found, _ = shuffled_rows(rows_with_keys(rows, keys, "k"))
    assert sorted(map(tuple, found)) == sorted((k, n) for n in range(2) for k in range(-2000, 2000, 50))
    assert rows_with_keys(rows, keys.limit(0), "k").count() == 0
