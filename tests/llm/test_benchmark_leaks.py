import random

from paylake.llm import benchmark_leaks as leaks


def slow_distance(pattern, text):
    """Edits between the pattern and the best stretch of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        last, row = row, [i] + [0] * len(text)
        for j, b in enumerate(text, 1):
            row[j] = min(last[j - 1] + (a != b), last[j] + 1, row[j - 1] + 1)
    return min(row)


def test_distance():
    rng = random.Random(2)
    for _ in range(500):
        pattern, text = ("".join(rng.choices("abc ", k=rng.randint(1, n))) for n in (90, 40))
        want = slow_distance(pattern, text)
        assert leaks.edit_distance_within(pattern, text, 99) == want
        if want:
            assert leaks.edit_distance_within(pattern, text, want - 1) is None


def damage(rng, text, errors):
    for _ in range(errors):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "#", "##", text[at] + "#"])[:2] + text[at + 1 :]
    return text


def test_finds_every_item_within_its_budget(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    items = [(i, " ".join(word() for _ in range(rng.randint(4, 50)))) for i in range(20)]
    rows, want = [], set()
    for i in range(200):
        item_id, item = rng.choice(items)
        budget = len(item) // leaks.CHARACTERS_PER_ERROR
        text = " ".join(word() for _ in range(30))
        if i % 2:
            text += "\n" + damage(rng, item, budget // 2).upper() + "  " + text
            want.add((i, item_id))
        rows.append((i, text, item_id))
    rows += [(900, None, 0), (None, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*items, (50, None), (51, " "), items[0]], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, bench).collect()} == want
    kept = leaks.drop_leaks(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len(want)
    assert leaks.find_leaks(docs.limit(0), bench).count() == leaks.find_leaks(docs, bench.limit(0)).count() == 0


def test_blocks_of_items_give_the_same(spark, sf001, monkeypatch):
    found = lambda: sorted((r.doc_id, r.item_id, r.errors) for r in leaks.benchmark_leaks(spark, sf001).collect())
    whole = found()
    bench = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    exact = {(d.doc_id, b.item_id) for d in docs for b in bench if b.text in d.text}
    assert exact and exact <= {row[:2] for row in whole}
    monkeypatch.setattr(leaks, "BLOCK_CHARACTERS", 3000)
    assert found() == whole
