import re
from collections import Counter

from paylake.llm.host_rules import apply_host_rules, document_host_rules

SCHEMA = "doc_id long, text string, source string, n_words int, host string"


def brute_force(text):
    """The counts of one text, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    counts = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
    return counts + (len(words) < 20 or 100 * len(covered) > 30 * len(words),)


def counts(row):
    return (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)


def test_odd_texts(spark):
    texts = [None, "", " \n ", "a", "a b c d e f g h a b c d e f g h", "x " * 40, "é🙂 #*$\n\né🙂 #*$\n", "\x0b\x0cq\x1cr\xa0s\r\n"]
    texts += [" ".join(map(str, range(n))) + "\n" + " ".join(map(str, range(k))) for n, k in ((30, 9), (9, 30), (50, 20))]
    rows = [(i, t, "h", 1, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: counts(r) for r in apply_host_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_bad_host_takes_its_documents_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(i, bad if i % 10 else good, "bad", 0, "") for i in range(100)]
    rows += [(100 + i, good if i % 10 else bad, "good", 0, "") for i in range(100)]
    rows += [(200, bad, "small", 0, ""), (201, good, "small", 0, ""), (None, good, None, 0, ""), (None, good, None, 0, "")]
    got = apply_host_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    kept = [r for r in got if r.kept]
    assert not any(r.doc_id is not None and r.doc_id < 100 for r in kept)
    assert len(kept) == 90 + 1 + 2
    assert apply_host_rules(spark.createDataFrame([], SCHEMA)).collect() == []


def test_corpus(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_host_rules(spark, sf001)
    assert not any(word in got._jdf.queryExecution().toString() for word in ("Python", "Pandas", "Arrow"))
    assert {r.doc_id: counts(r) for r in got.collect()} == {i: brute_force(t) for i, t in texts.items()}
