import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from paylake.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text):
    """Base spans straight from the patterns."""
    found = []
    for kind, (name, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if name == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[name]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@settings(max_examples=1500, deadline=None)
@given(st.text("a1@.-+ 2(%", max_size=40) | st.text("0123456789 -.+", max_size=45) | st.text("a@b.é", max_size=25))
def test_base_spans_follow_the_patterns(text):
    assert pd.base_spans(text) == plain_spans(text)


# The addresses, numbers and keys below are made up for these tests.
def test_long_runs_stay_fast():
    text = "1" * 200_000 + "a" * 200_000 + "@" + "." * 1000 + "x" * 100_000 + "@b.cd"
    assert [(k, e) for _, k, e in pd.base_spans(text)] == [(0, len(text))]


def test_votes_add_keys_and_joined_numbers(spark):
    key = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    rows = [(i, f'é token = "{key}" and more', "x") for i in range(30)]
    rows += [(100 + i, "see commit " + key[::-1], "x") for i in range(5)]
    rows += [(200, "4539578763621486 5555555555554444", "x"), (None, None, "x"), (None, "", "x"), (300, "nothing here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    assert [tuple(s) for s in got[0].spans] == [(11, 4, 51)] and got[0].base == []
    assert [tuple(s) for s in got[200].spans] == [(0, 2, 16), (17, 2, 33)]
    assert got[300].spans == got[None].spans == []
    masked = pd.mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] == 'é token = "<SECRET>" and more' and texts[200] == "<CARD> <CARD>" and texts[300] == "nothing here"
    assert pd.find_personal_data(docs.limit(0)).count() == pd.mask_personal_data(docs.limit(0)).count() == 0


def test_corpus(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = pd.document_personal_data(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_spans(texts[r.doc_id])
        described = [f"{pd.KINDS[k]}:{s}:{e}" for s, k, e in want]
        assert r.base_sha256 == hashlib.sha256(",".join(described).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in want) for i in range(4)]
        assert set(described) <= set(r.spans.split(",")) | {""}
