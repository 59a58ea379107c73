import collections
import re

from paylake.llm.source_divergence import document_source_divergence, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def plain_divergence(docs, ranks):
    """The whole result from (lang, source, text) rows, pair by pair and term by term."""
    docs = [tuple(value or "" for value in doc) for doc in docs]
    holders, uses = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in docs:
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        holders[lang].update(set(terms))
        uses[lang, source].update(terms)
    found = set()
    for lang in {group[0] for group in uses}:
        kept = [t for t, n in holders[lang].items() if n >= 3]
        of_lang = {group: counts for group, counts in uses.items() if group[0] == lang}
        of_lang[lang, None] = sum(of_lang.values(), collections.Counter())
        total = {group: sum(counts[t] for t in kept) for group, counts in of_lang.items()}
        share = {
            group: {t: 1 + 10**9 * (counts[t] + 1) // (total[group] + len(kept)) for t in kept}
            for group, counts in of_lang.items()
        }
        value = lambda p, q: (p - q) ** 2 // q
        for group in of_lang:
            if group[1] is None:
                continue
            p, q = share[group], share[lang, None]
            pairs = [(sum(value(p[t], share[peer][t]) for t in kept), peer[1]) for peer in of_lang if peer[1] not in (None, group[1])]
            terms = [(value(p[t], q[t]), t) for t in kept if of_lang[group][t] and p[t] > q[t]]
            for part, rows in (("pair", pairs), ("term", terms)):
                rows.sort(key=lambda row: (-row[0], row[1].encode()))
                rows = rows[:ranks] if part == "term" else rows
                found |= {(*group, part, item, v, rank + 1) for rank, (v, item) in enumerate(rows)}
    return found


def test_small_and_odd_rows(spark):
    """Made-up rows: NULLs, empty texts, groups without terms, one language without any, a very long text."""
    docs = [("en", f"s{i % 4}", f"the Thing {'red' * (i % 3)} É{i % 5} x{'y' * (i % 2)}") for i in range(40)]
    docs += [("en", "empty", ""), ("en", None, None), (None, "a", "the the"), (None, None, "THE"), ("", "b", "the 1 É")]
    docs += [("de", "a", "einmal"), ("de", "b", None), ("en", "s1", "the red x " * 50_000), ("en", "s1", "the red x " * 50_000)]
    frame = spark.createDataFrame([(*doc, i, 1.5) for i, doc in enumerate(docs)], "lang string, source string, text string, term int, value double")
    got = source_divergence(frame, term_ranks=3).collect()
    assert {tuple(r) for r in got} == plain_divergence(docs, 3) and len(got) == len(set(got))
    assert source_divergence(frame.limit(0)).count() == 0


def test_corpus_in_one_and_in_many_slices(spark, sf001, monkeypatch):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "source", "text").collect()]
    expected = plain_divergence(docs, 200)
    assert {tuple(r) for r in document_source_divergence(spark, sf001).collect()} == expected
    monkeypatch.setattr("paylake.llm.source_divergence.SLICE_ENTRIES", 500)
    assert {tuple(r) for r in document_source_divergence(spark, sf001).collect()} == expected
