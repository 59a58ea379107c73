import hashlib
import random
import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from paylake.llm import leaked_secrets as ls

ASSIGN = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    """Base spans straight from the rules: every match, then those that are long enough."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


PIECES = ["token", "Secret", "api_key", "APIKEY", "paſſword", "=", ": ", " ", '"', "abc", "AKIA", "AKIA" + "Z9" * 8, "0a1b2c3d" * 3, "é"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_base_spans_follow_the_rules(text):
    assert ls.base_spans(text) == plain_spans(text)


# All keys, names and paths below are made up for these tests.
ORDINARY = [
    "src/main/java/org/apache/Spark2", "550e8400-e29b-41d4-a716-446655440000", "covid-19-vaccine-updates-2021",
    "getUserById2FromDatabaseTable", "MAX_RETRY_COUNT_VALUE_10", "order20250601customer17", "2025-06-01-daily-report-final-v2",
    "user_profile_picture_1024x768", "AAAAAAAAAAAAAAAAAAAAAAAAAAA1",
]


def made_up_keys(alphabet, length, count=400):
    return ["".join(random.Random(i).choices(alphabet, k=length)) for i in range(count)]


def test_odds_are_even_for_random_keys_and_small_for_names():
    for alphabet in (string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.hexdigits[:10] + "ABCDEF"):
        for length in (20, 32, 64):
            odds = [o for o in map(ls.odds_of_randomness, made_up_keys(alphabet, length)) if o is not None]
            assert len(odds) > 380
            assert sum(o <= 0.05 for o in odds) < 0.09 * len(odds) and sum(o > 0.5 for o in odds) > 0.5 * len(odds)
    assert all(ls.odds_of_randomness(name) < 0.01 for name in ORDINARY)
    assert [ls.odds_of_randomness(t) for t in ("short1", "a" * 40, "4" * 40, "node_modules/react-dom/umd18")] == [None] * 4


def test_limits_keep_the_share_of_dismissed_keys():
    # 900 strings with odds near 0 and 100 spread evenly: about one in a hundred of those dismissed may be random.
    counts = [(1, 1, 900)] + [(1, step, 1) for step in range(20, 2020, 20)] + [(2, 1500, 3)]
    limits = ls.dismissal_limits(counts)
    assert limits[2] == -1
    assert limits[1] == max(s for s in range(1, 2001) if s * ls.ODDS_STEP * 1000 <= 0.01 * (900 + s // 20) and s in (1, *range(20, 2020, 20)))


def test_random_keys_among_names(spark):
    keys = made_up_keys(string.ascii_letters + string.digits, 40, 60)
    rows = [(i, f"é see {key} here", 1) for i, key in enumerate(keys)]
    rows += [(100 + i, f"see {name} here", 1) for i, name in enumerate(ORDINARY * 5)]
    rows += [(200, f'token = "{keys[0]}"', 1), (201, None, 1), (None, "", 1), (None, "plain " * 100_000, 1)]
    found = ls.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, loose int")).collect()
    spans = [(r.doc_id, [tuple(s) for s in r.spans]) for r in found]
    of_keys = [s for i, s in spans if i is not None and i < 100]
    assert sum(s == [(6, 3, 46)] for s in of_keys) >= 57 and all(s in ([], [(6, 3, 46)]) for s in of_keys)
    assert not any(s for i, s in spans if i is None or i >= 100 and i != 200)
    assert dict(spans)[200] == [(0, 0, 49)]
    assert ls.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_corpus(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = ls.document_secrets(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_spans(texts[r.doc_id])
        described = [f"{ls.KINDS[k]}:{s}:{e}" for s, k, e in want]
        assert r.base_sha256 == hashlib.sha256(",".join(described).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in want) for i in range(3)]
        assert set(described) <= set(r.spans.split(",")) | {""}
