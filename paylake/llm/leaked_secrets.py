"""Passwords, keys and tokens left in texts.

Three base kinds are found by pattern: values assigned to a telling name, access key
ids and long hexadecimal runs. Other keys have no pattern but look random, so every
long run of key characters with letters and digits is held against what its encoding
would give by chance. Three tests each ask how odd the string would be for a random
key: whether all characters of the alphabet are used evenly (chi-squared), whether
kinds of characters alternate as often as they should (runs) and whether neighbours
are unrelated (serial correlation). A string that is too odd is ordinary: a path, an
identifier, a slug. Where that line lies is set by controlling the share of real keys
among the strings dismissed (Benjamini and Hochberg), separately for each range of
lengths, since short strings give the tests less to go by.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.tables import prepare_text_session, read_table, written

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

# Share of real keys that may be among the strings dismissed as ordinary.
FALSE_DISMISSALS = 0.01
# Odds are kept in whole steps of this size, so their counts stay a small table.
ODDS_STEP = 1 / 2000
# Lengths from which a new range begins; strings below the first are too short to judge.
LENGTH_RANGES = (20, 24, 32, 40, 56, 80, 128)

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}+={0,2}")

# Encodings by the characters they use; a string is read in the first one that holds it.
ENCODINGS = (
    "0123456789ABCDEF",
    "0123456789abcdef",
    "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
)


def _above(statistic: float, mean: float, variance: float) -> float:
    """Chance of a chi-squared-like statistic this large, by the cube-root approximation."""
    shape = 2 * mean * mean / variance
    spread = 2 / (9 * shape)
    return 0.5 * math.erfc(((max(statistic, 0) / mean) ** (1 / 3) - (1 - spread)) / math.sqrt(2 * spread))


def _even_use(values: list[int], size: int) -> float:
    """Chance that random characters use an alphabet as unevenly as these do."""
    n = len(values)
    counts = [0] * size
    for value in values:
        counts[value] += 1
    statistic = sum(c * c for c in counts) * size / n - n
    return _above(statistic, size - 1, 2 * (size - 1) * (n - 1) / n)


def _kind(character: str) -> int:
    return 0 if character.isdigit() else 1 if character.isupper() else 2 if character.islower() else 3


def _kind_share(kinds: list[int], alphabet: list[int]) -> float:
    """Chance of a mix of digits, upper and lower case and signs as unlike the alphabet's."""
    present = sorted(set(alphabet))
    if len(present) == 1:
        return 1.0
    n, statistic = len(kinds), 0.0
    for kind in present:
        expected = n * alphabet.count(kind) / len(alphabet)
        statistic += (kinds.count(kind) - expected) ** 2 / expected
    return _above(statistic, len(present) - 1, 2 * (len(present) - 1))


def _alternation(kinds: list[int], alphabet: list[int]) -> float:
    """Chance that kinds of characters change as seldom or as often along random characters."""
    same = sum((alphabet.count(kind) / len(alphabet)) ** 2 for kind in set(alphabet))
    third = sum((alphabet.count(kind) / len(alphabet)) ** 3 for kind in set(alphabet))
    steps = len(kinds) - 1
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    variance = steps * same * (1 - same) + 2 * (steps - 1) * (third - same * same)
    return math.erfc(abs(changes - steps * (1 - same)) / math.sqrt(2 * variance)) if variance > 0 else 1.0


def _neighbours(values: list[int], size: int) -> float:
    """Chance that neighbouring characters are as strongly related along random characters."""
    middle, spread = (size - 1) / 2, (size * size - 1) / 12
    related = sum((a - middle) * (b - middle) for a, b in zip(values, values[1:]))
    return math.erfc(abs(related) / (spread * math.sqrt(2 * (len(values) - 1))))


def odds_of_randomness(text: str) -> float | None:
    """Chance that a random key of the encoding inferred for ``text`` looks at least as odd; None if not judged.

    The least of the tests' chances counts, corrected for their number.
    """
    text = text.rstrip("=")
    if len(text) < LENGTH_RANGES[0] or text.isalpha() or not any(c.isalpha() for c in text):
        return None
    used = set(text)
    alphabet = next((a for a in ENCODINGS if used <= set(a)), None)
    if alphabet is None:
        return None
    values = [alphabet.index(c) for c in text]
    kinds, all_kinds = [_kind(c) for c in text], [_kind(c) for c in alphabet]
    tests = (
        _even_use(values, len(alphabet)),
        _kind_share(kinds, all_kinds),
        _alternation(kinds, all_kinds),
        _neighbours(values, len(alphabet)),
    )
    return min(1.0, len(tests) * min(tests))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every base span, in order; ends are exclusive."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def candidate_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Start, kind, end, range of length and odds, in steps, of other long runs that touch no base span."""
    found = []
    for m in _LONG_RUN.finditer(text):
        start, end = m.span()
        odds = odds_of_randomness(m[0])
        if odds is not None and not any(s < end and start < e for s, _, e in taken):
            length = sum(end - start >= low for low in LENGTH_RANGES)
            found.append((start, 3, end, length, math.ceil(odds / ODDS_STEP)))
    return found


_PLACE = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
_JUDGED = [*_PLACE, ("length", pa.int32()), ("odds", pa.int32())]


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = lambda found, fields: pa.array([[dict(zip((f[0] for f in fields), s)) for s in spans] for spans in found], pa.list_(pa.struct(fields)))
    for batch in batches:
        texts = [text.as_py() or "" for text in batch.column("text")]
        base = [base_spans(text) for text in texts]
        loose = [candidate_spans(text, known) for text, known in zip(texts, base)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows(base, _PLACE), rows(loose, _JUDGED)], ["doc_id", "base", "loose"])


def dismissal_limits(counts: list[tuple[int, int, int]], share: float = FALSE_DISMISSALS) -> dict[int, int]:
    """Largest odds, per range of lengths, at which a string is dismissed as ordinary.

    ``counts`` has the range, the odds in steps and the number of strings. Among those
    dismissed, real keys are expected to make up at most ``share``.
    """
    limits = {}
    for length in {row[0] for row in counts}:
        rows = sorted((odds, n) for at, odds, n in counts if at == length)
        total, seen = sum(n for _, n in rows), 0
        limits[length] = -1
        for odds, n in rows:
            seen += n
            if odds * ODDS_STEP * total <= share * seen:
                limits[length] = odds
    return limits


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its ``base`` spans and ``spans`` with those found by randomness.

    Spans are structs of start, kind (a place in ``KINDS``) and exclusive end, counted
    in code points and sorted. NULL and empty texts have none. Ids may be NULL or
    repeated; other columns are ignored. The line between random and ordinary strings
    is drawn from all documents together.
    """
    prepare_text_session(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    places = "array<struct<start:int,kind:int,end:int>>"
    judged = "array<struct<start:int,kind:int,end:int,length:int,odds:int>>"
    found = written(texts.mapInArrow(_find_spans, f"doc_id long, base {places}, loose {judged}"), "secrets")
    # At most one row for each range of lengths and step of the odds.
    strings = found.select(F.explode("loose").alias("s")).groupBy("s.length", "s.odds").count()
    limits = dismissal_limits([tuple(r) for r in strings.collect()])
    limit = F.array(*[F.lit(limits.get(length, -1)) for length in range(len(LENGTH_RANGES) + 1)])
    random = F.filter("loose", lambda s: s["odds"] > F.get(limit, s["length"]))
    plain = F.transform(random, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", plain)).alias("spans"))


def _described(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    place = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, place), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of secrets in every document and where they are, as ``kind:start:end``."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind))
    counts = [of_kind(kind).cast("long").alias(f"n_{name}") for kind, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_described("base"), 256).alias("base_sha256"), _described("spans").alias("spans"))
