"""Personal data and secrets in texts, by rules that vote.

Four base kinds (e-mail, IP, card and phone) are found by pattern and check digit.
Looser candidates, such as numbers that run together and long keys, are judged by
labelers instead: a pattern, a gazetteer of telling words nearby, and the signs
around the value each vote for or against. No candidate has a known answer;
expectation-maximisation estimates from the agreement of all votes in the corpus
how far each labeler can be trusted, and a span classifier trained on the
resulting probabilities decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.labelled import fit_logistic
from paylake.llm.tables import prepare_text_session, read_table, written

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

# Words before a value that name it as personal or secret, and words that name it as something else.
TELLING_WORDS = frozenset(
    "api apikey auth bearer call card cell contact credit key login mastercard mobile passwd password pay phone pin"
    " pwd secret tel telephone token visa".split()
)
HARMLESS_WORDS = frozenset("build checksum commit digest hash isbn md5 order revision sha1 sha256 version".split())

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LOCAL_CHARACTERS = 256
# A match never starts inside a number, so long digit runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_CARD_PIECE = re.compile(r"(?<![0-9])[0-9]{13,19}(?![0-9])")
_PHONE_PIECE = re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])")
_KEY = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{20,}+")
_HEX = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}")
_WORD = re.compile(r"[A-Za-z0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from their @ signs outwards; a name reaches back to the end of the last address."""
    last, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            reach = _LOCAL_CHARACTERS
            while True:
                low = max(last, at - reach)
                local = _LOCAL.search(text[low:at])
                if local is None or local.start() or low == last:
                    break
                reach *= 2
            if local:
                last = domain.end()
                yield low + local.start(), last
        at = text.find("@", max(at + 1, last))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every base span, in order; ends are exclusive."""
    spans = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def candidate_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and votes of looser candidates that touch no base span.

    Votes are digits to base 3, one per labeler: 0 against, 1 silent, 2 for.
    """
    found = []
    for kind, pattern in ((2, _CARD_PIECE), (3, _PHONE_PIECE), (4, _KEY)):
        for m in pattern.finditer(text):
            start, end = m.span()
            if any(s < end and start < e for s, _, e in taken):
                continue
            value, before = m[0], text[max(0, start - 40) : start]
            words = {w.lower() for w in _WORD.findall(before)[-3:]}
            shape = kind == 3 or (passes_luhn(value) if kind == 2 else bool(_HEX.fullmatch(value)))
            named = 2 if words & TELLING_WORDS else 0 if words & HARMLESS_WORDS else 1
            sign = before.rstrip(" \"'")[-1:]
            placed = 2 if sign and sign in "=:" else 0 if sign and sign in "/#" else 1
            varied = 2 if len(set(value)) >= 7 else 0
            found.append((start, kind, end, 27 * (2 * shape) + 9 * named + 3 * placed + varied))
    return found


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
    base, loose = pa.list_(pa.struct(place)), pa.list_(pa.struct([*place, ("votes", pa.int32())]))
    for batch in batches:
        spans = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            known = base_spans(text)
            spans.append((known, candidate_spans(text, known)))
        known = pa.array([[dict(zip(("start", "kind", "end"), s)) for s in a] for a, _ in spans], base)
        maybe = pa.array([[dict(zip(("start", "kind", "end", "votes"), s)) for s in b] for _, b in spans], loose)
        columns = [c for n, c in zip(batch.schema.names, batch.columns) if n not in ("base", "loose")]
        names = [n for n in batch.schema.names if n not in ("base", "loose")]
        yield pa.RecordBatch.from_arrays([*columns, known, maybe], [*names, "base", "loose"])


_SPANS = "base array<struct<start:int,kind:int,end:int>>, loose array<struct<start:int,kind:int,end:int,votes:int>>"


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of each row of votes, by expectation-maximisation over labelers that err independently.

    ``votes[i, j]`` is 0, 1 or 2 as labeler ``j`` votes against, stays silent or votes for.
    """
    truth = np.clip(0.5 + 0.2 * (votes - 1).sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.full(len(votes), np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1)))
        for column in votes.T:
            for vote in (0, 2):  # silence says nothing
                at = column == vote
                # One imagined vote of each kind, more for the right ones, keeps labelers better than chance.
                real = (counts[at] @ truth[at] + 1 + (vote == 2)) / (counts @ truth + 4)
                false = (counts[at] @ (1 - truth[at]) + 1 + (vote == 0)) / (counts @ (1 - truth) + 4)
                log_odds[at] += np.log(real / false)
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def accepted_votes(found: DataFrame) -> list[int]:
    """Codes of kind and votes that the trained span classifier accepts; there are at most a few hundred."""
    codes = found.select(F.explode("loose").alias("s")).select((F.col("s.kind") * 81 + F.col("s.votes")).alias("code"))
    rows = np.array(codes.groupBy("code").count().orderBy("code").collect(), dtype=np.int64).reshape(-1, 2)
    if not len(rows):
        return []
    code, counts = rows[:, 0], rows[:, 1].astype(float)
    votes = np.stack([code % 81 // 27, code % 27 // 9, code % 9 // 3, code % 3], axis=1)
    truth = estimate_truth(votes, counts)
    features = np.column_stack([votes - 1, code // 81 == 3, code // 81 == 4]).astype(float)
    beta = fit_logistic(features, truth, counts, ridge=0.1)
    accepted = features @ beta[:-1] + beta[-1] > 0
    # A value of the wrong shape that nothing nearby names is never personal data.
    return code[accepted & ((votes[:, 0] == 2) | (votes[:, 1] == 2))].tolist()


def _accepted(codes: list[int]) -> Column:
    wanted = F.array(*map(F.lit, codes)).cast("array<int>")
    loose = F.filter("loose", lambda s: F.array_contains(wanted, s["kind"] * 81 + s["votes"]))
    plain = F.transform(loose, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return F.array_sort(F.concat("base", plain))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its ``base`` spans and ``spans`` with those that the votes add.

    Spans are structs of start, kind (a place in ``KINDS``) and exclusive end, counted
    in code points and sorted. NULL and empty texts have none. Ids may be NULL or
    repeated; other columns are ignored.
    """
    prepare_text_session(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.mapInArrow(_find_spans, f"doc_id long, text string, {_SPANS}").drop("text")
    found = written(found, "personal-data")
    return found.select("doc_id", "base", _accepted(accepted_votes(found)).alias("spans"))


def mask_text(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, reach = [], 0
    for start, kind, end in sorted(spans):
        if start >= reach:
            parts += [text[reach:start], f"<{KINDS[kind].upper()}>"]
        reach = max(reach, end)
    return "".join(parts) + text[reach:]


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, and personal data in ``text`` replaced by its kind.

    Votes are gathered from the whole table first. NULL texts stay NULL.
    """
    prepare_text_session(documents.sparkSession)
    found = documents.select("text").mapInArrow(_find_spans, f"text string, {_SPANS}").select("loose")
    accepted = frozenset(accepted_votes(found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                more = [s[:3] for s in candidate_spans(text or "", base) if s[1] * 81 + s[3] in accepted]
                texts.append(mask_text(text, base + more) if base or more else text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)


def _described(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    place = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, place), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in every document and where it is, as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    of_kind = lambda kind: F.size(kinds) - F.size(F.array_remove(kinds, kind))
    counts = [of_kind(kind).cast("long").alias(f"n_{name}") for kind, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_described("base"), 256).alias("base_sha256"), _described("spans").alias("spans"))
