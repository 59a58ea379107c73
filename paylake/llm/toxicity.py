"""Toxicity scores from misspelled lexicon terms and the words around them.

The lexicon is a trie. Its intersection with Levenshtein automata is compiled
once into a table of states: one walk along a word's letters says whether a term is
within its number of allowed errors, for all words of a batch at a time. Case,
punctuation and accents inside a word do not hide a term. Words near a hit tell
reported speech from abuse, and a logistic regression over the counts of each
kind of hit is trained on labelled documents. The same documents teach further
terms: words that abusive texts use in many places and other texts hardly ever.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.labelled import fit_logistic, held_out, training_labels
from paylake.llm.tables import prepare_text_session, read_table, written
from paylake.llm.text_batches import document_groups, find_words

# Insults that mark abuse.
LEXICON = (
    "clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin",
    "worthless",
)
# A learnt term follows at least this many different words in abusive texts ...
LEARNT_PLACES = 8
# ... and is this many times as frequent there as in other texts. At most so many terms are learnt.
LEARNT_LIFT = 25
LEARNT_TERMS = 500
# Words that report what somebody said.
REPORTING = ("called", "calls", "claimed", "quote", "quoted", "said", "says", "term", "word", "wrote")
# Words that address or point at somebody.
ADDRESSING = ("you", "your", "you're", "youre", "u", "ur", "he", "she", "they")
# Words on either side of a hit that are its context.
CONTEXT_WORDS = 6
# Labelled documents of each kind that terms and weights are learnt from at most.
TRAINING_ROWS = 5_000

REJECT_FROM = 0.5

FEATURES = ["exact", "misspelled", "quoted", "addressed", "density"]
_QUOTES = ('"', "“", "”", "«", "»", "„", "‘")


def allowed_errors(term: str) -> int:
    """Edits within which a word still counts as the term."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


def _fold(letter: str) -> str:
    """One form for both cases of a letter."""
    lower = letter.upper().lower()
    return lower if len(lower) == 1 else letter


class TermAutomaton:
    """A deterministic automaton that accepts lexicon terms and their misspellings."""

    SKIP, OTHER = 0, 1

    def __init__(self, terms: tuple[str, ...]):
        # Each letter and digit of a term has a number of its own, the same in either case. All others share
        # OTHER, which no term has. ASCII punctuation is skipped, as are all but the first byte of a letter.
        folded = {c: _fold(c) for term in terms for c in term if c.isalnum() or ord(c) > 127}
        numbers = {c: n for n, c in enumerate(sorted(set(folded.values())), self.OTHER + 1)}
        points = {ord(v): numbers[f] for c, f in folded.items() for v in (c, f, c.lower(), c.upper(), f.upper()) if len(v) == 1}
        self.codes = np.zeros(256, dtype=np.int32)
        self.codes[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0xC0, 256)]] = self.OTHER
        for point, number in points.items():
            if point < 128:
                self.codes[point] = number
        self.points = np.array(sorted(p for p in points if p > 127), dtype=np.int32)
        self.numbers = np.array([points[p] for p in self.points.tolist()], dtype=np.int32)
        size = len(numbers) + 2
        children: list[dict[int, int]] = [{}]
        budget, ends = [0], [-1]
        for term in terms:
            node, errors = 0, allowed_errors(term)
            budget[0] = max(budget[0], errors)
            for code in (numbers[folded[c]] for c in term if c in folded):
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                    budget.append(0)
                    ends.append(-1)
                node = children[node][code]
                budget[node] = max(budget[node], errors)
            ends[node] = errors

        def closed(places: dict[int, int]) -> tuple[tuple[int, int], ...]:
            """Add places reached by leaving out letters of a term."""
            stack = list(places.items())
            while stack:
                node, errors = stack.pop()
                for child in children[node].values():
                    if errors + 1 <= budget[child] and errors + 1 < places.get(child, 99):
                        places[child] = errors + 1
                        stack.append((child, errors + 1))
            return tuple(sorted(places.items()))

        start = closed({0: 0})
        states, moves = {(): 0, start: 1}, [np.zeros(size, dtype=np.int32)]
        queue = [start]
        while queue:
            state = queue.pop(0)
            row = np.empty(size, dtype=np.int32)
            # Letters that no term has at these places lead where OTHER leads, so that comes first.
            for code in (self.OTHER, *sorted({letter for node, _ in state for letter in children[node]})):
                after: dict[int, int] = {}
                for node, errors in state:
                    if errors + 1 <= budget[node]:
                        after[node] = min(errors + 1, after.get(node, 99))
                    for letter, child in children[node].items():
                        cost = errors + (letter != code)
                        if cost <= budget[child]:
                            after[child] = min(cost, after.get(child, 99))
                after_state = closed(after)
                if after_state not in states:
                    states[after_state] = len(states)
                    queue.append(after_state)
                row[slice(None) if code == self.OTHER else code] = states[after_state]
            row[self.SKIP] = states[state]
            moves.append(row)
        self.moves = np.array(moves)
        self.distance = np.full(len(states), -1, dtype=np.int8)
        for state, number in states.items():
            found = [errors for node, errors in state if errors <= ends[node]]
            if found:
                self.distance[number] = min(found)

    def _letters(self, data: np.ndarray) -> np.ndarray:
        """The number of the letter that starts at each byte of UTF-8 text."""
        out = self.codes[data]
        if len(self.points):
            at = np.flatnonzero(data >= 0xC0)
            first = data[at].astype(np.int32)
            length = 2 + (first >= 0xE0) + (first >= 0xF0)
            point = first & (0x7F >> length)
            for more in range(1, 4):
                inside = length > more
                point[inside] = point[inside] << 6 | data[at[inside] + more] & 0x3F
            place = np.minimum(np.searchsorted(self.points, point), len(self.points) - 1)
            known = self.points[place] == point
            out[at[known]] = self.numbers[place[known]]
        return out

    def distances(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Errors between each word and the nearest term, -1 where no term is near enough."""
        out, letters = np.full(len(starts), -1, dtype=np.int8), self._letters(data)
        alive, state, at = np.arange(len(starts)), np.ones(len(starts), dtype=np.int32), starts
        while len(alive):
            state = self.moves[state, letters[at]]
            at = at + 1
            over = at == ends[alive]
            out[alive[over]] = self.distance[state[over]]
            keep = ~over & (state > 0)
            alive, state, at = alive[keep], state[keep], at[keep]
        return out


def _context(words: list[str], at: int) -> tuple[bool, bool]:
    """Whether the word at a place is reported speech, and whether it is aimed at somebody."""
    before, after = words[max(0, at - CONTEXT_WORDS) : at], words[at + 1 : at + 1 + CONTEXT_WORDS]
    near = [w.strip(".,;:!?()").lower() for w in before + after]
    opened = any(w.startswith(_QUOTES) for w in [*before, words[at]])
    closed = any(w.rstrip(".,;:!?").endswith(_QUOTES) for w in [words[at], *after])
    return opened and closed or any(w in REPORTING for w in near), any(w in ADDRESSING for w in near)


def count_terms(column: pa.Array, automaton: TermAutomaton) -> np.ndarray:
    """The ``FEATURES`` of each text, one row per text."""
    counts = np.zeros((len(column), len(FEATURES)))
    for row, end, data, offsets in document_groups(column):
        words = find_words(data, offsets)
        distance = automaton.distances(data, words.starts, words.ends)
        hits = np.flatnonzero(distance >= 0)
        for hit, doc in zip(hits, np.searchsorted(words.bounds, hits, side="right") - 1):
            low, high = max(words.bounds[doc], hit - CONTEXT_WORDS), min(words.bounds[doc + 1], hit + CONTEXT_WORDS + 1)
            spans = zip(words.starts[low:high], words.ends[low:high])
            quoted, addressed = _context([data[s:e].tobytes().decode() for s, e in spans], hit - low)
            counts[row + doc, 2 if quoted else 0 if distance[hit] == 0 else 1] += 1
            counts[row + doc, 3] += addressed and not quoted
        total = np.maximum(np.diff(words.bounds), 1)
        counts[row:end, 4] = np.minimum(1, 20 * counts[row:end, :2].sum(axis=1) / total)
    counts[:, :4] = np.minimum(np.log1p(counts[:, :4]), 2)
    return counts


@dataclass
class ToxicityModel:
    """A term automaton and the weights of what it counts, the intercept last."""

    automaton: TermAutomaton
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        total = count_terms(column, self.automaton) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def training_sample(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Ids and labels of at most ``rows`` abusive and ``rows`` other documents, chosen by a hash of the id."""
    known = training_labels(labels, "toxic").orderBy(F.xxhash64("doc_id"))
    return written(known.where("label = 1").limit(rows).union(known.where("label = 0").limit(rows)), "toxic-sample")


def learn_terms(known: DataFrame) -> tuple[str, ...]:
    """Words that mark the abusive ones among texts with a ``label``.

    Places count once for each word that precedes them, so copies of one
    document cannot make its words look abusive.
    """
    words = F.split(F.lower("text"), r"[\x20\x09-\x0D]+").alias("words")
    pairs = known.select("label", words).select("label", F.explode(F.arrays_zip(F.expr("slice(words, 2, size(words))").alias("word"), "words")))
    word = F.regexp_replace("col.word", r"^[^\p{L}]+|[^\p{L}]+$", "").alias("word")
    places = pairs.select("label", word, F.col("col.words").alias("before")).where("length(word) >= 4").distinct()
    counts = places.groupBy("word").agg(F.sum("label").alias("abusive"), F.sum(1 - F.col("label")).alias("other"))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    lift = F.col("abusive") / (F.col("other") + 1) * max(1, sizes.get(0, 0)) / max(1, sizes.get(1, 0))
    marked = counts.where((F.col("abusive") >= LEARNT_PLACES) & (lift >= LEARNT_LIFT))
    return tuple(sorted(r.word for r in marked.orderBy(F.desc("abusive"), "word").limit(LEARNT_TERMS).collect()))


def train_toxicity(documents: DataFrame, labels: DataFrame, terms: tuple[str, ...] = LEXICON) -> ToxicityModel:
    """A model learnt from at most ``TRAINING_ROWS`` documents of each kind that are not held out.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). Without labels every hit of the
    given terms counts for an insult.
    """
    prepare_text_session(documents.sparkSession)
    sample = F.broadcast(training_sample(labels))
    known = written(documents.select("doc_id", "text").join(sample, "doc_id").select("text", "label"), "toxic-texts")
    automaton = TermAutomaton(tuple(sorted({*terms, *learn_terms(known)})))
    shared = documents.sparkSession.sparkContext.broadcast(automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("label"), *map(pa.array, count_terms(batch.column("text"), shared.value).T)]
            yield pa.RecordBatch.from_arrays(columns, ["label", *FEATURES])

    counted = known.select("label", "text").mapInArrow(run, "label int, " + ", ".join(f"{name} double" for name in FEATURES))
    rows = np.array(counted.groupBy(*FEATURES, "label").count().collect(), dtype=float).reshape(-1, len(FEATURES) + 2)
    # What a hit means by itself, which rules where labels are few: text without hits, plain, misspelled and quoted hits.
    told = [[0, 0, 0, 0, 0, 0, 5], [0.7, 0, 0, 0, 0.2, 1, 5], [0, 0.7, 0, 0, 0.2, 1, 5], [0, 0, 0.7, 0, 0, 0, 5]]
    rows = np.vstack([rows, told])
    return ToxicityModel(automaton, fit_logistic(rows[:, :-2], rows[:, -2], rows[:, -1], ridge=0.1))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted``.

    NULL and empty texts have no hits. Ids may be NULL or repeated; other columns are ignored.
    """
    prepare_text_session(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = texts.mapInArrow(run, "doc_id long, score double")
    predicted = (F.col("score") >= REJECT_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, with all their columns, whose score stays below the limit."""
    prepare_text_session(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.value.scores(batch.column("text")) < REJECT_FROM))

    return documents.mapInArrow(run, documents.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from the terms it holds and how it uses them."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, train_toxicity(documents, read_table(spark, data_dir, "labels")))
