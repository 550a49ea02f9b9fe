"""Toxicity scores from a learned lexicon that is matched despite misspellings.

The lexicon holds word beginnings that are far more common in toxic examples.
Its trie is intersected with the automata of all words within one edit of an
entry; the product automaton is built state by state as words need it, and most
words leave it after two or three letters. Each match is weighed by how toxic
the examples with such a match are: apart for exact and misspelled ones, and for
those in a window of words with quotation marks or words of reporting.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.text import stored

QUOTED = re.compile(r"[\"“”„«»‹›]|^(?:said|says|called|quoted|wrote|dit|écrit|sagte|schrieb|dijo|escribió)\b")
STEM_LENGTHS = range(4, 10)
WINDOW = 6  # words on each side of a match that tell a quotation from abuse
KNOWN_WORDS = 500_000  # words remembered by a task before it starts afresh


def word_list(text: str | None) -> list[str]:
    return (text or "").lower().split()


def core(word: str) -> str:
    """A word without leading punctuation."""
    return word.lstrip("\"'“”„«»‹›([{<*_-.,;:!?¿¡#$%&|")


class FuzzyTrie:
    """Finds the lexicon entry that a word starts with, allowing one edit.

    A state is a set of trie nodes, each with the edits used to reach it. States
    and the steps between them are computed once and looked up from then on.
    """

    def __init__(self, entries: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.entry: dict[int, int] = {}
        for number, entry in enumerate(entries):
            node = 0
            for char in entry:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            self.entry[node] = number
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple[int, int] | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, members: set[tuple[int, int]]) -> int:
        members = members | {(child, 1) for node, edits in members if not edits for child in self.children[node].values()}  # a letter left out
        key = frozenset(m for m in members if not (m[1] and (m[0], 0) in members))
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            self.found.append(min(((edits, self.entry[node]) for node, edits in key if node in self.entry), default=None))
        return self.states[key]

    def _step(self, state: int, char: str) -> int:
        after = set()
        for node, edits in self.members[state]:
            if char in self.children[node]:
                after.add((self.children[node][char], edits))
            if not edits:
                after.add((node, 1))  # a letter too many
                after.update((child, 1) for child in self.children[node].values())  # another letter
        self.steps[state][char] = self._state(after)
        return self.steps[state][char]

    def match(self, word: str) -> tuple[int, int] | None:
        """``(edits, entry)`` with the fewest edits, or None."""
        state, best = self.start, None
        for char in word:
            state = self.steps[state].get(char, -1) if char in self.steps[state] else self._step(state, char)
            here = self.found[state]
            if here and (best is None or here < best):
                best = here
            if not self.members[state] or best and not best[0]:
                break
        return best


@dataclass
class ToxicityModel:
    """A lexicon, the weight of each kind of match with each entry, and the coefficients of the score."""

    entries: list[str]
    weights: dict[tuple[int, int, bool], float] = field(default_factory=dict)
    coefficients: list[float] = field(default_factory=lambda: [-2.0, 1.0, 0.0, 0.0])

    def __post_init__(self):
        self.trie = FuzzyTrie(self.entries)
        self.known: dict[str, tuple[int, int] | None] = {}

    def matches(self, text: str | None) -> list[tuple[int, int, bool]]:
        """``(entry, edits, quoted)`` of every match in the whole text."""
        words = word_list(text)
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = self.trie.match(core(word))
        out = []
        for at, hit in enumerate(map(self.known.__getitem__, words)):
            if hit:
                around = words[max(0, at - WINDOW) : at + WINDOW + 1]
                out.append((hit[1], hit[0], any(map(QUOTED.search, around))))
        return out

    def features(self, matches: list[tuple[int, int, bool]]) -> list[float]:
        """1, the sum and the largest of the different matches' weights, and the share of quoted matches."""
        weights = [self.weight(m) for m in set(matches)]
        quoted = sum(m[2] for m in matches) / len(matches) if matches else 0.0
        return [1.0, min(sum(weights), 20.0), max(weights, default=0.0), quoted]

    def weight(self, match: tuple[int, int, bool]) -> float:
        """Matches in quotations that no example shows count half."""
        entry, edits, quoted = match
        return self.weights.get(match, self.weights.get((entry, edits, False), 0.0) / 2 if quoted else 0.0)

    def score(self, text: str | None) -> float:
        z = sum(a * b for a, b in zip(self.coefficients, self.features(self.matches(text))))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _stems(text: str | None) -> set[str]:
    return {word[:n] for word in map(core, set(word_list(text))) for n in STEM_LENGTHS if len(word) >= n and word[:n].isalpha()}


def _counted(examples: DataFrame, found) -> DataFrame:
    """In how many toxic and other examples each string occurs that ``found`` returns for a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter((x, toxic) for toxic, text in zip(*(c.to_pylist() for c in batch.columns)) for x in found(text))
            columns = [pa.array([k for k, _ in counts], pa.string()), pa.array([t for _, t in counts], pa.int32()), pa.array(list(counts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "toxic", "n"])

    counted = examples.select("toxic", "text").mapInArrow(run, "key string, toxic int, n long")
    return counted.groupBy("key").agg(*[F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0)).alias(name) for name, label in (("bad", 1), ("good", 0))])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 5_000, min_odds: float = 15.0) -> ToxicityModel:
    """Learn lexicon, weights and coefficients from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows without either are
    skipped), ``docs`` has ``doc_id`` and ``text``. At most ``max_examples`` of
    each label are used, chosen by a hash of their id; this also bounds the lexicon,
    which keeps every telling entry. Without toxic examples
    the lexicon is empty and every text gets the same low score.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for label in (0, 1)]
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "text"))
    sizes = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    n_bad, n_good = sizes.get(1, 0), sizes.get(0, 0)
    odds = lambda bad, good: ((bad + 0.5) / (n_bad + 1)) / ((good + 0.5) / (n_good + 1))

    least = max(5, n_bad // 200)
    common = _counted(examples.where("toxic = 1"), _stems).where(F.col("bad") >= least)
    candidates = set(row["key"] for row in common.select("key").collect())
    counts = _counted(examples, lambda text: _stems(text) & candidates).collect()
    # Two more clean examples are supposed to hold each entry, so that a few chance finds don't make one.
    telling = [row for row in counts if odds(row["bad"], row["good"] + 2) >= min_odds]
    entries: list[str] = []
    entries_found, beginnings = set(), set()  # the entries, and all that they begin with
    for row in sorted(telling, key=lambda r: (-r["bad"] * math.log(odds(r["bad"], r["good"])), -len(r["key"]), r["key"])):
        parts = {row["key"][:n] for n in range(1, len(row["key"]) + 1)}
        if row["key"] not in beginnings and parts.isdisjoint(entries_found):
            entries.append(row["key"])
            entries_found.add(row["key"])
            beginnings |= parts

    model = ToxicityModel(entries)
    kinds = _counted(examples, lambda text: {f"{e} {d} {q:d}" for e, d, q in model.matches(text)}).collect()
    for row in kinds:
        entry, edits, quoted = map(int, row["key"].split())
        model.weights[entry, edits, bool(quoted)] = max(0.0, math.log(odds(row["bad"], row["good"])))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.features(model.matches(text)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "x"])

    rows = examples.select("toxic", "text").mapInArrow(featured, "toxic int, x array<double>").collect()
    if n_bad and n_good:
        x, y = np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])
        model.coefficients = _logistic(x, y, np.where(y == 1, 1.0, usable.where("toxic = 0").count() / n_good)).tolist()
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by Newton's method; ``weight`` restores the shares of labels that sampling changed."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta = beta + np.linalg.solve(hessian, x.T @ (weight * (y - p)) - ridge * beta)
    return beta


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` from 0 to 1 for every row; null and empty texts get the score of a text without matches."""
    parts = (model.entries, model.weights, model.coefficients)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*parts)
        for batch in batches:
            scores = pa.array([own.score(text) for text in batch.column(1).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
