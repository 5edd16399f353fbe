"""Scores toxicity with a learned lexicon that tolerates misspellings.

The lexicon holds word beginnings that toxic training texts use and clean ones
do not. It is kept as a trie. A Levenshtein automaton that accepts one edit is
walked together with the trie; the states of both are merged into one
deterministic automaton that grows as words ask for it. Every term found is
read in its context: a term that stands in quotation marks or is being reported
counts as quoted, others count as abuse, and a small logistic model weighs them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.learning import fit_logistic, fold, labelled_sample

WORD = re.compile(r"[^\W_]+(?:[*@$!'’][^\W_]+)*")
QUOTES = set("\"'“”„«»‘’`")
#: Words that introduce somebody else's words, in the languages of the corpus.
REPORTING = {
    "quote", "quoted", "quotes", "said", "says", "word", "words", "term", "called", "cite",
    "dit", "mot", "citation", "sagte", "wort", "zitat", "dijo", "palabra", "cita",
}
CONTEXT = 3
SHORTEST_FUZZY = 5


class LexiconAutomaton:
    """Recognises words that begin with a lexicon term, exactly or with one edit.

    A state is the set of (trie node, edits so far) that the letters read can
    reach. Its successors are computed once and then looked up.
    """

    def __init__(self, exact: set[str], fuzzy: set[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[bool, bool]] = [(False, False)]
        for term in sorted(exact | fuzzy):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append((False, False))
                node = self.children[node][letter]
            self.ends[node] = (term in exact, term in fuzzy)
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.accepts: list[int] = []
        self.members: list[frozenset] = []
        self.start = self._state({(0, 0)})

    def _state(self, members: set[tuple[int, int]]) -> int:
        """Number of the state; a skipped term letter costs one edit and reads nothing."""
        members = members | {(child, 1) for node, edits in members if not edits for child in self.children[node].values()}
        key = frozenset(m for m in members if not (m[1] and (m[0], 0) in members))
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            exact = any(not edits and self.ends[node][0] for node, edits in key)
            fuzzy = any(edits and self.ends[node][1] for node, edits in key)
            self.accepts.append(2 if exact else 1 if fuzzy else 0)
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached |= {(child, 1) for child in self.children[node].values()}
        self.moves[state][letter] = found = self._state(reached) if reached else -1
        return found

    def match(self, word: str) -> int:
        """2 for an exact term at the word's beginning, 1 for one with an edit, 0 for none."""
        state, best, moves = self.start, 0, self.moves
        for letter in word:
            known = moves[state].get(letter)
            state = self._move(state, letter) if known is None else known
            if state < 0:
                break
            if self.accepts[state] > best:
                best = self.accepts[state]
                if best == 2:
                    break
        return best


@dataclass
class ToxicityModel:
    exact: set[str] = field(default_factory=set)
    fuzzy: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=lambda: np.array([[0.0]] * 6 + [[-4.0]]))

    def __post_init__(self):
        self.automaton = LexiconAutomaton(self.exact, self.fuzzy)

    def __reduce__(self):
        return ToxicityModel, (self.exact, self.fuzzy, self.weights)

    def features(self, text: str | None) -> list[float]:
        """Whether and how often terms occur: exact abuse, misspelled abuse, quoted terms."""
        text = text or ""
        lowered = text.lower()
        words = WORD.findall(lowered)
        match = self.automaton.match
        kinds = {word: kind for word in set(words) if (kind := match(word))}
        counts = [0, 0, 0]
        if kinds:
            spots = list(WORD.finditer(lowered))
            for place, spot in enumerate(spots):
                kind = kinds.get(spot[0])
                if kind:
                    before = spots[max(0, place - CONTEXT) : place]
                    marks = {lowered[spot.start() - 1 : spot.start()], lowered[spot.end() : spot.end() + 1]}
                    quoted = marks <= QUOTES or any(word[0] in REPORTING for word in before)
                    counts[2 if quoted else 2 - kind] += 1
        return [float(c > 0) for c in counts] + [min(np.log1p(c), 3.0) for c in counts]

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        sums = np.array([self.features(text) for text in texts]) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(sums[:, 0], -30, 30)))


def beginnings(text: str, least: int = 4, longest: int = 12) -> set[str]:
    """First letters of the text's words, in all lengths from ``least`` to ``longest``."""
    return {word[:n] for word in set(WORD.findall(text.lower())) for n in range(least, min(len(word), longest) + 1)}


def telling(toxic: list[str], clean: list[str], share: float, among: set[str] | None = None) -> dict[str, int]:
    """Beginnings that at least ``share`` of the toxic texts (three or more) have and hardly any clean text has."""
    bad = Counter(b for text in toxic for b in beginnings(text) if among is None or b in among)
    common = {b: n for b, n in bad.items() if n >= max(3, share * len(toxic))}
    good = Counter(b for text in clean for b in beginnings(text) if b in common)
    return {b: n for b, n in common.items() if n * len(clean) > 20 * (good[b] + 0.5) * len(toxic)}


def learn_lexicon(toxic: list[str], clean: list[str], share: float = 0.02) -> set[str]:
    """Word beginnings that mark toxic texts, found in one half of the texts and confirmed in the other.

    Of beginnings that continue each other, the longest that covers nearly as many texts as the shortest is kept.
    """
    marks = telling(toxic[::2], clean[::2], share)
    marks = {b: marks[b] for b in telling(toxic[1::2], clean[1::2], share / 2, set(marks))}
    roots = [b for b in marks if not any(b[:n] in marks for n in range(1, len(b)))]
    return {
        max((b for b in marks if b.startswith(root) and marks[b] >= 0.9 * marks[root]), key=lambda b: (len(b), b))
        for root in roots
    }


def train_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Learns the terms, then which of them may be misspelled without touching clean texts, then the weights.

    Labelled texts seldom misspell or quote a term. So each toxic text is also
    learned as if its terms were misspelled (still toxic) and as if they were quoted (not toxic).
    """
    toxic, clean = ([text for text, label in sample if label == wanted] for wanted in (1, 0))
    terms = learn_lexicon(toxic, clean)
    uses = Counter(word for text in clean for word in set(WORD.findall(text.lower())))
    fuzzy = set()
    for term in terms:
        alone = LexiconAutomaton(set(), {term})
        if len(term) >= SHORTEST_FUZZY and sum(n for w, n in uses.items() if alone.match(w)) <= 0.002 * len(clean):
            fuzzy.add(term)
    model = ToxicityModel(terms, fuzzy)
    if terms and toxic and clean:
        found = np.array([model.features(text) for text, _ in sample])
        labels = np.array([label for _, label in sample], float)
        plain = found[(labels == 1) & (found[:, 0] > 0)] * [1, 0, 0, 1, 0, 0]
        rows = np.vstack([found, np.roll(plain, 1, axis=1), np.roll(plain, 2, axis=1)])
        labels = np.concatenate([labels, np.ones(len(plain)), np.zeros(len(plain))])
        model.weights = fit_logistic(rows, labels[:, None], rounds=600)
    return model


def score_toxicity(model: ToxicityModel):
    """A function of a text column that gives the probability of toxicity; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()), pa.float64())

    return F.arrow_udf(score, "double")


def document_toxicity_job(spark: SparkSession, data_dir: str, per_label: int = 2000) -> DataFrame:
    """Toxicity score of every document; one fifth of the labelled ones is held out from training.

    At most ``per_label`` documents of each label are learned from.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    sample = labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), per_label)
    scored = docs.select("doc_id", held_out.alias("held_out"), score_toxicity(train_toxicity(sample))("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
