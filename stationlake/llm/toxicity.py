"""Toxicity as a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into symbols: insult, threat, target, negation,
reported speech or other. Small machines each follow one question: is somebody attacked,
is somebody addressed, is the attack denied, is it only reported? Their composition is one
transition table, and the state in which a clause ends names the pattern that it matches.
Every pattern has a weight, so "you are an idiot" can count for more than "nobody called
him an idiot" although both hold the same word.

Insults are learned as word beginnings that mark toxic documents, and the weights of the
patterns by logistic regression, both from a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.labelled import fit_logistic, labelled_sample

#: Labelled documents that the grammar is fitted on at most.
SAMPLE_DOCUMENTS = 6_000
#: Learned word beginnings at most; those with the strongest evidence stay.
LEARNED_STEMS = 2_000
#: A beginning is learned from this many toxic documents at least.
LEAST_DOCUMENTS = 5

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = "other", "insult", "threat", "target", "negation", "report"
#: Words known beforehand, in English, German, French and Spanish. Insults and threats are word beginnings.
INSULTS = ("idiot", "moron", "loser", "worthless", "stupid", "pathetic", "scum", "trash", "clown", "disgusting",
           "imbecile", "dumbass", "retard", "arschloch", "trottel", "connard", "abruti", "gilipollas", "imbécil")
THREATS = ("kill", "murder", "strangle", "umbringen", "töten", "égorger", "asesinar")
WORDS = {
    TARGET: "you your yours youre they them their he she him her du dich dir dein ihr euch sie tu te toi vous votre tú ti usted ustedes",
    NEGATION: "not never nobody none isn't aren't don't didn't nicht kein keine nie niemand pas jamais personne nunca nadie jamás",
    REPORT: "said says called calls claimed wrote quoted according reported sagte nannte schrieb laut dit appelé écrit selon dijo llamó escribió según",
}
_WORD = re.compile(r"[^\W\d_](?:[\w']*\w)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
#: Usual length of a clause.
CLAUSE_CHARACTERS = 100
_NEAR = 4

#: Each machine: its start, and the next state for (state, symbol); a pair that isn't listed keeps the state.
ATTACK = ("none", {("none", INSULT): "insult", ("none", THREAT): "threat", ("insult", THREAT): "threat"})
ADDRESS = ("nobody", {("nobody", TARGET): "somebody"})
REPORTED = ("direct", {("direct", REPORT): "reported", ("direct", INSULT): "final", ("direct", THREAT): "final"})
#: A negation reaches the next few words; what is attacked within reach is denied.
DENIAL = (0, {(n, s): (_NEAR if s == NEGATION else "denied" if s in (INSULT, THREAT) and n else max(n - 1, 0))
              for n in range(_NEAR + 1) for s in (OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT)})


def compose(*machines) -> tuple[dict, list[tuple]]:
    """One transition table for machines that read the same symbols, and the states it numbers."""
    states, table, todo = [tuple(start for start, _ in machines)], {}, deque([0])
    while todo:
        k = todo.popleft()
        for symbol in (OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT):
            after = tuple(steps.get((s, symbol), s) for s, (_, steps) in zip(states[k], machines))
            if after not in states:
                states.append(after)
                todo.append(len(states) - 1)
            table[k, symbol] = states.index(after)
    return table, states


TABLE, STATES = compose(ATTACK, ADDRESS, REPORTED, DENIAL)


def _lower(text: str) -> str:
    """Lower case without moving any character: the few that would become two stay."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _pattern(state: tuple) -> str | None:
    attack, address, reported, denial = state
    if attack == "none":
        return None
    manner = "denied" if denial == "denied" else "reported" if reported == "reported" else "direct"
    return f"{manner} {attack} at {address}"


PATTERNS = sorted({p for p in map(_pattern, STATES) if p})
_PATTERN_OF = [PATTERNS.index(p) if (p := _pattern(s)) else -1 for s in STATES]
#: Weights before any label is seen: direct attacks count, denied and reported ones hardly.
_PRIOR = np.array([{"direct": 5.0, "reported": 0.5, "denied": 0.3}[p.split()[0]] + ("somebody" in p) for p in PATTERNS] + [-0.2, -3.0])


@dataclass(frozen=True)
class Grammar:
    """Word beginnings with their symbol, and the weights of the patterns, of length and the bias."""

    stems: dict[str, str]
    weights: tuple[float, ...] = tuple(_PRIOR)

    def matcher(self) -> _Matcher:
        return _Matcher(self)


class _Matcher:
    """Finds attacking clauses in texts, inside a task."""

    def __init__(self, grammar: Grammar):
        import ahocorasick

        self._weights, self._stems = np.array(grammar.weights), grammar.stems
        self._lengths = sorted({len(s) for s in grammar.stems})
        self._plain = {w: symbol for symbol, words in WORDS.items() for w in words.split()}
        self._finder = ahocorasick.Automaton()
        for stem in grammar.stems:
            self._finder.add_word(stem, len(stem))
        self._finder.make_automaton()

    def clauses(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, end, pattern) of every clause with an attack. Clauses without an insult or
        threat match no pattern, so only those around one are read word by word."""
        text, found, done = _lower(text or ""), [], 0
        for last, length in self._finder.iter(text):
            first = last - length + 1
            if first < done or first and (text[first - 1].isalnum() or text[first - 1] == "_"):
                continue
            start = max(text.rfind(end, done, first) for end in ".!?;:\n") + 1 or done
            end = _CLAUSE_END.search(text, last + 1)
            done, state = end.end() if end else len(text), 0
            for word in _WORD.findall(text, start, done):
                state = TABLE[state, self._symbol(word)]
            if _PATTERN_OF[state] >= 0:
                found.append((start, done, _PATTERN_OF[state]))
        return found

    def _symbol(self, word: str) -> str:
        if symbol := self._plain.get(word):
            return symbol
        return next((self._stems[word[:n]] for n in self._lengths if word[:n] in self._stems), OTHER)

    def features(self, text: str | None) -> np.ndarray:
        """How often each pattern occurs and how long the text is, both on a logarithmic scale,
        and a one for the bias. One attack says less about a long text than about a short one."""
        counts = np.bincount([p for *_, p in self.clauses(text)], minlength=len(PATTERNS))
        return np.array([*np.log1p(counts), np.log1p(len(text or "") / CLAUSE_CHARACTERS), 1.0])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.features(text) @ self._weights)))


def fit_grammar(docs: DataFrame, labels: DataFrame, folds: int, fold: int, size: int = SAMPLE_DOCUMENTS) -> Grammar:
    """Learn insults and pattern weights from at most ``size`` labelled documents (label
    ``toxic``), none of them from the held-out ``fold``. Without labels the grammar falls
    back on its own words and weights."""
    sample = labelled_sample(docs, labels, "toxic", folds, fold, size)
    known = dict.fromkeys(INSULTS, INSULT) | dict.fromkeys(THREATS, THREAT)
    grammar = Grammar(known | dict.fromkeys(_learned_stems(sample), INSULT))

    def features(batches):
        matcher = grammar.matcher()
        for batch in batches:
            rows = [matcher.features(t).tolist() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["label"]], names=["x", "label"])

    rows = sample.select("text", F.col("label").cast("int")).mapInArrow(features, "x array<double>, label int").collect()
    if not rows:
        return grammar
    x, y = np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows])
    return Grammar(grammar.stems, tuple(fit_logistic(x, y, _PRIOR)))


def _learned_stems(sample: DataFrame) -> list[str]:
    """Shortest word beginnings that are much more frequent in toxic documents than elsewhere."""

    def counts(batches):
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                words = set(_WORD.findall((text or "").lower()))
                found[label].update({w[:n] for w in words for n in range(4, min(len(w), 8) + 1)})
        stems = list(found[0] | found[1])
        for i in range(0, len(stems), 10_000):
            some = stems[i:i + 10_000]
            yield pa.RecordBatch.from_pydict({"stem": some, "toxic": [found[1][s] for s in some], "clean": [found[0][s] for s in some]})

    sums = (sample.select("text", F.col("label").cast("int")).mapInArrow(counts, "stem string, toxic long, clean long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    totals = sample.agg(F.avg("label")).first()[0] or 0.1
    # How surprising the toxic share is, against the share among all documents.
    evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean")) / F.lit(totals))
    strong = sums.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") > 9 * F.col("clean")) & (evidence > 11))
    rows = strong.orderBy(evidence.desc(), "stem").limit(LEARNED_STEMS).collect()
    kept: set[str] = set()
    for stem in sorted((r["stem"] for r in rows), key=len):
        if not any(stem[:n] in kept for n in range(4, len(stem))):
            kept.add(stem)
    return sorted(kept)


def toxicity(text: Column | str, grammar: Grammar) -> Column:
    """Probability between 0 and 1 that a whole text is toxic; null and empty texts match nothing."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = grammar.matcher()
        for texts in batches:
            yield pd.Series([matcher.score(t) for t in texts], dtype=float)

    return score(text)


def toxic_clauses(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """One row per attacking clause: doc_id, start and end in the text, clause and pattern."""

    def find(batches):
        matcher = grammar.matcher()
        for batch in batches:
            rows = [(d, a, b, t[a:b], PATTERNS[p]) for d, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                    for a, b, p in matcher.clauses(t)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["doc_id", "start", "end", "clause", "pattern"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, start long, end long, clause string, pattern string")
