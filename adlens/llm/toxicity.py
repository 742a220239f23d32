"""Toxicity from a weighted grammar of insults and threats, clause by clause.

Small transducers read a clause one after the other.  The first gives each word
or mark a part: insult, threat, target, negation, reporting verb, pause, quote,
or none.  The next two mark the parts that a negation covers (the few words
after it, or just before it, up to a pause) and those that a report covers (the
quoted words; without quotes what follows the verb, or the phrase before "she
said").  The last turns every insult or threat into a match of a kind.  So "you
idiot, never do that" is an insult and "never an idiot" is a negated one.
Weights of words and of kinds of match are learnt from labelled documents; words
that occur only in harmless clauses never count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.labelled import fold, labelled_texts
from adlens.llm.words import groups

SAMPLE = 15_000  # labelled documents to learn from, at most
STEMS = range(4, 9)  # lengths of word beginnings that may be entries
MOST_ENTRIES = 20_000
DOUBT = math.log(1000)  # evidence needed beyond what chance gives the best of all stems

# Words that open the parts of a clause besides the learnt insults, in English, German, French and Spanish.
THREATS = {
    stem + ending
    for stem, endings in {
        "kill": ("", "s", "ed", "ing"),
        "hurt": ("", "s", "ing"),
        "shoot": ("", "s", "ing"),
        "stab": ("", "s", "bed", "bing"),
        "strangl": ("e", "es", "ed", "ing"),
        "umbring": ("e", "en", "st", "t"),
        "töte": ("", "n", "st", "t"),
        "erschieß": ("e", "en", "t"),
        "tuer": ("", "ai", "a", "ons", "ont"),
        "frapp": ("e", "er", "erai", "era", "erons"),
        "mat": ("ar", "aré", "ará", "aremos"),
        "golpe": ("ar", "aré", "ará", "aremos"),
    }.items()
    for ending in endings
}
TARGETS = {"you", "your", "he", "she", "they", "him", "her", "them", "du", "dich", "dir", "ihr", "euch", "tu", "toi", "vous", "te", "tú", "usted", "ustedes", "vosotros"}
NEGATIONS = {"not", "never", "no", "isn't", "don't", "nicht", "kein", "keine", "nie", "ne", "pas", "jamais", "nunca", "jamás"}
REPORTS = {"said", "says", "wrote", "writes", "called", "quoted", "sagte", "schrieb", "nannte", "dit", "écrit", "dijo", "escribió"}

MARKS = dict.fromkeys(",:–—()", "pause") | dict.fromkeys('"“”„«»', "quote")
AHEAD, BEHIND = 4, 2  # words that a negation covers after and before itself

WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
WORDS_AND_MARKS = re.compile(WORDS.pattern + "|[" + "".join(map(re.escape, MARKS)) + "]")
CLAUSE_ENDS = re.compile(r"[.!?;\n]+")


def entries(word: str) -> list[str]:
    """The lexicon entries that fit a word: itself, and its beginnings, marked with a hyphen."""
    return [word, *[word[:k] + "-" for k in STEMS if k < len(word)]]


OPEN, TARGETED, NEGATED, REPORTED = range(4)
KINDS = [f"{part} {state}" for part in ("insult", "threat") for state in ("open", "targeted", "negated", "reported")]


def negated(parts: list[str], reach: int) -> list[bool]:
    """Which parts stand at most ``reach`` words after a negation, with no pause between."""
    left, covered = 0, []
    for part in parts:
        covered.append(left > 0)
        left = reach if part == "negation" else 0 if part == "pause" else left - (part != "quote")
    return covered


def reported(parts: list[str], denied: list[bool]) -> list[bool]:
    """Which parts are what somebody else said; a denied report ("I never said") reports nothing."""
    verbs = [part == "report" and not no for part, no in zip(parts, denied)]
    if not any(verbs):
        return verbs
    if "quote" in parts:
        return [marks % 2 == 1 for marks in accumulate(part == "quote" for part in parts)]
    covered = list(accumulate(verbs, or_))
    here = following = False  # does this phrase hold a reporting verb, and the one after it
    for i in reversed(range(len(parts))):
        if parts[i] == "pause":
            here, following = False, here
        here |= verbs[i]
        covered[i] |= following
    return covered


class Grammar:
    """The composed transducers with their weights.

    ``lexicon`` maps words and word beginnings to the log-odds that a text with
    such a word is toxic; ``kinds`` holds a constant and a weight for each of ``KINDS``.
    """

    def __init__(self, lexicon: dict[str, float], kinds: np.ndarray | None = None):
        self.lexicon, self.kinds = lexicon, kinds
        self.openers = {s.rstrip("-")[:4] for s in lexicon} | {t[:4] for t in THREATS}

    def part(self, word: str) -> tuple[str, float]:
        """First transducer: the part of a word or mark in a clause, and its weight."""
        weight = max([self.lexicon.get(e, 0.0) for e in entries(word)]) if word[:4] in self.openers else 0.0
        if word in THREATS:
            return "threat", weight or 1.0
        if weight:
            return "insult", weight
        if word in TARGETS:
            return "target", 0.0
        if word in NEGATIONS:
            return "negation", 0.0
        return ("report" if word in REPORTS else MARKS.get(word, "")), 0.0

    def matches(self, clause: str, found: np.ndarray) -> None:
        """Last transducer: add the weights of a clause's matches by kind."""
        read = [self.part(word) for word in WORDS_AND_MARKS.findall(clause)]
        if not any(weight for _, weight in read):
            return
        parts = [part for part, _ in read]
        after, before = negated(parts, AHEAD), negated(parts[::-1], BEHIND)[::-1]
        told, aimed = reported(parts, after), "target" in parts
        for i, (part, weight) in enumerate(read):
            if weight:
                state = REPORTED if told[i] else NEGATED if after[i] or before[i] else TARGETED if aimed else OPEN
                found[4 * (part == "threat") + state] += weight

    def read(self, text: str | None) -> np.ndarray:
        """Weight of the matches of each kind in a whole text for every hundred words, damped."""
        found = np.zeros(len(KINDS))
        text = (text or "").lower()
        words = WORDS.findall(text)
        if not self.openers.isdisjoint([w[:4] for w in words]):
            for clause in CLAUSE_ENDS.split(text):
                self.matches(clause, found)
        return np.log1p(100 * found / (len(words) + 20))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.kinds[0] + float(self.kinds[1:] @ self.read(text))))))


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, from rows (``text``, ``label``).

    An entry's share of toxic texts must exceed the overall share by more than
    chance explains, given how many entries are tried.
    """

    def count(batches):
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(WORDS.findall((text or "").lower()))
                seen[label].update({e for w in words for e in entries(w)} | {""})
        stems = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([seen[1][s] for s in stems], pa.int64()), pa.array([seen[0][s] for s in stems], pa.int64())], ["stem", "toxic", "clean"])

    counts = texts.select("text", "label").mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.where("toxic > 1 or stem = ''").persist()
    overall, tried = counts.where("stem = ''").first(), counts.count()
    if not overall or not overall.toxic:
        counts.unpersist()
        return {}
    base = (overall.toxic + 0.5) / (overall.toxic + overall.clean + 1)
    n, share = F.col("toxic") + F.col("clean"), (F.col("toxic") - 0.25) / (F.col("toxic") + F.col("clean"))
    evidence = n * (share * F.log(share / base) + (1 - share) * F.log((1 - share) / (1 - base)))
    weight = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - math.log(base / (1 - base))
    chosen = counts.where((F.col("stem") != "") & (share > 0.6) & (evidence > math.log(tried + 1) + DOUBT)).select("stem", weight.alias("weight"))
    found = {r.stem: r.weight for r in chosen.orderBy(F.desc("weight"), "stem").limit(MOST_ENTRIES).collect()}
    counts.unpersist()
    return found


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Fit a constant and the weights of a few columns by Newton's method; no kind of match lowers a score."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    w[1:] = np.maximum(w[1:], 0)
    return w


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", learn: Column | None = None, sample: int = SAMPLE) -> Grammar:
    """Learn a grammar from about ``sample`` labelled documents at most.

    One half of them gives the lexicon, the other the weights of the kinds of
    match, so that these reflect how entries do on texts they were not drawn
    from.  Without toxic examples every text scores 0.
    """
    texts = labelled_texts(docs, labels, label, F.lit(True) if learn is None else learn, sample)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(3)) < 2
    grammar = Grammar(learn_lexicon(texts.where(half)))

    def read(batches):
        for batch in batches:
            found = np.array([grammar.read(t) for t in batch.column(0).to_pylist()]).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, found.T)], ["label", *[f"k{i}" for i in range(len(KINDS))]])

    rows = texts.where(~half).select("text", "label").mapInArrow(read, "label int, " + ", ".join(f"k{i} double" for i in range(len(KINDS)))).toPandas()
    rows = rows.sort_values(list(rows.columns)).to_numpy()
    if not grammar.lexicon:
        return Grammar({}, np.array([-30.0, *[0.0] * len(KINDS)]))
    if not rows[:, 0].any():  # nothing to weigh the kinds by
        return Grammar(grammar.lexicon, np.array([-3.0, *[2.0] * len(KINDS)]))
    kinds = _logistic(rows[:, 1:], rows[:, 0])
    # A kind that no example shows counts like an open match.
    kinds[1:] = np.where(rows[:, 1:].any(axis=0), kinds[1:], kinds[1])
    return Grammar(grammar.lexicon, kinds)


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``, from its whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def run(batches):
        for batch in batches:
            for a, b in groups(batch.column(1)):
                part = batch.slice(a, b - a)
                scores = [shared.value.score(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_clean(docs: DataFrame, grammar: Grammar, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            for a, b in groups(batch.column(at)):
                part = batch.slice(a, b - a)
                yield part.filter(pa.array([shared.value.score(t) < limit for t in part.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


__all__ = ["Grammar", "fit", "fold", "keep_clean", "learn_lexicon", "score"]
