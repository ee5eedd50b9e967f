"""Toxicity scores: abusive terms, also misspelled, weighed by whether they are quoted."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.staging import Staging

MARKS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] == "M")
# Letters with the combining marks that stand on or between them.  No mark is ASCII, so most words end without
# a search through all marks, which takes far longer than the letters.
WORD = re.compile(rf"[^\W\d_]+(?:(?=[^\x00-\x7f])[{MARKS}]+[^\W\d_]*)*")
TRAINING_ROWS, LEAST_CONTEXTS = 30_000, 3
FUZZY_LENGTH = 5
WINDOW = 60
QUOTES = re.compile("[\"“”„«»‘’]|(?<!\\w)'|'(?!\\w)")
REPORTING = re.compile(r"(?i)\b(?:said|says|called|quote[sd]?|the word|the term|so-called|wrote|writes|slur)\b")


class _State(dict):
    """Places in a lexicon's trie, with the state that each next letter leads to; None where no term can follow."""

    __slots__ = ("places", "follow")

    def __init__(self, places: frozenset, follow: Callable[[frozenset, str], _State | None]):
        super().__init__()
        self.places, self.follow = places, follow

    def __missing__(self, letter: str) -> _State | None:
        after = self[letter] = self.follow(self.places, letter)
        return after


class LexiconAutomaton:
    """Accepts the words within one edit of a lexicon's terms; two neighbouring letters swapped are one edit.

    It is the Levenshtein automaton of one edit run along the trie of all terms at once.  A state is the
    set of (trie node, edits, owed letter) that the letters so far can reach; a letter is owed between the
    two of a swap.  States and steps are built when first needed.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.terms[node] = term
        self.states: dict[frozenset, _State] = {}
        self.start = self._state({(0, 0, "")})

    def _state(self, places: set[tuple[int, int, str]]) -> _State | None:
        """The state of these places and of those reached by leaving out the term's next letter."""
        closed = frozenset(places | {(c, 1, "") for n, e, _ in places if e == 0 for c in self.children[n].values()})
        if closed and closed not in self.states:
            self.states[closed] = _State(closed, self._step)
        return self.states.get(closed)

    def forget(self) -> None:
        """Drop the states built so far; those still needed are built again."""
        for state in self.states.values():
            state.clear()
        self.states = {self.start.places: self.start}

    def _step(self, places: frozenset, letter: str) -> _State | None:
        reached = set()
        for node, edits, owed in places:
            if owed:
                if letter == owed:
                    reached.add((node, 1, ""))
                continue
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits, ""))
            if edits == 0:
                reached.add((node, 1, ""))
                for skipped, child in self.children[node].items():
                    reached.add((child, 1, ""))
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1, skipped))
        return self._state(reached)

    def match(self, word: str, short: bool = False) -> tuple[str, int] | None:
        """The nearest term and its distance, long terms first; short terms must match exactly unless ``short``."""
        state = self.start
        for letter in word:
            if (state := state[letter]) is None:
                return None
        ends = [(e, len(self.terms[n]) < FUZZY_LENGTH, self.terms[n]) for n, e, owed in state.places if n in self.terms and not owed]
        edits, _, term = min((x for x in ends if short or x[0] == 0 or not x[1]), default=(0, False, None))
        return (term, edits) if term else None

    def find(self, token: str) -> list[tuple[int, int, str, int]]:
        """Where terms stand in a text without blanks: start, end, term and distance, nearest terms first.

        Besides its words, two words around a single digit or symbol are read as one, since that sign may
        stand for a letter or split a term; more signs would be more than one edit.
        """
        word = token.strip(punctuation)
        if word.isalpha():
            if not (hit := self.match(word, short=True)):
                return []
            start = token.index(word)
            return [(start, start + len(word), *hit)]
        words = [w.span() for w in WORD.finditer(token)]
        spans = [(i, i, start, end) for i, (start, end) in enumerate(words)]
        spans += [(i, i + 1, one[0], other[1]) for i, (one, other) in enumerate(pairwise(words)) if other[0] == one[1] + 1]
        hits = [(*span, *hit) for span in spans if (hit := self.match(token[span[2] : span[3]], short=True))]
        found, used = [], set()
        for first, last, *hit in sorted(hits, key=lambda h: (h[5], len(h[4]) < FUZZY_LENGTH, h[0])):
            if not used & {first, last}:
                used |= {first, last}
                found.append(tuple(hit))
        return found


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["label"]].assign(words=[WORD.findall((text or "").lower()) for text in batch["text"]])


def learn_terms(texts: DataFrame) -> DataFrame:
    """Terms that mark toxic texts: columns term, toxic and weight (log odds).

    ``texts`` has doc_id, text and label.  A term must stand after many different words, so words that
    only occur in copies of one text do not count, and mostly in toxic texts.  All such terms are kept; the
    number of texts bounds them.
    """
    after = F.transform("words", lambda w, i: F.struct(w.alias("term"), F.when(i > 0, F.xxhash64(F.col("words")[i - 1])).otherwise(0).alias("before")))
    found = texts.select("label", "text").mapInPandas(_split, "label int, words array<string>").select("label", F.explode(after).alias("w"))
    contexts = found.select("label", "w.*").groupBy("term", "before").agg(F.max("label").alias("toxic"), F.min("label").alias("least"))
    counts = contexts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("least")).alias("clean")
    )
    share = texts.agg(F.avg("label")).first()[0] or 0.5
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    return counts.where(F.col("toxic") >= LEAST_CONTEXTS).select("term", "toxic", odds.alias("weight")).where("weight > 2.5")


# Then, for each length of short terms, the misspelled ones and the misspelled ones in quotes.
FINDINGS = ("direct", "quoted", "misspelled", "density")


def _starts(text: str, tokens: Iterable[str]) -> Iterator[tuple[str, int]]:
    """Some of the tokens between a text's blanks, given in its order, and where each starts."""
    end = 0
    for token in tokens:
        start = text.index(token, end)
        while text[start - 1 : start].strip() or text[start + len(token) : start + len(token) + 1].strip():
            start = text.index(token, start + 1)
        end = start + len(token)
        yield token, start


def _findings(terms: dict[str, float]):
    """For each text, the weight of abuse, of quoted terms and of misspelled ones, and abuse by length.

    Many ordinary words are one edit from a short term, so what such a word tells is learned apart.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, seen, known = LexiconAutomaton(list(terms)), set(), {}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = (text or "").lower()
                tokens = text.split()
                if len(seen) > 500_000:
                    seen.clear()
                    known.clear()
                    automaton.forget()
                different = set(tokens)
                for token in different - seen:
                    if hits := automaton.find(token):
                        known[token] = hits
                seen |= different
                row = [0.0] * (len(FINDINGS) + 2 * (FUZZY_LENGTH - 1))
                if not known.keys().isdisjoint(different):
                    for token, place in _starts(text, filter(known.__contains__, tokens)):
                        for start, end, term, edits in known[token]:
                            start, end = place + start, place + end
                            before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
                            quoted = bool((QUOTES.search(before) and QUOTES.search(after)) or REPORTING.search(before))
                            if edits and len(term) < FUZZY_LENGTH:
                                row[len(FINDINGS) + 2 * (len(term) - 1) + quoted] += terms[term]
                            else:
                                row[1 if quoted else 2 if edits else 0] += terms[term]
                    row[3] = (row[0] + row[2]) / len(tokens) ** 0.5
                rows.append(np.log1p(row))
            yield batch.drop(columns="text").assign(found=rows)

    return find


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    rows = np.hstack((rows, np.ones((len(rows), 1))))
    weights = np.zeros(rows.shape[1])
    keep = ridge * np.eye(len(weights))
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - keep @ weights
        weights = weights + np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + keep, slope)
    return weights


def score_toxicity(
    spark: SparkSession, documents: DataFrame, labels: DataFrame, learn: Column | None = None, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Score every document between 0 and 1; higher means that it is likelier toxic.

    ``labels`` has doc_id and label (1 for toxic); ``learn`` picks the rows to learn from, at most
    ``training_rows`` of them, drawn by a hash of the id.  From their texts come the lexicon and the weight of
    direct, quoted and misspelled terms.  Returns doc_id and score.

    Texts without terms, NULL and empty ones included, share one low score; repeated rows are equal; without
    labels every score is 0; an empty table gives no rows.
    """
    staging = Staging(spark, "toxicity")
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    chosen = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & (learn if learn is not None else F.lit(True)))
    chosen = chosen.select("doc_id", F.col("label").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    # At most training_rows pairs of numbers, so the texts need not move.
    training = staging.save(rows.join(F.broadcast(chosen), "doc_id"), "training")
    terms = {r["term"]: r["weight"] for r in learn_terms(training).collect()}
    found = training.mapInPandas(_findings(terms), "doc_id long, label int, found array<double>").select("label", "found").toPandas()
    if not len(found):
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    weights = fit_logistic(np.stack(found["found"].to_numpy()), found["label"].to_numpy(float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _findings(terms)(batches):
            if len(batch):
                odds = np.stack(batch["found"].to_numpy()) @ weights[:-1] + weights[-1]
                yield batch[["doc_id"]].assign(score=1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return rows.mapInPandas(score, "doc_id long, score double")
