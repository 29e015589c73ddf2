"""Toxicity scores that see through disguised words.

Writers hide insults by spelling them with digits and signs, by spacing letters out or by repeating them.
Such a word is read as the output of a noisy channel: every character could stand for several letters,
or for none. A Viterbi search takes the likeliest path through that lattice under a letter model counted
over the whole corpus. The restored text is then scored by a list of toxic words and word beginnings
learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrolflow.llm.common import fit_logistic, is_held_out, labelled_sample

#: Labelled documents that the word list is learned from, by label, and the longest one used.
SAMPLE = {1: 1200, 0: 5000}
SAMPLE_MAX_CHARS = 20_000

#: Latin letters have code points below this; all others are one class of the letter model.
LETTERS = 0x250

#: The letters that a digit or sign stands for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
_SIGNS = re.escape("".join(STANDS_FOR))
_BREAKS = " .*_-"
#: Single letters with a break after each; a word with a sign between its letters; a letter three times on end.
_SPACED = re.compile(rf"(?<![^\W_])(?:(?:[^\W_]|[{_SIGNS}])[{re.escape(_BREAKS)}]{{1,3}}){{3,}}(?:[^\W_]|[{_SIGNS}])(?![^\W_])")
_SIGNED = re.compile(rf"(?=[^\W\d_]*[{_SIGNS}])[^\W_{_SIGNS}]?[\w{_SIGNS}*.-]*(?:[^\W_]|[{_SIGNS}])")
#: Punctuation around words. A sign may also stand for a letter at a word's start, and fewer of them at its end.
_AROUND = "#$%&*.,;:!?()[]{}\"'|-_=+/<>"
_BEFORE = "".join(c for c in _AROUND if c not in STANDS_FOR)
_AFTER = "".join(c for c in _AROUND if c not in "$+")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_WORD = re.compile(r"[^\W\d_]+")
#: Restored words are kept in a worker up to this many, then gathered anew.
_REMEMBERED = 300_000


def _letter_classes() -> np.ndarray:
    return np.array([c if chr(c).isalpha() else 0 for c in range(LETTERS)], np.int64)


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after a letter (0: no Latin letter), counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, total = _letter_classes(), np.zeros(LETTERS * LETTERS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                points = np.frombuffer(f" {text.as_py().lower()} ".encode("utf-32-le"), np.uint32)
                letters = classes[np.where(points < LETTERS, points, 0)]
                total += np.bincount(letters[:-1] * LETTERS + letters[1:], minlength=len(total)) if len(letters) > 50_000 else 0
                if len(letters) <= 50_000:
                    pairs, n = np.unique(letters[:-1] * LETTERS + letters[1:], return_counts=True)
                    total[pairs] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    pairs = docs.select("text").where("text is not null").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.full(LETTERS * LETTERS, 0.1)
    for r in pairs.collect():  # at most LETTERS squared
        counts[r["pair"]] += r["n"]
    table = counts.reshape(LETTERS, LETTERS)
    return np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised word.

    A character is read as itself if it is a letter, as a letter that it stands for, or as nothing if it
    repeats the one before it or only breaks the word up.
    """
    paths = {0: (0.0, "")}  # by last letter: log probability and the letters so far
    before = ""
    for char in word.lower():
        options = [char] if char.isalpha() else list(STANDS_FOR.get(char, ""))
        after: dict[int, tuple[float, str]] = {}
        for last, (p, so_far) in paths.items():
            if not options or char == before:
                after[last] = max(after.get(last, (-math.inf, "")), (p - 0.5, so_far))
            for letter in options:
                c = ord(letter) if ord(letter) < LETTERS else 0
                after[c] = max(after.get(c, (-math.inf, "")), (p + float(model[last, c]), so_far + letter))
        paths, before = after, char
    return max((p + float(model[last, 0]), so_far) for last, (p, so_far) in paths.items())[1]


def plain_words(text: str, model: np.ndarray, known: dict[str, str]) -> set[str]:
    """The distinct words of a text in lower case, disguised ones restored. ``known`` remembers those."""
    text = text.lower()
    tokens = set(text.split())
    words = set()
    for token in tokens:
        if token.isalpha() and token not in known:
            if len(token) < 4 or not _TRIPLE.search(token):
                words.add(token)
                continue
        if token not in known:
            if len(known) > _REMEMBERED:
                known.clear()
            found = _WORD.findall(token)
            for core in {token.strip(_AROUND), *(token.lstrip(before).rstrip(_AFTER) for before in (_BEFORE, _BEFORE + "("))}:
                if core and (_SIGNED.fullmatch(core) or _TRIPLE.search(core)):
                    found.append(restore(core, model))
            known[token] = " ".join(found)
        words.update(known[token].split(" "))
    for spaced in _SPACED.findall(text):
        joined = restore(spaced, model)  # a word may begin at any letter, as breaks are everywhere
        words.add(joined)
        words.update(joined[i:] for i in range(1, len(joined) - 2))
    words.discard("")
    return words


def word_marks(word: str) -> Iterable[str]:
    """The word itself (ended by a blank) and its beginnings of three to eight letters."""
    yield word + " "
    for n in range(3, min(len(word), 8) + 1):
        yield word[:n]


@dataclass(frozen=True)
class ToxicityModel:
    letters: np.ndarray
    marks: dict[str, float]
    weights: tuple[float, float, float]

    def __post_init__(self):
        object.__setattr__(self, "_starts", {m[:3] for m in self.marks})

    def evidence(self, words: set[str]) -> tuple[float, float]:
        """Summed log odds of the words, each by its strongest mark, and the log of their number."""
        marked = [w for w in words if (w[:3] if len(w) > 2 else (w + " ")[:3]) in self._starts]
        total = sum(max(self.marks.get(m, 0.0) for m in word_marks(w)) for w in marked)
        return min(total, 30.0), math.log1p(len(words))

    def score(self, words: set[str]) -> float:
        total, length = self.evidence(words)
        z = self.weights[0] * total + self.weights[1] * length + self.weights[2]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def learn_marks(docs: list[tuple[set[str], int]], support: int = 4, most_clean: float = 0.2, explained: int = 2) -> dict[str, float]:
    """Toxic marks with their log odds.

    Marks are taken greedily: always the one found in most toxic documents that fewer than ``explained``
    marks explain so far, among those whose share of clean documents is at most ``most_clean`` of their
    share of toxic ones. Words that merely come along in copies of a toxic document are thus hardly ever
    needed. Of marks that explain the same documents the longest is kept.
    """
    counts = Counter(m for words, label in docs if label == 1 for m in {x for w in words for x in word_marks(w)})
    candidates = {m for m, n in counts.items() if n >= support}
    counts = Counter({m: counts[m] for m in candidates})
    toxic = [candidates.intersection(m for w in words for m in word_marks(w)) for words, label in docs if label == 1]
    clean = Counter(m for words, label in docs if label == 0 for m in {x for w in words for x in word_marks(w)} & candidates)
    n_toxic, n_clean = max(1, len(toxic)), max(1, sum(label == 0 for _, label in docs))
    pure = {m for m in candidates if clean[m] / n_clean <= most_clean * counts[m] / n_toxic}
    open_docs = [(marks & pure, explained) for marks in toxic]
    marks: dict[str, float] = {}
    gains = Counter(m for x, _ in open_docs for m in x)
    while gains:
        mark, gain = max(gains.items(), key=lambda kv: (kv[1] - 3 * clean[kv[0]] * n_toxic / n_clean, len(kv[0]), kv[0]))
        if gain < support:
            break
        marks[mark] = math.log((counts[mark] + 0.5) / n_toxic) - math.log((clean[mark] + 0.5) / n_clean)
        still = []
        for x, needed in open_docs:
            if mark in x:
                # Longer and shorter forms of the same mark explain nothing new.
                same = {m for m in x if m.startswith(mark) or mark.startswith(m)}
                gains.subtract(same if needed > 1 else x)
                x, needed = x - same, needed - 1
            if needed:
                still.append((x, needed))
        open_docs = still
        gains = +gains
    return marks


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Count the letter model over all of ``docs`` and learn the marks from a bounded labelled sample.

    Without toxic labels there are no marks, and every document scores low.
    """
    letters = letter_model(docs)
    known: dict[str, str] = {}
    rows = [(plain_words(t, letters, known), y) for t, y in labelled_sample(docs, labels, "toxic", SAMPLE, SAMPLE_MAX_CHARS)]
    model = ToxicityModel(letters, learn_marks(rows), (1.0, 0.0, -4.0))
    if not model.marks or len({y for _, y in rows}) < 2:
        return model
    weights = fit_logistic(np.array([model.evidence(words) for words, _ in rows]), np.array([y for _, y in rows]), penalty=1e-4)
    return ToxicityModel(letters, model.marks, tuple(float(w) for w in weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (replaced if present).

    Whole texts are read. A null or empty text has no words and scores lowest; equal texts score equally.
    """
    base = docs.drop("score", "predicted")
    schema = T.StructType([*base.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            p = np.array([model.score(plain_words(t.as_py() or "", model.letters, known)) for t in batch.column("text")], float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array((p >= threshold).astype(np.int32))], [*batch.schema.names, "score", "predicted"])

    return base.mapInArrow(score, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every document, by a model fitted on the labels."""
    scored = score_toxicity(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
